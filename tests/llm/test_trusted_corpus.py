"""Tests for selecting the trusted training corpus for `quality_verdicts`, using synthetic texts."""

import pytest
from pyspark.sql.functions import col, lit

from assaylens.llm import queries
from assaylens.llm.quality_rules import LikelihoodRatio
from assaylens.operators.bloom import BLOOM_BYTES_SETTING
from assaylens.operators.joins import bloom_semi_join
from tests.support import SimulatedCrash, settings, to_sorted_tuples


def test_trusted_corpus_includes_all_documents_labelled_high_quality(
    spark, tmp_path, monkeypatch
):
    def raise_with_row_counts(trusted, raw):
        raise SimulatedCrash(f"{trusted.count()} of {raw.count()}")

    ids_df = spark.range(250_000).toDF("doc_id")
    ids_df.withColumn("text", lit("some words")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    quality = (col("doc_id") % 10 > 0).cast("int")
    ids_df.withColumn("quality", quality).write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(LikelihoodRatio, "fit", raise_with_row_counts)
    with pytest.raises(SimulatedCrash, match="225000 of 250000"):
        queries.quality_verdicts(spark, str(tmp_path))


def test_semi_join_has_no_false_positives_with_saturated_bloom_filter(spark):
    docs = spark.createDataFrame([(n,) for n in (None, -1, 1, 1, 2, 900)], "id long")
    keys_df = spark.range(500).union(docs.filter("id IS NULL OR id = 1"))
    with settings(spark, {BLOOM_BYTES_SETTING: "8"}):
        assert to_sorted_tuples(bloom_semi_join(docs, keys_df, ["id"])) == [
            (1,),
            (1,),
            (2,),
        ]
