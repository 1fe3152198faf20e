"""Tests for word and line splitting, hashing, batching and sampling."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unhex

from assaylens.llm.texts import TextBatch, per_text, slice_by_bytes, small_transfers
from assaylens.llm.training import sample_labelled_texts
from tests.llm.corpora import make_documents_df, make_labels_df, split_words
from tests.support import to_sorted_tuples

texts_strategy = st.lists(
    st.text("aab \n\t\r\x00é ", max_size=40), min_size=1, max_size=5
)


@given(texts_strategy)
@settings(deadline=None)
def test_spans_match_words_and_lines_of_each_text(texts):
    batch = TextBatch(pa.array(texts))
    for spans, split in (
        (batch.words(), split_words),
        (batch.lines(), lambda t: t.split("\n")),
    ):
        substrings = [
            batch.content[start:end].decode()
            for start, end in zip(spans.starts, spans.ends)
        ]
        assert list(zip(spans.owners, substrings)) == [
            (n, part) for n, text in enumerate(texts) for part in split(text)
        ]
        hashes = batch.hashes(spans.starts, spans.ends).tolist()
        assert (
            len(set(substrings))
            == len(set(hashes))
            == len(set(zip(substrings, hashes)))
        )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    _, hashes = TextBatch(pa.array(variants)).hashed_words()
    assert len(np.unique(hashes)) == 100


def test_batches_exceed_byte_limit_by_at_most_one_text():
    texts = pa.array(["x" * size for size in [10, 5000, *[100] * 50, 0, 0]])
    batches = [
        texts[row_slice].to_pylist() for row_slice in slice_by_bytes(texts, 1000)
    ]
    assert sum(batches, []) == texts.to_pylist()
    assert max(len("".join(batch[1:])) for batch in batches) < 1000


def test_invalid_utf8_becomes_replacement_characters(spark):
    # Deliberately invalid UTF-8.
    invalid_col = unhex(lit("61FF62")).cast("string")
    round_trip_col = per_text(
        lambda texts: pa.array(texts.to_pylist()), invalid_col, "string"
    )
    assert spark.range(1).select(round_trip_col).first()[0] == "a�b"


def test_sample_respects_limits_and_ignores_partitioning_and_duplicates(spark):
    docs = make_documents_df(spark, ["x" * 10] * 500)
    labels = make_labels_df(spark, [0, 1, None] * 200)

    def sample(docs, max_rows, max_bytes):
        return to_sorted_tuples(
            sample_labelled_texts(docs, labels, max_rows, max_bytes, "doc_id", "text")
        )

    assert len(sample(docs, 1000, 10**6)) == 334
    assert len(sample(docs, 1000, 255)) == 25
    capped_sample = sample(docs, 50, 10**6)
    assert 30 < len(capped_sample) <= 50
    assert capped_sample == sample(docs.union(docs).repartition(5), 50, 10**6)


def test_arrow_batch_limit_is_scoped_to_context_and_does_not_truncate_rows(spark):
    docs = spark.range(200, numPartitions=1).selectExpr(
        "repeat('x', if(id = 7, 90000, 1000)) text"
    )
    n_rows = per_text(lambda texts: pa.array([len(texts)] * len(texts)), "text", "long")
    n_bytes = per_text(
        lambda texts: pa.array(map(len, texts.to_pylist())), "text", "long"
    )
    stats_df = docs.select(n_rows.alias("n_rows"), n_bytes.alias("n_bytes"))
    with small_transfers(spark, 10_000):
        max_batch_rows, total_bytes = stats_df.agg(
            F.max("n_rows"), F.sum("n_bytes")
        ).first()
    assert max_batch_rows <= 10 and total_bytes == 289_000
    assert stats_df.agg(F.max("n_rows")).first()[0] == 200
