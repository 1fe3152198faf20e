"""Tests for physical plan properties that matter at scale, and for behaviour on empty tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    format_string,
    lit,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from assaylens.cli import collect_queries
from assaylens.operators import bloom, joins
from assaylens.plans import bias_series, eqa, qc
from assaylens.queries import bias, data_quality, grading, imprecision, publishing
from assaylens.sinks import documents
from assaylens.storage import materialize
from tests.support import (
    assert_rows_equal,
    run_queries_concurrently,
    settings,
    make_df,
    to_sorted_tuples,
    write_tables,
)
from tests.task_figures import collect_task_metrics

# Disable broadcast joins and lower the AQE thresholds so test-sized partitions count as skewed.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def final_plan(capsys):
    def run_and_explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return run_and_explain


def make_row_variants(spark, name, row, **column_overrides):
    """Replicate one input row across several partitions, overriding the given columns."""
    [base_row] = make_df(spark, name, [row]).collect()
    dtypes = make_df(spark, name).dtypes
    columns = {
        col: lit(base_row[col]).cast(dtype) for col, dtype in dtypes
    } | column_overrides
    return materialize(
        spark.range(0, 20_000, numPartitions=4).withColumns(columns).drop("id")
    )


@pytest.mark.parametrize(
    "query", [grading.performance_table, imprecision.qc_summary, bias.eqa_summary]
)
def test_summaries_scan_large_tables_once_without_python_udfs(
    spark, data_root, final_plan, query
):
    plan = final_plan(query(spark, f"{data_root}/sf0.001"))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert sum("result_raw" in columns for columns in scans) <= 1
    assert sum("instrument" in columns for columns in scans) <= 1
    assert not any("source_file" in columns for columns in scans)
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition|Window", plan)


def test_series_filter_is_pushed_down_to_scan(spark, data_root, capsys, monkeypatch):
    monkeypatch.setattr(eqa, "sketched", lambda df, *_: df.explain("formatted") or df)
    bias.eqa_specimen_history(spark, f"{data_root}/sf0.001", "S", "X")
    assert "EqualTo(scheme,S), EqualTo(eqa_analyte,X)" in capsys.readouterr().out


@pytest.mark.parametrize(
    "query", [data_quality.eqa_file_preview, bias.bias_points_sample]
)
def test_group_limit_is_applied_before_shuffle(spark, data_root, final_plan, query):
    plan = final_plan(query(spark, f"{data_root}/sf0.001"))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_spelling_signatures_are_never_broadcast(spark, data_root, final_plan):
    plan = final_plan(
        data_quality.unmapped_name_suggestions(spark, f"{data_root}/sf0.001")
    )
    assert "SortMergeJoin [signature" in plan


@pytest.mark.parametrize(
    "join",
    [joins.skew_join, joins.join_nulls_alike, joins.keep_matching, joins.drop_matching],
)
def test_skew_join_optimization_applies_between_aggregations(spark, final_plan, join):
    key = when(F.col("id") % 50 > 0, 0).otherwise(F.col("id"))
    df = spark.range(0, 20_000, numPartitions=4).withColumn("key", key)
    lookup = spark.range(300).select((F.col("id") % 100).alias("key")).distinct()
    with settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" in final_plan(
            join(df, lookup, ["key"]).groupBy("key").sum("id")
        )


def test_skew_join_optimization_applies_to_series_and_controls(spark, final_plan):
    mapping = {"measurand": "m", "qc_name": "C", "scheme": "S", "eqa_analyte": "X"}
    mappings = make_df(spark, "mappings", [mapping])
    results = make_row_variants(
        spark, "eqa_results", {"result_raw": "101"}, result_id=F.col("id")
    )
    report = make_row_variants(spark, "qc_report", {}, lot=F.col("id").cast("string"))
    with settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" in final_plan(
            eqa.prepare_eqa(eqa.clean_results(results), mappings)
        )
        lots = qc.qc_lot_summary(qc.prepare_qc(report, mappings), mappings)
        assert final_plan(lots).count("skew=true") >= 2


def test_skewed_specimen_is_split_across_partitions_without_aqe(spark, tiny_chunks):
    specimen = when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    results = make_row_variants(
        spark, "eqa_results", {"result_raw": "101"}, specimen=specimen
    )
    exclusions = make_df(spark, "eqa_exclusions", [{"specimen": "1"}])
    with settings(spark, LARGE_TABLE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        clean = eqa.clean_results(results, exclusions)
        by_task = clean.groupBy(spark_partition_id()).agg(
            count_if(F.col("specimen") == "hot")
        )
        hot_counts = [n_hot for _, n_hot in by_task.collect()]
        assert clean.count() == 19_999 and max(hot_counts) <= 0.6 * sum(hot_counts)
        hot_exclusions = make_df(spark, "eqa_exclusions", [{"specimen": "hot"}])
        assert eqa.clean_results(results, hot_exclusions).count() == 13_333


def with_row_counter(df):
    """Return a DataFrame of the same rows and an accumulator that counts every row read from it."""
    n_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), n_read


def count_shuffled_rows(spark, action):
    """Return the total number of shuffle rows written by the jobs that `action` triggers."""
    return collect_task_metrics(spark, action).shuffled_rows


@pytest.fixture(scope="module")
def one_series(spark):
    overrides = {"result_id": F.col("id"), "specimen": format_string("%05d", "id")}
    return make_row_variants(spark, "eqa_results", {"result_raw": "101"}, **overrides)


def test_exclusion_join_without_broadcast_shuffles_few_results(spark, one_series):
    exclusion_rows = [{"specimen": f"{n:05d}"} for n in range(0, 21_000, 100)] + [
        {"specimen": None}
    ]
    exclusions = make_df(spark, "eqa_exclusions", exclusion_rows)
    outputs = []

    def collect_clean_results():
        outputs.append(eqa.clean_results(one_series, exclusions).toArrow())

    with settings(spark, LARGE_TABLE_CONF):
        assert count_shuffled_rows(spark, collect_clean_results) < 20_000 / 10
        flag_counts = (
            eqa.flag_excluded(one_series, exclusions).groupBy("excluded").count()
        )
        assert to_sorted_tuples(flag_counts) == [(False, 19_800), (True, 200)]
    collect_clean_results()
    assert_rows_equal(*outputs)


@pytest.mark.parametrize(
    "max_bytes, passing_in_vain", [(2**24, (0, 0.01)), (8000, (0.3, 1))]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, max_bytes, passing_in_vain
):
    df = spark.range(200_000).withColumn("listed", F.col("id") % 4 == 0)
    with settings(spark, {bloom.BLOOM_BYTES_SETTING: str(max_bytes)}):
        might_contain = bloom.might_occur_in(df.filter("listed"), ["id"])
    match_counts = dict(df.filter(might_contain).groupBy("listed").count().collect())
    assert match_counts[True] == 50_000
    assert passing_in_vain[0] < match_counts[False] / 150_000 < passing_in_vain[1]


@pytest.mark.parametrize("large", [{}, LARGE_TABLE_CONF])
def test_mapping_join_reads_results_once_for_both_branches(spark, one_series, large):
    mapping_rows = [
        {"measurand": name, "scheme": "S", "eqa_analyte": name} for name in "XY"
    ]
    results, n_read = with_row_counter(one_series)
    with settings(spark, large):
        joined = eqa.prepare_eqa(
            eqa.clean_results(results), make_df(spark, "mappings", mapping_rows)
        )
        assert len(joined.toArrow()) == 20_001
    assert n_read.value == 20_000


def test_eqa_prepare_scans_results_once(spark, data_root, final_plan):
    plan = final_plan(bias.eqa_prepare(spark, f"{data_root}/sf0.001"))
    assert len(re.findall(r"FileScan parquet \[[^]]*result_raw", plan)) == 1


def test_specimen_history_reads_skewed_series_once(spark, one_series):
    results, n_read = with_row_counter(one_series)
    with settings(
        spark, {joins.CHUNK_ROWS_SETTING: "500", "spark.sql.adaptive.enabled": "false"}
    ):
        history = (
            eqa.specimen_history(results)
            .withColumn("task", spark_partition_id())
            .toArrow()
        )
    assert to_sorted_tuples(history, "result_id", "seq_no") == [
        (n, n + 1) for n in range(20_000)
    ]
    assert n_read.value == 20_000 and len(history["task"].unique()) > 4


def test_rolling_bias_reads_skewed_series_once(spark, one_series):
    timestamped = one_series.withColumn("tested_at", timestamp_seconds("result_id"))
    results, n_read = with_row_counter(timestamped)
    with settings(spark, {joins.CHUNK_ROWS_SETTING: "500"}):
        rolling = bias_series.rolling_bias(eqa.clean_results(results)).toArrow()
    expected = [(n, n + 1, min(n + 1, 12)) for n in range(20_000)]
    assert to_sorted_tuples(rolling, "result_id", "seq_no", "n_window") == expected
    assert n_read.value == 20_000


@pytest.mark.parametrize("large", [{}, LARGE_TABLE_CONF])
def test_requests_are_not_shuffled_after_template_join(
    spark, data_root, final_plan, monkeypatch, large
):
    plans = []
    original_publish = documents.publish_manifest

    def explain_and_publish(outcomes, folder):
        plans.append(final_plan(outcomes))
        return original_publish(outcomes, folder)

    monkeypatch.setattr(documents, "publish_manifest", explain_and_publish)
    with settings(spark, large):
        publishing.report_documents_with_tables(spark, f"{data_root}/sf0.001")
    after_join, before_join = re.split(r"Join\S* \[.*template_id", plans[0], maxsplit=1)
    assert "Exchange" not in after_join and "hashpartitioning(request_id" in before_join


@pytest.mark.parametrize(
    "query", [bias.std_uncertainty_extract, bias.eqa_uncertainty_backfill]
)
def test_scrape_table_is_not_rescanned_for_pages(spark, data_root, query):
    input_files = query(spark, f"{data_root}/sf0.001").inputFiles()
    assert not any("analyte_scrape" in path for path in input_files)


@pytest.fixture(scope="module")
def results_of_nothing(request, spark, tmp_path_factory):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return run_queries_concurrently(
        request, lambda query: query(spark, empty_dir).collect()
    )


@pytest.mark.parametrize("query", collect_queries().values(), ids=collect_queries())
def test_queries_return_no_rows_for_empty_tables(results_of_nothing, query):
    assert results_of_nothing[query].result() == []
