"""Tests for how many times merges scan inputs that are too large to broadcast."""

import pytest
from pyspark.sql.functions import col, greatest, lit, when

from assaylens.jobs import merges
from assaylens.operators.bloom import BLOOM_BYTES_SETTING
from assaylens.sinks.store import Store
from assaylens.storage import materialize
from tests.support import (
    assert_rows_equal,
    timestamp_at_day,
    settings,
    make_df,
    to_sorted_tuples,
)
from tests.task_figures import NO_BROADCASTS, collect_task_metrics

N_ROWS = 10_000


def make_numbered_rows(spark, name, key, key_range, **values):
    """Build one row per `key` value, plus a duplicate of the first key and two null-key rows."""
    ids = spark.range(key_range.start - 3, key_range.stop, numPartitions=2)
    key_value = when(
        col("id") >= key_range.start - 1, greatest("id", lit(key_range.start))
    )
    df = ids.crossJoin(make_df(spark, name, [values]))
    return materialize(
        df.withColumns({key: key_value.cast("string"), "row_no": col("id")})
    )


def test_results_are_merged_and_read_back_in_few_passes(spark, tmp_path):
    def make_batch(key_range, version):
        values = {"result_raw": str(version), "received_at": timestamp_at_day(version)}
        return make_numbered_rows(spark, "eqa_results", "specimen", key_range, **values)

    def merge_and_count(df):
        with store.revise() as revision:
            merge_result = merges.merge_result_versions(revision, df)
            merged_df = revision.read_merged("results", merge_result)
            counts[:] = to_sorted_tuples(
                merged_df.groupBy("result_raw", "n_versions").count()
            )

    store, counts = Store(spark, str(tmp_path)), []
    initial_df = make_batch(range(N_ROWS), 1)
    updates_df = make_batch(range(N_ROWS - 5, N_ROWS + 5), 2)
    with settings(spark, NO_BROADCASTS):
        assert (
            collect_task_metrics(spark, lambda: merge_and_count(initial_df)).read_rows
            < 4.5 * N_ROWS
        )
        assert (
            collect_task_metrics(spark, lambda: merge_and_count(updates_df)).read_rows
            < 4.5 * N_ROWS
        )
    assert counts == [
        ("1", 1, N_ROWS - 6),
        ("1", 2, 1),
        ("2", 1, 5),
        ("2", 2, 4),
        ("2", 3, 1),
    ]
    quarantined_df = store.read("quarantine")
    assert (
        to_sorted_tuples(quarantined_df, "specimen", "result_raw")
        == [(None, "1")] * 2 + [(None, "2")] * 2
    )
    assert "n_versions" not in quarantined_df.columns


def test_lots_are_merged_in_few_passes(spark, tmp_path):
    def make_batch(key_range, version):
        return make_numbered_rows(
            spark,
            "qc_report",
            "lot",
            key_range,
            uom=version,
            received_at=timestamp_at_day(version),
        )

    def merge_batch(batch_id, df):
        with store.revise() as revision:
            merges.merge_lot_batch(revision, batch_id, df)

    store = Store(spark, str(tmp_path))
    initial_df = make_batch(range(N_ROWS), 1)
    updates_df = make_batch(range(N_ROWS - 5, N_ROWS + 5), 2)
    with settings(spark, NO_BROADCASTS):
        assert (
            collect_task_metrics(spark, lambda: merge_batch("a", initial_df)).read_rows
            < 5.5 * N_ROWS
        )
        merge_batch("b", updates_df)
        merge_batch("empty", updates_df.limit(0))
    counts = merges.read_latest_lots(store).groupBy("uom", "n_versions").count()
    assert to_sorted_tuples(counts) == [(1, 1, N_ROWS - 5), (2, 1, 5), (2, 2, 5)]
    assert (
        to_sorted_tuples(store.read("quarantine"), "batch", "lot")
        == [("a", None)] * 2 + [("b", None)] * 2
    )


def test_read_merged_excludes_rows_superseded_by_earlier_merges(spark, tmp_path):
    with settings(spark, NO_BROADCASTS), Store(
        spark, str(tmp_path)
    ).revise() as revision:
        for version, key_range in enumerate([range(3), range(2, 4), range(9, 10)]):
            df = make_numbered_rows(
                spark,
                "qc_report",
                "lot",
                key_range,
                uom=version,
                received_at=timestamp_at_day(version),
            )
            merge_result = merges.merge_lot_lines(revision, df)
        merged_df = revision.read_merged("lots", merge_result)
        assert_rows_equal(
            merged_df.select(revision.read("lots").columns), revision.read("lots")
        )
    assert to_sorted_tuples(merged_df, "lot", "uom") == [
        ("0", 0),
        ("1", 0),
        ("2", 1),
        ("3", 1),
        ("9", 2),
    ]


@pytest.mark.parametrize(
    "name, source, key, merge",
    [
        ("results", "eqa_results", "specimen", merges.merge_result_versions),
        ("lots", "qc_report", "lot", merges.merge_lot_lines),
    ],
)
def test_read_merged_scans_table_once(spark, tmp_path, name, source, key, merge):
    # An undersized Bloom filter flags many unchanged rows as key conflicts (false positives).
    small_bloom_conf = NO_BROADCASTS | {BLOOM_BYTES_SETTING: "8"}
    with settings(spark, small_bloom_conf), Store(
        spark, str(tmp_path)
    ).revise() as revision:
        for version, key_range in enumerate(
            [range(N_ROWS), range(N_ROWS - 8, N_ROWS + 2)]
        ):
            df = make_numbered_rows(
                spark, source, key, key_range, received_at=timestamp_at_day(version)
            )
            merge_result = merge(revision, df)
        merged_df = revision.read_merged(name, merge_result)
        assert collect_task_metrics(spark, merged_df.toArrow).read_rows < 1.5 * N_ROWS
        columns = key, "source_file", "n_versions"
        assert to_sorted_tuples(merged_df, *columns) == to_sorted_tuples(
            revision.read(name), *columns
        )
    assert merged_df.count() == N_ROWS + 2
    assert revision.read_written(name).count() == N_ROWS + 10
