"""Tests for merging batches of lot report lines that are too large to broadcast."""

from pyspark.sql.functions import col, sha2

from assaylens.jobs import merges
from assaylens.sinks.store import Store
from assaylens.storage import materialize
from tests.support import timestamp_at_day, settings, make_df, to_sorted_tuples
from tests.task_figures import NO_BROADCASTS, collect_task_metrics


def test_shuffles_full_rows_only_for_lots_with_multiple_lines(spark, tmp_path):
    def make_batch(start, version):
        template_df = make_df(
            spark,
            "qc_report",
            [{"n": version, "received_at": timestamp_at_day(version)}],
        )
        ids = spark.range(start, start + 10_000).union(spark.range(start, start + 50))
        lot = sha2(col("id").cast("string"), 256)
        return materialize(ids.crossJoin(template_df).withColumn("lot", lot))

    def merge_batches():
        for batch in batches:
            with store.revise() as revision:
                merges.merge_lot_lines(revision, batch)

    store = Store(spark, str(tmp_path))
    batches = [make_batch(9_900, 2), make_batch(0, 1)]
    with settings(spark, NO_BROADCASTS):
        # The shuffle must be smaller than the 64-byte lot names alone.
        assert collect_task_metrics(spark, merge_batches).shuffled_bytes < 64 * 20_000
    counts = merges.read_latest_lots(store).groupBy("n", "n_versions").count()
    assert to_sorted_tuples(counts) == [(1, 1, 9_900), (2, 1, 9_900), (2, 2, 100)]
