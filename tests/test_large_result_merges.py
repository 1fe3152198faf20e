"""Tests for merging batches of results that are too large to broadcast."""

from pyspark.sql.functions import col, sha2

from assaylens.jobs import merges
from assaylens.sinks.store import Store
from assaylens.storage import materialize
from tests.support import timestamp_at_day, settings, make_df, to_sorted_tuples
from tests.task_figures import NO_BROADCASTS, collect_task_metrics


def test_shuffles_full_rows_only_for_results_with_multiple_versions(spark, tmp_path):
    def make_batch(start, version):
        template_df = make_df(
            spark,
            "eqa_results",
            [{"result_raw": str(version), "received_at": timestamp_at_day(version)}],
        )
        columns = {"specimen": sha2(col("id").cast("string"), 256), "row_no": col("id")}
        return materialize(
            spark.range(start, start + 10_000)
            .crossJoin(template_df)
            .withColumns(columns)
        )

    def merge_batches():
        for batch in batches:
            with store.revise() as revision:
                merges.merge_result_versions(revision, batch)

    store = Store(spark, str(tmp_path))
    batches = [make_batch(0, 1), make_batch(9_900, 2)]
    with settings(spark, NO_BROADCASTS):
        # The shuffle must be smaller than the 64-byte specimen names alone.
        assert collect_task_metrics(spark, merge_batches).shuffled_bytes < 64 * 20_000
    counts = (
        merges.read_latest_results(store).groupBy("result_raw", "n_versions").count()
    )
    assert to_sorted_tuples(counts) == [("1", 1, 9_900), ("2", 1, 9_900), ("2", 2, 100)]
