"""Tests for reading a stored table after an upsert with too many keys to broadcast."""

from pyspark.sql.functions import col, floor, lit, sha2

from assaylens.sinks.store import Store
from tests.support import settings, to_sorted_tuples
from tests.task_figures import NO_BROADCASTS, collect_task_metrics


def test_shuffles_full_rows_only_for_updated_keys(spark, tmp_path):
    store, counts = Store(spark, str(tmp_path)), []
    key = sha2(floor(col("id") / 2).cast("string"), 256).alias("key")
    for start in (0, 19_800):
        with store.revise() as revision:
            df = spark.range(start, start + 20_000).select(
                key, lit(start).alias("first")
            )
            revision.upsert("t", df, ["key"])

    def read_counts():
        counts.extend(to_sorted_tuples(store.read("t").groupBy("first").count()))

    with settings(spark, NO_BROADCASTS):
        # The shuffle must be smaller than the distinct 64-byte keys alone.
        assert collect_task_metrics(spark, read_counts).shuffled_bytes < 64 * 19_900
    assert counts == [(0, 19_800), (19_800, 20_000)]
