"""Clustered tables that support efficient lookups by key.

Partitioning by key would create millions of small files. Keys are instead hashed into a fixed
number of buckets and sorted within them, so a lookup reads one bucket and skips data using file
statistics. Range partitioning splits a hot key across as many files as it needs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from assaylens.sinks.store import N_BUCKETS, Revision, Snapshot, compute_bucket_id


def write_clustered(
    revision: Revision,
    name: str,
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    n_buckets: int = N_BUCKETS,
) -> None:
    """Overwrite table `name` with `df`, clustered by `key` and then sorted by `order_by`."""
    sort_columns = ["bucket", key, *order_by]
    bucketed_df = df.withColumn("bucket", compute_bucket_id(col(key), n_buckets))
    sorted_df = bucketed_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    revision.replace(name, sorted_df, partition_by=["bucket"])
    revision.marks[name] = {"key": key, "n_buckets": n_buckets}


def read_clustered(
    snapshot: Snapshot, name: str, key_value: str | None = None
) -> DataFrame:
    """Read the rows whose key equals `key_value`, or all rows if it is None."""
    df = snapshot.read(name)
    bucket_spec = snapshot.marks[name]
    if key_value is not None:
        in_bucket = col("bucket") == compute_bucket_id(
            lit(key_value), bucket_spec["n_buckets"]
        )
        df = df.filter(in_bucket & (col(bucket_spec["key"]) == key_value))
    return df.drop("bucket")
