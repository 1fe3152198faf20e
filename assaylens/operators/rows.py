"""Small helpers for selecting, matching and labelling rows."""

import functools
import operator
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    max_by,
    struct,
    to_json,
    when,
    xxhash64,
)

# Sorting or grouping this many narrow rows takes about 100 MB per task.
ROWS_PER_TASK = 500_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def where_equal(rows: DataFrame, **filters: object) -> DataFrame:
    """Keep the rows whose columns equal the given values. Filters set to None are ignored."""
    for name, value in filters.items():
        if value is not None:
            rows = rows.filter(col(name) == value)
    return rows


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that later filters reuse their values instead of recomputing them.

    Spark pushes a filter below a projection by inlining the expression at every reference. It does
    not push one below a generator, so the columns go through a generator that yields a single row.
    """
    other_cols = [name for name in rows.columns if name not in columns]
    return rows.withColumns(columns).select(
        *other_cols, inline(array(struct(*columns)))
    )


def any_null(*names: str) -> Column:
    """Return a predicate that is true if any of the named columns is null."""
    return functools.reduce(operator.or_, map(isnull, names))


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Return the last row per key by `order`, along with any extra per-key `aggregates`.

    This is an aggregation, so hot keys are reduced map-side before the shuffle.
    """
    row = struct(*(name for name in rows.columns if name not in keys))
    last_rows = rows.groupBy(*keys).agg(
        max_by(row, struct(*order)).alias("_last"), *aggregates
    )
    return last_rows.select(*keys, "_last.*", *last_rows.columns[len(keys) + 1 :])


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    name: str,
) -> DataFrame:
    """Return the first `n` rows per key, with their 1-based row number in the column `name`.

    Up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000), Spark applies the limit
    map-side, so a hot key shuffles only `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, row_number).filter(col(name) <= n)


def explode_faults(rows: DataFrame, faults: Mapping[str, Column]) -> DataFrame:
    """Emit each row once per condition it meets, with the condition's name in the `fault` column."""
    names = array(*(when(condition, name) for name, condition in faults.items()))
    return rows.withColumn("fault", explode(names)).filter(isnotnull("fault"))


def first_matching_reason(reasons: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return coalesce(*(when(condition, name) for name, condition in reasons.items()))


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores, for steps that cost far more than their input size suggests."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)


def repartition_by_row_count(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with `n_rows`, with at least one per core.

    Spark sizes partitions by compressed bytes, which underestimates rows with repetitive strings.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(n_cores, n_rows // ROWS_PER_TASK + 1), *keys)


def content_digest() -> Column:
    """Return an aggregate that computes a short, order-independent checksum string of the rows."""
    # JSON encodes which column a null is in, and the raw values preserve full timestamp precision.
    row = struct("*")
    hash_sum = F.sum(xxhash64(to_json(row), row).cast("decimal(28, 0)"))
    return concat_ws("_", count("*"), hash_sum)


def compute_fingerprint(rows: DataFrame) -> str:
    """Compute the `content_digest` of all rows. Runs a Spark job."""
    return rows.agg(content_digest()).first()[0]


def format_for_display(rows: DataFrame) -> DataFrame:
    """Cast all columns to string and replace nulls with empty strings, for display only."""
    return rows.select(
        *(col(f"`{name}`").cast("string") for name in rows.columns)
    ).fillna("")
