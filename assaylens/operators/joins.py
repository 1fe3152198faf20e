"""Equi-joins that always allow adaptive query execution (AQE) to split a hot key.

Spark splits a skewed join partition only if both sides come directly from a shuffle and nothing
downstream relies on the join's partitioning. A lookup side that ends in `distinct` or `groupBy` on
the key, or a later grouping that includes the key, silently disables the split. Adding a hash of
the key to the join keys removes both dependencies, and gives the sort a numeric prefix to compare.

Spark detects skew by compressed size, so it can miss a large number of near-identical rows. Where
that can happen, `look_up` salts hot keys regardless of AQE. Where few rows match at all,
`bloom_lookup_join` filters out the rest before the shuffle.

There are no broadcast hints: lookup tables grow with the network, so Spark decides by their size.
"""

import functools
import operator
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from assaylens.operators.bloom import might_occur_in
from assaylens.storage import materialize

_HASH, _SALT = "_key_hash", "_salt"

# Session config for the target number of rows per chunk when splitting a key.
CHUNK_ROWS_SETTING = "spark.assaylens.chunkRows"
_DEFAULT_CHUNK_ROWS = 10_000
# A key outside the 1,000 most frequent cannot account for more than 0.1% of the rows.
MAX_HOT_KEYS = 1000


def get_chunk_rows(rows: DataFrame) -> int:
    """Return the target number of rows per chunk configured in the session of `rows`."""
    return int(rows.sparkSession.conf.get(CHUNK_ROWS_SETTING, str(_DEFAULT_CHUNK_ROWS)))


def _require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Raise if join key types differ, as equal values would hash differently and silently not match."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"Cannot join {key} as {left_types[key]} to {right_types[key]}"
            )


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `left.join(right, keys, how)`. For non-inner joins, the skewed side must be `left`."""
    _require_same_types(left, right, keys)
    left, right = (side.withColumn(_HASH, xxhash64(*keys)) for side in (left, right))
    return left.join(right, [_HASH, *keys], how).drop(_HASH)


def estimate_salt_buckets(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the number of salt buckets per key for `salted_join`, or None if no key is hot.

    Runs a Spark job.
    """
    key_hash = xxhash64(*keys)
    max_buckets = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = (
        rows.groupBy(key_hash)
        .agg(ceil(count("*") / get_chunk_rows(rows)).alias("n_parts"))
        .filter(col("n_parts") > 1)
        .orderBy(desc("n_parts"))
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return None
    buckets_by_hash = expr(
        f"map({', '.join(f'{key}L, {min(n, max_buckets)}' for key, n in hot_keys)})"
    )
    return when(
        key_hash.isin([key for key, _ in hot_keys]), buckets_by_hash[key_hash]
    ).otherwise(1)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    n_parts: Column | None,
) -> DataFrame:
    """Run `skew_join`, salting `left` into `n_parts` buckets per key and replicating `right` to each.

    `n_parts` comes from `estimate_salt_buckets`. The salt is derived from the partition ID, so even
    identical rows are spread across buckets.
    """
    if n_parts is None:
        return skew_join(left, right, keys, how)
    salted = left.withColumn(_SALT, spark_partition_id() % n_parts)
    replicated = right.withColumn(_SALT, explode(sequence(lit(0), n_parts - 1)))
    return skew_join(salted, replicated, [*keys, _SALT], how).drop(_SALT)


def will_be_broadcast(table: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether the planner would broadcast `table` as the right side of a left join."""
    spark = table.sparkSession
    hashed = table.withColumn(_HASH, xxhash64(*keys))
    trial = spark.range(1).toDF(_HASH).join(hashed, _HASH, "left")
    [(plan,)] = spark.sql("EXPLAIN SELECT * FROM {trial}", trial=trial).collect()
    return re.findall(r"\w+Join", plan)[:1] in ([], ["BroadcastHashJoin"])


def prevent_broadcast(side: DataFrame, enabled: bool = True) -> DataFrame:
    """Hint a sort-merge join so that `side` is not broadcast. Use when both sides are similar in size.

    A broadcast goes through the driver and saves almost nothing in that case.
    """
    return side.hint("merge") if enabled else side


def hash_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `skew_join` against a much smaller `lookup` with few rows per key, without sorting `rows`.

    Each task holds only its partition of `lookup` in memory, however many rows it processes.
    """
    is_broadcast = will_be_broadcast(lookup, keys)
    return skew_join(
        rows, lookup if is_broadcast else lookup.hint("shuffle_hash"), keys, how
    )


def look_up(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join `rows`, which may be dominated by duplicates of one row, to a `lookup` of any size.

    If Spark broadcasts `lookup`, nothing is shuffled. Otherwise, hot keys are counted in a separate
    job and salted. A streaming DataFrame cannot be counted, so it is joined without salting.
    """
    skip_salting = rows.isStreaming or will_be_broadcast(lookup, keys)
    return salted_join(
        rows,
        lookup,
        keys,
        how,
        None if skip_salting else estimate_salt_buckets(rows, keys),
    )


def bloom_lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join like `look_up` when few rows match; `how` is inner, left, left_semi or left_anti.

    If `lookup` is too large to broadcast, a Bloom filter of its keys selects the candidate rows.
    Only these are materialized, checked for hot keys and shuffled. If the join keeps unmatched rows,
    the rest are re-read without a shuffle, so `rows` must be deterministic.
    """
    if rows.isStreaming or will_be_broadcast(lookup, keys):
        return skew_join(rows, lookup, keys, how)
    keeps_unmatched = {
        "inner": False,
        "left_semi": False,
        "left": True,
        "left_anti": True,
    }[how]
    might_match = might_occur_in(lookup, keys)
    candidates = materialize(rows.filter(might_match))
    joined = salted_join(
        candidates, lookup, keys, how, estimate_salt_buckets(candidates, keys)
    )
    return (
        joined.unionByName(rows.filter(~might_match), True)
        if keeps_unmatched
        else joined
    )


def join_nulls_alike(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `skew_join`, but with null-safe key equality and the left column order preserved."""
    _require_same_types(left, right, keys)
    aliases = {key: f"_right_{key}" for key in keys}
    same_hash = xxhash64(*keys) == xxhash64(*aliases.values())
    same_keys = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    condition = functools.reduce(operator.and_, same_keys, same_hash)
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def keep_matching(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `rows` whose `keys` occur in `others` (left semi join)."""
    return skew_join(rows, others.select(*keys).distinct(), keys, "left_semi")


def drop_matching(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `rows` whose `keys` do not occur in `others` or contain a null (left anti join)."""
    return skew_join(rows, others.select(*keys).distinct(), keys, "left_anti")


def flag_matching(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column `name` indicating whether a row's `keys` occur in `others`."""
    flagged_keys = others.select(*keys).distinct().withColumn(name, lit(True))
    return skew_join(rows, flagged_keys, keys, "left").fillna(False, name)


def bloom_semi_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi join like `keep_matching`, optimized for wide `rows`, which must be deterministic.

    A Bloom filter selects candidate rows, and only their keys are shuffled to find false positives.
    The full rows are not shuffled as long as Spark broadcasts the false positives. Runs Spark jobs.
    """
    candidates = rows.dropna(subset=list(keys)).filter(might_occur_in(others, keys))
    false_positives = materialize(drop_matching(candidates.select(*keys), others, keys))
    return drop_matching(candidates, false_positives, keys)
