"""Nearest-neighbour join: match each row to the candidate in its group with the closest value.

Rows and candidates are sorted together in chunks, and each row is compared only with the preceding
and following candidate. This scales to groups with very many rows and candidates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from assaylens.operators.joins import skew_join
from assaylens.operators.ordered import SortOrder, sketched, with_nearest_non_null
from assaylens.operators.rows import union_by_name
from assaylens.storage import materialize_and_count


def _distance(value: Column) -> Column:
    return F.abs(value - col("_at"))


def _candidate_score(point: Column) -> Column:
    """Return a sortable struct that is greater for a better match, or null if `point` is null."""
    closeness = -_distance(point["_at"])
    entry = point["_entry"].alias("_entry")
    return when(isnotnull(point), struct(closeness.alias("closeness"), entry))


def nearest_join(
    rows: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    on: tuple[str, str],
    preference: SortOrder,
    identity: Sequence[str],
) -> DataFrame:
    """Add the columns of the nearest candidate with the same `keys`, or nulls if there is none.

    `on` names a numeric column of `rows` and one of `candidates`; both must be finite. Ties go to
    the candidate with the greatest `preference`. `identity` must uniquely identify the rows of a
    group. Null keys never match. Runs Spark jobs.
    """
    payload_cols = [name for name in candidates.columns if name not in keys]
    entry = struct(
        struct(*preference).alias("rank"), struct(*payload_cols).alias("columns")
    )
    by_value = candidates.dropna(subset=keys).groupBy(*keys, col(on[1]).alias("_at"))
    deduplicated = sketched(by_value.agg(F.max(entry).alias("_entry")), keys, ["_at"])
    points = with_nearest_non_null(
        deduplicated, keys, ["_at"], col("_at"), "_lower", "_higher"
    ).select(*keys, "_at", struct("_at", "_entry", "_lower", "_higher").alias("_point"))

    order = ["_at", *identity]
    below = col("_below")
    above = col("_above")
    merged = sketched(
        union_by_name([rows.withColumn("_at", col(on[0])), points]), keys, order
    )
    with_neighbours = with_nearest_non_null(
        merged, keys, order, col("_point"), "_below", "_above"
    )
    best = greatest(_candidate_score(below), _candidate_score(above))
    outer_distance = least(_distance(below["_lower"]), _distance(above["_higher"]))
    is_ambiguous = coalesce(outer_distance == -best["closeness"], lit(False))
    matches = with_neighbours.filter(isnull("_point")).withColumns(
        {"_best": best, "_blurred": is_ambiguous}
    )
    matches = matches.select(*rows.columns, "_at", "_best", "_blurred")
    matches, n_ambiguous = materialize_and_count(matches, col("_blurred"))

    if n_ambiguous:
        # Distinct, far-off values can round to the same distance, so compare all candidates in the group.
        ambiguous_values = matches.filter("_blurred").select(*keys, "_at").distinct()
        grouped_candidates = skew_join(
            ambiguous_values, points.drop("_at"), keys
        ).groupBy(*keys, "_at")
        best_candidates = grouped_candidates.agg(
            F.max(_candidate_score(col("_point"))).alias("_winner")
        )
        matches = skew_join(matches, best_candidates, [*keys, "_at"], "left")
        matches = matches.withColumn("_best", coalesce("_winner", "_best"))
    return matches.select(*rows.columns, "_best._entry.columns.*")
