"""An exact edit-distance join that avoids comparing all pairs of names.

Each known name is split into segments. Two edits affect at most two segments, so a near match
contains all the others unchanged. Omitting each pair of segments gives a signature of the rest, and
only names that share a signature are compared. The number of signatures is bounded regardless of name
length, and each covers most of the name, so a common prefix or suffix yields few candidate pairs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    levenshtein,
    lit,
    lower,
    sequence,
    struct,
    substring,
    trim,
    xxhash64,
)

from assaylens.operators.rows import repartition_across_cores

MAX_DISTANCE = 2
_SEGMENTS = 10


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def _generate_signatures(
    names: DataFrame, keys: Sequence[str], name_col: str, max_growth: int
) -> DataFrame:
    """Hash each name with every pair of segments omitted, allowing for edits to change their length."""
    first_growth = col("first_growth")
    second_growth = col("second_growth")
    length = col("length")
    n_segments = col("n_segments")
    remaining_growth = max_growth - F.abs(first_growth)
    segmentations = (
        repartition_across_cores(names, name_col)
        .withColumn("first_growth", _explode_range(-max_growth, max_growth))
        .withColumn(
            "second_growth", _explode_range(-remaining_growth, remaining_growth)
        )
        .withColumn("length", F.length(name_col) - first_growth - second_growth)
        .filter(length >= 0)
        .withColumn("n_segments", greatest(least(length, lit(_SEGMENTS)), lit(2)))
        .withColumn("first", _explode_range(0, n_segments - 2))
        .withColumn("second", _explode_range(col("first") + 1, n_segments - 1))
    )

    def slice_segments(start: Column, stop: Column, offset: Column) -> Column:
        begin, end = (
            (boundary * length / n_segments).cast("int") for boundary in (start, stop)
        )
        return substring(name_col, begin + offset + 1, end - begin)

    first, second = col("first"), col("second")
    signature = xxhash64(
        *keys,
        length,
        first,
        second,
        slice_segments(lit(0), first, lit(0)),
        slice_segments(first + 1, second, first_growth),
        slice_segments(second + 1, n_segments, first_growth + second_growth),
    )
    return segmentations.select(*names.columns, signature.alias("signature"))


def suggest_spellings(
    names: DataFrame, known_names: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add to each row of `names` the closest `name` in `known_names` with the same `keys`.

    Case and surrounding spaces are ignored. The new columns `suggestion` and `distance` are null
    if no name is within `MAX_DISTANCE` edits; ties go to the name that sorts first.
    """
    normalized_name = lower(trim("name"))
    queries = names.withColumn("folded", normalized_name)
    candidates = known_names.groupBy(*keys, normalized_name.alias("candidate")).agg(
        F.min("name").alias("suggestion")
    )
    # Force a sort-merge join: Spark's size estimates ignore the signature fan-out, so it would broadcast.
    index = _generate_signatures(candidates, keys, "candidate", 0).hint("merge")
    nearest = (
        _generate_signatures(
            queries.select(*keys, "folded").distinct(), keys, "folded", MAX_DISTANCE
        )
        .join(index, ["signature", *keys])
        .withColumn("distance", levenshtein("folded", "candidate", MAX_DISTANCE))
        .filter(col("distance") >= 0)
        .groupBy(*keys, "folded")
        .agg(F.min(struct("distance", "suggestion")).alias("nearest"))
    )
    return queries.join(nearest, [*keys, "folded"], "left").select(
        *names.columns, "nearest.suggestion", "nearest.distance"
    )
