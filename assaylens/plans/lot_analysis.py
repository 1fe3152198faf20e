"""Cross-checks for the unweighted lot average: spread, pooled CV and instrument agreement."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    rint,
    sequence,
    sqrt,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
)

from assaylens.functions import aggregates
from assaylens.functions.numbers import is_finite, nan_to_null
from assaylens.operators.joins import skew_join
from assaylens.operators.ordered import with_running_total
from assaylens.plans.qc import MIN_COUNT, filter_large_lots
from assaylens.schemas import MEASURAND_KEY
from assaylens.storage import materialize

# At or above this max/min ratio, lots are treated as different levels and are not averaged.
MAX_LOT_SPREAD = 2
# Lots measured on more instruments than this are split into tiles to spread the self-join across tasks.
_INSTRUMENTS_PER_TILE = 64


def conditional_means(lots: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Average lot mean and uncertainty per measurand; each is null unless its spread is below the limit."""
    agg_exprs = []
    for name in ("mean", "uom"):
        spread = nan_to_null(try_divide(F.max(name), F.min(name)))
        level = when(spread < MAX_LOT_SPREAD, nan_to_null(avg(name)))
        agg_exprs += [spread.alias(f"{name}_spread"), level.alias(f"{name}_level")]
    large_lots = filter_large_lots(lots, min_count)
    return large_lots.groupBy(*MEASURAND_KEY).agg(
        count("*").alias("n_lots"), *agg_exprs
    )


def pooled_cv(lots: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Compute the mean, exact median and pooled CV (weighted by degrees of freedom) per measurand."""
    cv = col("cv_pct")
    n_lots = col("n_lots")
    degrees_freedom = col("degrees_freedom")
    cv_counts = materialize(
        filter_large_lots(lots, min_count)
        .filter(is_finite(cv))
        .groupBy(*MEASURAND_KEY, cv)
        .agg(count("*").alias("n_lots"), F.sum(col("n") - 1).alias("degrees_freedom"))
    )
    twice_running_count = 2 * col("n_reached")
    total_count = col("n_all")
    lower_median = F.min(when(twice_running_count >= total_count, cv))
    upper_median = F.min(when(twice_running_count > total_count, cv))
    scaled_cv = rint(cv * 100)
    pooled_variance = try_divide(
        F.sum(degrees_freedom * scaled_cv * scaled_cv), F.sum(degrees_freedom)
    )
    return (
        with_running_total(
            cv_counts, MEASURAND_KEY, [cv], n_lots, "n_reached", group_total="n_all"
        )
        .groupBy(*MEASURAND_KEY)
        .agg(
            *aggregates.sum_columns("n_lots", "degrees_freedom"),
            (F.sum(n_lots * scaled_cv) / (F.sum(n_lots) * 100)).alias("mean_cv"),
            (sqrt(pooled_variance) / 100).alias("pooled_cv"),
            ((lower_median + upper_median) / 2).alias("median_cv"),
        )
    )


def compare_instruments(lots: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Compute the percent difference in means for each instrument pair over their shared lots.

    Output size is quadratic in the number of instruments that share a lot.
    Each lot is pre-aggregated to one row per instrument before the self-join.
    """
    lot_key = [*MEASURAND_KEY, "lot", "period_end"]
    readings = materialize(
        filter_large_lots(lots, min_count)
        .filter((col("mean") > 0) & is_finite("cv_pct"))
        .dropna(subset=["instrument", "lot"])
        .groupBy(*lot_key, "instrument")
        .agg(avg("mean").alias("mean"), avg("cv_pct").alias("cv"))
    )
    tile_counts = readings.groupBy(*lot_key).agg(
        ceil(count("*") / _INSTRUMENTS_PER_TILE).alias("n_tiles")
    )
    tiled = skew_join(
        readings, tile_counts.filter(col("n_tiles") > 1), lot_key, "left"
    ).fillna(1, "n_tiles")

    def build_join_side(suffix: str, tile: Column) -> DataFrame:
        suffixed_cols = [
            col(name).alias(f"{name}_{suffix}") for name in ("instrument", "mean", "cv")
        ]
        return tiled.select(*lot_key, *suffixed_cols, tile.alias("tile"))

    salted = build_join_side("a", pmod(xxhash64("instrument"), col("n_tiles")))
    replicated = build_join_side("b", explode(sequence(lit(0), col("n_tiles") - 1)))
    diff_pct = 200 * (col("mean_b") - col("mean_a")) / (col("mean_a") + col("mean_b"))
    return (
        skew_join(salted, replicated, [*lot_key, "tile"])
        .filter(col("instrument_a") < col("instrument_b"))
        .groupBy(*MEASURAND_KEY, "instrument_a", "instrument_b")
        .agg(
            count("*").alias("n_lots"),
            avg(diff_pct).alias("diff_mean"),
            stddev_samp(diff_pct).alias("diff_sd"),
            avg("cv_a").alias("cv_a"),
            avg("cv_b").alias("cv_b"),
        )
    )
