"""Sensitivity of the estimates and their grades to the review's two thresholds.

Each input row is aggregated once, grouped by the number of thresholds it passes. Only the
aggregates are then exploded per threshold.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when, zeroifnull

from assaylens.functions import aggregates, metrics
from assaylens.plans import eqa, qc
from assaylens.plans.catalog import get_distinct_measurands
from assaylens.plans.targets import get_current_limits
from assaylens.schemas import MEASURAND_KEY

MIN_COUNTS = (1, 5, 10, 20, 50)
BIAS_LIMITS = (25, 50, 75, 100)


def _count_passed_thresholds(
    thresholds: Sequence[int], predicate: Callable[[int], Column]
) -> Column:
    return sum(when(predicate(threshold), 1).otherwise(0) for threshold in thresholds)


def _explode_passed_thresholds(thresholds_loosest_first: Sequence[int]) -> Column:
    return explode(F.slice(lit(thresholds_loosest_first), 1, col("n_passed")))


def qc_threshold_sensitivity(
    lots: DataFrame,
    mappings: DataFrame,
    targets: DataFrame,
    min_counts: Sequence[int] = MIN_COUNTS,
) -> DataFrame:
    """Compute each measurand's CV and grade for each minimum number of points per lot."""
    thresholds = sorted(set(min_counts))
    totals = (
        lots.withColumn(
            "n_passed",
            _count_passed_thresholds(
                thresholds, lambda min_count: col("n") >= min_count
            ),
        )
        .groupBy(*MEASURAND_KEY, "n_passed")
        .agg(count("*").alias("n_lots"), *aggregates.cv_totals(col("cv_pct")))
        .withColumn("min_count", _explode_passed_thresholds(thresholds))
        .groupBy(*MEASURAND_KEY, "min_count")
        .agg(*aggregates.sum_columns("n_lots", *aggregates.CV_TOTALS))
    )
    scenarios = get_distinct_measurands(mappings).withColumn(
        "min_count", explode(lit(thresholds))
    )
    return (
        qc.estimate_imprecision(scenarios, totals, ["min_count"])
        .join(get_current_limits(targets), MEASURAND_KEY, "left")
        .select(
            *MEASURAND_KEY,
            "min_count",
            zeroifnull("n_lots").alias("n_lots"),
            "cv_pct",
            metrics.grade(col("cv_pct"), "cv").alias("cv_grade"),
        )
    )


def eqa_limit_sensitivity(
    clean_results: DataFrame,
    mappings: DataFrame,
    targets: DataFrame,
    limits: Sequence[int] = BIAS_LIMITS,
) -> DataFrame:
    """Compute each measurand's bias and grade for each outlier limit.

    `clean_results` must have been filtered with an outlier limit of at least `max(limits)`.
    """
    thresholds = sorted(set(limits), reverse=True)
    binned = clean_results.withColumn(
        "n_passed", _count_passed_thresholds(thresholds, eqa.bias_below)
    )
    bin_totals = eqa.aggregate_series_totals(binned, ["n_passed"])
    totals = bin_totals.withColumn("bias_limit", _explode_passed_thresholds(thresholds))
    scenarios = get_distinct_measurands(mappings).withColumn(
        "bias_limit", explode(lit(thresholds))
    )
    return (
        eqa.estimate_bias(scenarios, totals, mappings, ["bias_limit"])
        .join(get_current_limits(targets), MEASURAND_KEY, "left")
        .select(
            *MEASURAND_KEY,
            "bias_limit",
            "n_specimens",
            "bias_mean",
            "bias_expanded",
            metrics.grade(col("bias_mean"), "bias").alias("bias_grade"),
        )
    )
