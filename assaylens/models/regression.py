"""Least-squares fits per measurand, solved in closed form from aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from assaylens.functions import aggregates
from assaylens.functions.numbers import is_finite, nan_to_null
from assaylens.operators.joins import skew_join
from assaylens.plans.catalog import build_series_links
from assaylens.plans.qc import MIN_COUNT, filter_large_lots
from assaylens.schemas import MEASURAND_KEY, SERIES_KEY
from assaylens.storage import materialize

# The relative variance of a 20 percent CV, the usual limit of quantitation.
_QUANTITATION_VARIANCE = 0.04


def fit_bias_trend(
    clean_df: DataFrame, mappings: DataFrame, min_results: int = 10
) -> DataFrame:
    """Fit a linear regression of bias on target per measurand and flag significant slopes.

    Each series is first aggregated to central moments, which are then pooled around the
    measurand's means. This avoids the catastrophic cancellation of raw sums of squares.
    """
    n = col("n_results")
    series_stats = materialize(
        clean_df.groupBy(*SERIES_KEY)
        .agg(
            *aggregates.bias_totals(),
            F.min("target").alias("target_min"),
            F.max("target").alias("target_max"),
            avg("target").alias("target_mean"),
            var_pop("target").alias("variance"),
            covar_pop("target", "bias_pct").alias("covariance"),
        )
        .transform(skew_join, build_series_links(mappings), SERIES_KEY)
    )
    measurand_means = (
        series_stats.groupBy(*MEASURAND_KEY)
        .agg(
            (F.sum(n * col("target_mean")) / F.sum(n)).alias("x_centre"),
            (F.sum("bias_sum") / (F.sum(n) * 10)).alias("y_centre"),
            (
                (F.sum(n) >= min_results) & (F.min("target_min") < F.max("target_max"))
            ).alias("fit"),
        )
        .filter("fit")
    )
    dx = col("target_mean") - col("x_centre")
    dy = aggregates.bias_mean() - col("y_centre")
    moments = (
        skew_join(series_stats, measurand_means, MEASURAND_KEY)
        .groupBy(*MEASURAND_KEY, "x_centre", "y_centre")
        .agg(
            *aggregates.sum_columns(*aggregates.BIAS_TOTALS),
            F.sum(n * (col("variance") + dx * dx)).alias("sxx"),
            F.sum(n * (col("covariance") + dx * dy)).alias("sxy"),
        )
        .withColumn("syy", aggregates.bias_sum_squared_deviations())
    )
    sxx = col("sxx")
    sxy = col("sxy")
    syy = col("syy")
    slope = when(syy == 0, 0.0).otherwise(nan_to_null(try_divide(sxy, sxx)))
    residual_ss = when(slope * sxy > syy, 0.0).otherwise(syy - slope * sxy)
    slope_se = sqrt(try_divide(try_divide(residual_ss, n - 2), sxx))
    return moments.select(
        *MEASURAND_KEY,
        n,
        (col("y_centre") - slope * col("x_centre")).alias("intercept"),
        slope.alias("slope"),
        slope_se.alias("slope_se"),
        (1 - try_divide(residual_ss, syy)).alias("r_squared"),
        (F.abs(slope) > 2 * slope_se).alias("bias_varies"),
    )


def fit_precision_profile(
    lots: DataFrame,
    min_count: int = MIN_COUNT,
    min_lots: int = 4,
    min_span: float = 1.5,
) -> DataFrame:
    """Fit (uom / mean)^2 = a / mean^2 + b per measurand, weighted by degrees of freedom.

    `a` is the variance at zero concentration and `b` the relative variance at high concentration.
    Both must be non-negative: if the unconstrained fit makes one negative, it is fixed at zero and
    the other is refitted. A measurand needs `min_lots` lots whose means span a factor of `min_span`.
    """
    mean, uom = col("mean"), col("uom")
    weight = col("n") - 1
    x = F.pow(mean, -2)
    y = F.pow(uom / mean, 2)
    terms = {"x": x, "y": y, "xx": x * x, "xy": x * y}
    weighted_means = (
        filter_large_lots(lots, min_count)
        .filter(is_finite(mean) & is_finite(uom) & (mean > 0) & (uom > 0))
        .groupBy(*MEASURAND_KEY)
        .agg(
            count("*").alias("n_lots"),
            (F.max(mean) >= min_span * F.min(mean)).alias("wide_enough"),
            *(
                try_divide(F.sum(weight * term), F.sum(weight)).alias(name)
                for name, term in terms.items()
            ),
        )
        .filter((col("n_lots") >= min_lots) & col("wide_enough"))
    )
    x, y, xx, xy = map(col, terms)
    unconstrained_a = nan_to_null(try_divide(xy - x * y, xx - x * x))
    unconstrained_b = y - unconstrained_a * x
    a = (
        when(unconstrained_a < 0, 0.0)
        .when(unconstrained_b < 0, try_divide(xy, xx))
        .otherwise(unconstrained_a)
    )
    b = (
        when(unconstrained_a < 0, y)
        .when(unconstrained_b < 0, 0.0)
        .otherwise(unconstrained_b)
    )
    variance_headroom = _QUANTITATION_VARIANCE - col("b")
    return weighted_means.withColumns({"a": a, "b": b}).select(
        *MEASURAND_KEY,
        "n_lots",
        sqrt("a").alias("sd_floor"),
        (100 * sqrt("b")).alias("cv_plateau"),
        when(variance_headroom > 0, sqrt(col("a") / variance_headroom)).alias(
            "level_cv20"
        ),
    )
