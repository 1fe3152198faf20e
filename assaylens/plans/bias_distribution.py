"""Bias statistics that require the full distribution rather than aggregate totals.

A clean bias is an integer number of tenths within the outlier limit: at most 1,999 distinct values
under the default limit of 100. A series of any length therefore reduces losslessly to a small
histogram, and the iterative algorithms below run on that instead of rescanning the results.
"""

import functools
import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnotnull,
    pandas_udf,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from assaylens.functions import aggregates
from assaylens.operators.rows import repartition_across_cores
from assaylens.plans.eqa import filter_series_results
from assaylens.schemas import SERIES_KEY

# Algorithm A of ISO 13528: the MAD-to-SD scale factor, the clipping threshold in SDs,
# the correction for clipping, and the stopping criteria.
SD_PER_MAD = 1.483
_CLIP_SDS = 1.5
_CLIP_CORRECTION = 1.134
_TOLERANCE = 1e-6
_MAX_ITERATIONS = 50

# Quantiles of the peer benchmark, in thousandths.
_QUANTILES_PER_MILLE = (25, 500, 975)


def _count_bias_frequencies(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    return results.groupBy(*keys, aggregates.bias_tenths().alias("tenths")).count()


def build_bias_histograms(clean_results: DataFrame) -> DataFrame:
    """Build a histogram per series: distinct biases in `tenths`, ascending, with their `counts`."""
    bins = sort_array(collect_list(struct("tenths", "count")))
    return (
        repartition_across_cores(
            _count_bias_frequencies(filter_series_results(clean_results), SERIES_KEY),
            *SERIES_KEY,
        )
        .groupBy(*SERIES_KEY)
        .agg(
            bins.alias("bins"),
            F.sum("count").alias("n_results"),
            F.sum(col("count") * col("tenths")).alias("bias_sum"),
        )
        .withColumns({"tenths": col("bins.tenths"), "counts": col("bins.count")})
        .drop("bins")
    )


def _apply_estimator(
    histograms: DataFrame,
    estimator: Callable[..., tuple],
    schema_ddl: str,
    *extra_cols: str,
) -> DataFrame:
    """Apply `estimator` to each histogram, adding an `estimate` struct of type `schema_ddl`."""
    schema = StructType.fromDDL(schema_ddl)
    field_names = schema.names

    def estimate_batch(*columns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(estimator, *columns)), columns=field_names)

    estimate = pandas_udf(estimate_batch, schema)("tenths", "counts", *extra_cols)
    return histograms.withColumn("estimate", estimate)


def _weighted_median(values: np.ndarray, counts: np.ndarray) -> float:
    order = np.argsort(values)
    cum_counts = counts[order].cumsum()
    lower, upper = np.searchsorted(
        cum_counts, [(cum_counts[-1] + 1) // 2, cum_counts[-1] // 2 + 1]
    )
    return (values[order[lower]] + values[order[upper]]) / 2


def _algorithm_a(tenths: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    values = tenths / 10
    weights = counts.astype(float)
    n = counts.sum()
    mean = _weighted_median(values, counts)
    sd = SD_PER_MAD * _weighted_median(np.abs(values - mean), counts)
    for _ in range(_MAX_ITERATIONS if sd > 0 else 0):
        clipped = np.minimum(
            np.maximum(values, mean - _CLIP_SDS * sd), mean + _CLIP_SDS * sd
        )
        new_mean = weights @ clipped / n
        new_sd = (
            _CLIP_CORRECTION
            * (weights @ np.square(clipped - new_mean) / (n - 1)) ** 0.5
        )
        delta = max(abs(new_mean - mean), abs(new_sd - sd))
        mean, sd = new_mean, new_sd
        if delta <= _TOLERANCE:
            break
    return mean, sd


def estimate_robust_bias(clean_results: DataFrame, min_results: int = 5) -> DataFrame:
    """Estimate an outlier-robust mean and SD of each series' bias (ISO 13528 Algorithm A)."""
    histograms = build_bias_histograms(clean_results).where(
        col("n_results") >= min_results
    )
    estimates = _apply_estimator(
        histograms, _algorithm_a, "robust_mean double, robust_sd double"
    )
    return estimates.select(*SERIES_KEY, "n_results", "estimate.*")


def _sigma_clip(
    max_sds: int, tenths: np.ndarray, counts: np.ndarray
) -> tuple[int, int, int, int]:
    """Return the count, sum and sum of squares after clipping, and the number of clipping passes.

    Integer arithmetic keeps the threshold comparison exact.
    """
    values = tenths.astype(object)
    weights = counts.astype(object)
    prefix_sums = np.cumsum(
        [np.append(0, weights * values**power) for power in range(3)], axis=1
    )
    # The retained values are always a contiguous slice of the sorted values.
    start, end, n_passes = 0, len(tenths), 0
    while True:
        n, total, sum_squares = prefix_sums[:, end] - prefix_sums[:, start]
        scaled_limit = math.isqrt(
            max_sds**2 * n * (n * sum_squares - total**2) // max(n - 1, 1)
        )
        lower = -((scaled_limit - total) // n)
        upper = (total + scaled_limit) // n
        new_bounds = (
            np.searchsorted(tenths, [lower, upper + 1]).clip(start, end).tolist()
        )
        if new_bounds == [start, end]:
            return n, total, sum_squares, n_passes
        (start, end), n_passes = new_bounds, n_passes + 1


def sigma_clip_outliers(clean_results: DataFrame, max_sds: int = 3) -> DataFrame:
    """Compute each series' bias after iteratively dropping results beyond `max_sds` SDs."""
    schema_ddl = "n_results bigint, bias_sum bigint, bias_squares bigint, n_rounds int"
    return (
        _apply_estimator(
            build_bias_histograms(clean_results),
            functools.partial(_sigma_clip, max_sds),
            schema_ddl,
        )
        .select(*SERIES_KEY, col("n_results").alias("n_all"), "estimate.*")
        .select(
            *SERIES_KEY,
            col("n_results").alias("n_kept"),
            (col("n_all") - col("n_results")).alias("n_removed"),
            "n_rounds",
            aggregates.bias_mean().alias("bias_mean"),
            aggregates.bias_sd().alias("bias_sd"),
        )
    )


def _bootstrap(
    n_resamples: int, tenths: np.ndarray, counts: np.ndarray, seed: int
) -> tuple[float, float]:
    rng = np.random.default_rng(int(seed) % 2**64)
    n = int(counts.sum())
    # Sampling the bin counts keeps the cost independent of the series length.
    sums = rng.multinomial(n, counts / n, n_resamples) @ tenths
    return tuple(np.quantile(sums, [0.025, 0.975], method="nearest") / (n * 10))


def bootstrap_intervals(
    clean_results: DataFrame, min_results: int = 20, n_resamples: int = 1000
) -> DataFrame:
    """Compute a nonparametric 95 percent bootstrap confidence interval for each series' mean bias.

    Each series is seeded with a hash of its key, so the intervals are reproducible.
    """
    histograms = build_bias_histograms(clean_results).where(
        col("n_results") >= min_results
    )
    seeded = histograms.withColumn("seed", xxhash64(*SERIES_KEY))
    estimator = functools.partial(_bootstrap, n_resamples)
    return _apply_estimator(
        seeded, estimator, "ci_low double, ci_high double", "seed"
    ).select(
        *SERIES_KEY,
        "n_results",
        aggregates.bias_mean().alias("bias_mean"),
        "estimate.*",
    )


def peer_quantiles(clean_results: DataFrame) -> DataFrame:
    """Compute the median and central 95 percent range of each analyte's bias across all schemes.

    The quantiles are exact: they come from a histogram, which is smaller than a quantile sketch.
    """
    analyte_window = Window.partitionBy("eqa_analyte")
    n_results = col("n_results")
    quantiles = [
        F.min(
            when(col("n_reached") * 1000 >= n_results * per_mille, col("tenths") / 10)
        ).alias(f"bias_p{per_mille:03d}")
        for per_mille in _QUANTILES_PER_MILLE
    ]
    return (
        _count_bias_frequencies(
            clean_results.where(isnotnull("eqa_analyte")), ["eqa_analyte"]
        )
        .withColumn("n_reached", F.sum("count").over(analyte_window.orderBy("tenths")))
        .withColumn("n_results", F.sum("count").over(analyte_window))
        .groupBy("eqa_analyte", n_results)
        .agg(*quantiles)
    )
