"""Distinguish chemical interference from other causes of outlying results.

A specimen is an outlier if its bias is far from the baseline bias of its series. Each outlier is
classified by its pattern:

- `transcription_slip`: shifting its decimal point would bring it within tolerance
- `level_shift`: many nearby specimens deviate the same way, so the method itself has changed
- `interference`: it is part of a short streak of outliers in the same direction, as happens when
  one batch of material contains a substance that the method mistakes for the analyte
- `scatter`: it is an isolated outlier
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lead,
    length,
    lit,
    log10,
    median,
    percentile,
    rint,
    signum,
    when,
    zeroifnull,
)

from assaylens.functions.numbers import is_finite
from assaylens.operators.joins import flag_matching, skew_join
from assaylens.operators.ordered import with_row_number, with_bounded_window
from assaylens.operators.rows import first_matching_reason, last_per_key, union_by_name
from assaylens.plans import eqa
from assaylens.plans.bias_distribution import SD_PER_MAD
from assaylens.schemas import SERIES_KEY, SPECIMEN_KEY
from assaylens.storage import materialize

# An outlier deviates from the baseline by more than both limits: robust SDs and percentage points.
MIN_SDS = 3.0
MIN_EXCESS_PCT = 15.0
# Maximum number of consecutive specimens that an interference can affect.
MAX_STREAK = 5

# Weight of the prior (zero bias and the pooled MAD), in pseudo-observations per series.
_PRIOR_RESULTS = 2


def _estimate_baseline_bias(specimens: DataFrame) -> DataFrame:
    """Estimate `usual_bias` and `robust_sd` for every series, including very short ones.

    Both are median-based, so they are robust to a streak covering nearly half the series. They are
    computed from the series' histogram, in which all gross outliers share a single null bin.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    bias = col("bias")
    n = col("count")
    plausible_bias = when(eqa.bias_below(eqa.BIAS_LIMIT), col("bias_pct")).alias("bias")
    histograms = (
        specimens.groupBy(*SERIES_KEY, plausible_bias)
        .count()
        .withColumn("seen", lit(True))
    )
    prior = {"bias": lit(0.0), "count": lit(_PRIOR_RESULTS)}
    deviation = when(col("seen"), F.abs(bias - col("usual_bias")))
    series_stats = materialize(
        union_by_name(
            [histograms, histograms.select(*SERIES_KEY).distinct().withColumns(prior)]
        )
        .withColumn("usual_bias", percentile(bias, 0.5, n).over(series_window))
        .groupBy(*SERIES_KEY, "usual_bias")
        .agg(
            percentile(deviation, 0.5, n).alias("mad"),
            F.sum(when(deviation.isNotNull(), n).otherwise(0)).alias("n_results"),
        )
    )
    pooled_mad = (
        series_stats.filter(col("n_results") > 1)
        .agg(median(F.round("mad", 2)))
        .first()[0]
        or 0.0
    )
    weight = greatest(col("n_results") - 1, lit(0))
    mad = (weight * zeroifnull("mad") + _PRIOR_RESULTS * pooled_mad) / (
        weight + _PRIOR_RESULTS
    )
    return series_stats.select(
        *SERIES_KEY, "usual_bias", (SD_PER_MAD * mad).alias("robust_sd")
    )


def _score_specimens(
    eqa_results: DataFrame, min_sds: float, min_excess_pct: float
) -> DataFrame:
    """Number the latest version of each specimen and flag outliers with their direction (`side`)."""
    versions_df = eqa.with_bias(eqa_results.dropna(subset=SPECIMEN_KEY)).select(
        *SPECIMEN_KEY, "result_id", "received_at", "result", "target", "bias_pct"
    )
    latest_df = last_per_key(versions_df, SPECIMEN_KEY, ["received_at", "result_id"])
    specimens = materialize(latest_df.filter(is_finite("bias_pct")).drop("received_at"))
    # Sort by name length first, so that '99C' comes before '100A'.
    numbered_df = with_row_number(
        specimens, SERIES_KEY, [length("specimen"), "specimen"], "specimen_no"
    )

    tolerance = greatest(min_sds * col("robust_sd"), lit(min_excess_pct))
    recovery = 100 * col("result") / col("target")
    baseline_recovery = 100 + col("usual_bias")
    decimal_shift = rint(log10(recovery / baseline_recovery))
    corrected_recovery = recovery * F.pow(lit(10.0), -decimal_shift)
    is_decimal_error = (decimal_shift != 0) & (
        F.abs(corrected_recovery - baseline_recovery) <= tolerance
    )
    excess = col("bias_pct") - col("usual_bias")
    return (
        skew_join(numbered_df, _estimate_baseline_bias(specimens), SERIES_KEY)
        .withColumns(
            {
                "excess_pct": excess,
                "unusual": F.abs(excess) > tolerance,
                "slipped": coalesce(is_decimal_error, lit(False)),
            }
        )
        .withColumn("side", when(col("unusual") & ~col("slipped"), signum(excess)))
    )


def discover_interference(
    eqa_results: DataFrame,
    exclusions: DataFrame,
    min_sds: float = MIN_SDS,
    min_excess_pct: float = MIN_EXCESS_PCT,
    max_streak: int = MAX_STREAK,
) -> DataFrame:
    """Return every outlier specimen with its likely `cause`.

    `proposed` marks interferences that are not yet on the exclusion list. Detection does not use
    the list, so `already_excluded` shows how well the rule agrees with manual review.
    """
    side = col("side")

    def build_streak_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "in_streak": (lag(side).over(window) == side)
            | (lead(side).over(window) == side),
            "n_alike": side
            * F.sum(side).over(window.rowsBetween(-max_streak, max_streak)),
        }

    cause_rules = {
        "transcription_slip": col("slipped"),
        "level_shift": col("n_alike") > max_streak,
        "interference": col("in_streak"),
        "scatter": lit(True),
    }
    scored_df = _score_specimens(eqa_results, min_sds, min_excess_pct)
    return (
        with_bounded_window(
            scored_df,
            SERIES_KEY,
            "specimen_no",
            build_streak_columns,
            max_streak,
            max_streak,
        )
        .filter("unusual")
        .transform(flag_matching, exclusions, SPECIMEN_KEY, "already_excluded")
        .withColumn("cause", first_matching_reason(cause_rules))
        .select(
            *SPECIMEN_KEY,
            "result_id",
            "bias_pct",
            "excess_pct",
            "robust_sd",
            "cause",
            "already_excluded",
            ((col("cause") == "interference") & ~col("already_excluded")).alias(
                "proposed"
            ),
        )
    )
