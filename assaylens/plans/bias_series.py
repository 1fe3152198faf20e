"""Stability of each series' bias over time and across concentrations."""

from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    col,
    collect_list,
    count,
    get,
    isnotnull,
    max_by,
    pandas_udf,
    posexplode,
    size,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from assaylens.functions import aggregates, metrics
from assaylens.functions.dates import utc_month
from assaylens.operators.joins import keep_matching, skew_join
from assaylens.operators.ordered import (
    with_row_number,
    with_running_total,
    sketched,
    with_bounded_window,
)
from assaylens.plans.catalog import get_distinct_measurands, build_series_links
from assaylens.plans.eqa import RESULT_COLUMNS, eqa_summary, filter_series_results
from assaylens.schemas import MEASURAND_KEY, SERIES_KEY, SPECIMEN_KEY
from assaylens.storage import materialize

# Well above the rounding error of the few floating-point operations that score a split.
_TIE_TOLERANCE = 1e-9


def filter_dated_results(clean_results: DataFrame) -> DataFrame:
    """Keep the results that belong to a series and have a non-null `tested_at`."""
    return filter_series_results(clean_results).where(isnotnull("tested_at"))


def rolling_bias(clean_results: DataFrame, n_results: int = 12) -> DataFrame:
    """Compute the rolling mean and SD of each series' bias over the trailing `n_results` rows."""

    def trailing_totals(series_window: WindowSpec) -> dict[str, Column]:
        trailing_window = series_window.rowsBetween(1 - n_results, 0)
        tenths = col("tenths")
        totals = count(tenths), F.sum(tenths), F.sum(tenths * tenths)
        return {
            name: total.over(trailing_window)
            for name, total in zip(aggregates.BIAS_TOTALS, totals)
        }

    order_by = ["tested_at", "result_id"]
    dated_results = sketched(
        filter_dated_results(clean_results).select(*SERIES_KEY, *order_by, "bias_pct"),
        SERIES_KEY,
        order_by,
    )
    numbered = with_row_number(dated_results, SERIES_KEY, order_by, "seq_no")
    results = numbered.withColumn("tenths", aggregates.bias_tenths())
    return with_bounded_window(
        results, SERIES_KEY, "seq_no", trailing_totals, n_results - 1
    ).select(
        "result_id",
        *SERIES_KEY,
        "seq_no",
        "bias_pct",
        col("n_results").cast("int").alias("n_window"),
        aggregates.bias_mean().alias("rolling_mean"),
        aggregates.bias_sd().alias("rolling_sd"),
    )


def bias_by_concentration(clean_results: DataFrame, n_bands: int = 3) -> DataFrame:
    """Compute each series' bias per quantile band of the target. Equal targets share a band."""
    target_totals = materialize(
        filter_series_results(clean_results)
        .groupBy(*SERIES_KEY, "target")
        .agg(*aggregates.bias_totals())
    )
    n_results = col("n_results")
    ranked = with_running_total(
        target_totals,
        SERIES_KEY,
        ["target"],
        n_results,
        "n_reached",
        group_total="n_all",
    )
    n_below = col("n_reached") - n_results
    band = 1 + call_function("div", n_bands * n_below, col("n_all"))
    return (
        ranked.groupBy(*SERIES_KEY, band.cast("int").alias("band"))
        .agg(
            *aggregates.sum_columns(*aggregates.BIAS_TOTALS),
            F.min("target").alias("target_min"),
            F.max("target").alias("target_max"),
        )
        .withColumns(
            {"bias_mean": aggregates.bias_mean(), "bias_sd": aggregates.bias_sd()}
        )
        .drop("bias_sum", "bias_squares")
    )


def _find_best_split_exact(splits: pd.Series) -> pd.Series:
    """Return the index of the first split with the highest gain, using exact arithmetic."""

    def gain(split: dict) -> Fraction:
        return Fraction(
            int(split["contrast"]) ** 2, int(split["n_before"]) * int(split["n_after"])
        )

    return splits.map(
        lambda candidates: max(
            range(len(candidates)), key=lambda i: gain(candidates[i])
        )
    )


def detect_bias_shifts(clean_results: DataFrame, min_side: int = 8) -> DataFrame:
    """Find each series' best change point month, with at least `min_side` results on each side.

    Results are pre-aggregated by month, which bounds the size of every window partition. Splits
    are scored in double precision; only near-ties go to a pandas UDF for exact comparison.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    preceding_window = series_window.orderBy("shift_month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    n = col("n_results")
    n_before = col("n_before")
    n_after = col("n_after")
    total = col("bias_sum")
    sum_before = col("sum_before")
    contrast = (
        sum_before.cast("decimal(19, 0)") * n - total.cast("decimal(19, 0)") * n_before
    )
    # Gain is the split's reduction in the sum of squared deviations; the totals are in tenths.
    gain = F.pow(col("contrast").cast("double"), 2) / n_before / n_after / n / 100
    split = struct("shift_month", n_before, n_after, sum_before, "contrast", "gain")
    candidates = materialize(
        filter_dated_results(clean_results)
        .groupBy(*SERIES_KEY, utc_month("tested_at").alias("shift_month"))
        .agg(*aggregates.bias_totals())
        .select(
            *SERIES_KEY,
            "shift_month",
            F.sum(n).over(preceding_window).alias("n_before"),
            F.sum(total).over(preceding_window).alias("sum_before"),
            *(
                F.sum(name).over(series_window).alias(name)
                for name in aggregates.BIAS_TOTALS
            ),
        )
        .withColumns({"n_after": n - n_before, "contrast": contrast})
        .where((n_before >= min_side) & (n_after >= min_side))
        .withColumn("gain", gain)
        .withColumn("top_gain", F.max("gain").over(series_window))
        .where(col("gain") >= col("top_gain") * (1 - _TIE_TOLERANCE))
        .groupBy(*SERIES_KEY, *aggregates.BIAS_TOTALS)
        .agg(sort_array(collect_list(split)).alias("splits"))
    )
    is_unique = size("splits") == 1
    best_index = pandas_udf(_find_best_split_exact, "int")("splits")
    return (
        candidates.where(is_unique)
        .withColumn("best", get("splits", 0))
        .union(
            candidates.where(~is_unique).withColumn("best", get("splits", best_index))
        )
        .select(*SERIES_KEY, *aggregates.BIAS_TOTALS, "best.*")
        .select(
            *SERIES_KEY,
            "shift_month",
            n_before,
            n_after,
            (sum_before / (n_before * 10)).alias("mean_before"),
            ((total - sum_before) / (n_after * 10)).alias("mean_after"),
            try_divide("gain", aggregates.bias_sum_squared_deviations()).alias(
                "explained"
            ),
        )
    )


def observed_ratio_bias(clean_results: DataFrame, mappings: DataFrame) -> DataFrame:
    """Compare each ratio's observed bias, in specimens with both operands, to its derived bias."""
    roles = posexplode(array("ratio_numerator", "ratio_denominator")).alias(
        "role", "operand"
    )
    links = build_series_links(mappings).withColumnRenamed("measurand", "operand")
    operand_series = materialize(
        skew_join(
            get_distinct_measurands(mappings).select(*MEASURAND_KEY, roles),
            links,
            ["assay", "operand"],
        )
        .select(*MEASURAND_KEY, "role", *SERIES_KEY)
        .distinct()
    )
    clean_results = materialize(
        keep_matching(clean_results, operand_series, SERIES_KEY).select(*RESULT_COLUMNS)
    )
    latest_results = (
        clean_results.where(isnotnull("specimen"))
        .groupBy(*SPECIMEN_KEY)
        .agg(
            F.max("result_id").alias("newest"),
            max_by("bias_pct", "result_id").alias("bias"),
        )
    )
    numerator, denominator = (
        max_by("bias", when(col("role") == role, col("newest"))) for role in (0, 1)
    )
    observed = (
        skew_join(latest_results, operand_series, SERIES_KEY)
        .groupBy(*MEASURAND_KEY, "scheme", "specimen")
        .agg(metrics.ratio_bias(numerator, denominator).alias("pair_bias"))
        .where(isnotnull("pair_bias"))
        .groupBy(*MEASURAND_KEY)
        .agg(
            count("*").alias("n_pairs"),
            avg("pair_bias").alias("observed_mean"),
            stddev_samp("pair_bias").alias("observed_sd"),
        )
    )
    derived = eqa_summary(clean_results, mappings).withColumnRenamed(
        "bias_mean", "derived_bias"
    )
    return observed.join(derived.select(*MEASURAND_KEY, "derived_bias"), MEASURAND_KEY)
