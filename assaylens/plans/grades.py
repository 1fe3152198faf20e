"""Reports derived from the performance review for prioritizing corrective action."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    lag,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from assaylens.functions import metrics
from assaylens.functions.numbers import is_finite, round_scaled
from assaylens.operators.rows import top_n_per_key, first_matching_reason
from assaylens.plans import performance
from assaylens.plans.catalog import named
from assaylens.plans.performance import METRIC_TO_COLUMN, ReviewInputs
from assaylens.plans.qc import MIN_COUNT
from assaylens.schemas import MEASURAND_KEY
from assaylens.storage import materialize

# Minimum sigma required for each control level.
CONTROL_LEVELS = {
    "relaxed": 6,
    "standard": 5,
    "strict": 4,
    "strictest": 3,
    "inadequate": -math.inf,
}


def _unpivot_metrics(graded: DataFrame, *keys: str) -> DataFrame:
    """Unpivot each graded row into three rows of `metric`, `value` and `grade`."""
    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            col(value_col).alias("value"),
            col(f"{metric}_grade").alias("grade"),
        )
        for metric, value_col in METRIC_TO_COLUMN.items()
    ]
    return graded.select(*keys, inline(array(*metric_structs)))


def _grade_rank(grade_col: str) -> Column:
    return array_position(lit(metrics.GRADES), col(grade_col)).cast("int")


def find_grade_changes(yearly_grades: DataFrame) -> DataFrame:
    """Return grades that changed since the measurand's previous graded year."""
    year_window = Window.partitionBy(*MEASURAND_KEY, "metric").orderBy("review_year")
    return (
        _unpivot_metrics(yearly_grades, *MEASURAND_KEY, "review_year")
        .filter(col("grade") != metrics.NOT_EVALUATED)
        .select(
            *MEASURAND_KEY,
            "metric",
            "review_year",
            lag("review_year").over(year_window).alias("previous_year"),
            lag("grade").over(year_window).alias("old_grade"),
            col("grade").alias("new_grade"),
            lag("value").over(year_window).alias("old_value"),
            col("value").alias("new_value"),
        )
        .withColumn("tiers_worse", _grade_rank("new_grade") - _grade_rank("old_grade"))
        .filter(col("tiers_worse") != 0)
    )


def grade_scorecard(graded: DataFrame) -> DataFrame:
    """Count grades per assay and metric. Rows with a null assay hold the network-wide totals."""
    grade = col("grade")
    grade_counts = [
        count_if(grade == label).alias(f"n_{label.lower().replace(' ', '_')}")
        for label in (*metrics.GRADES, metrics.NOT_EVALUATED)
    ]
    n_graded = count_if(grade != metrics.NOT_EVALUATED)
    share_met = try_divide(n_graded - count_if(grade == metrics.NOT_MET), n_graded)
    return (
        _unpivot_metrics(graded, "assay")
        .groupingSets([["assay", "metric"], ["metric"]], "assay", "metric")
        .agg(*grade_counts, share_met.alias("share_met"))
    )


def find_worst_measurands(
    inputs: ReviewInputs, n: int = 3, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each assay's top `n` measurands by total-to-allowable error ratio, with the main cause."""
    totals = performance.aggregate_review_totals(inputs, min_count)
    candidates = (
        performance.grade_with_current_limits(totals, inputs.mappings, inputs.targets)
        .filter(is_finite("total_error") & (col("te_minimal") > 0))
        .withColumn("error_ratio", try_divide("total_error", "te_minimal"))
    )
    bias_dominates = F.abs("bias_pct") > metrics.TOTAL_ERROR_Z * col("cv_pct")
    order_by = [desc("error_ratio"), "measurand"]
    return top_n_per_key(candidates, ["assay"], order_by, n, "rank_no").select(
        "assay",
        "rank_no",
        "measurand",
        "total_error",
        "te_minimal",
        "error_ratio",
        when(bias_dominates, "bias").otherwise("imprecision").alias("main_cause"),
    )


def sigma_metrics(inputs: ReviewInputs, min_count: int = MIN_COUNT) -> DataFrame:
    """Compute each measurand's sigma metric: (allowable error - |bias|) / CV.

    A lower sigma requires stricter control rules, reported as `control_level`.
    """
    cv = col("cv_pct")
    bias = col("bias_pct")
    allowable_error = col("te_minimal")
    is_valid = (
        is_finite(cv)
        & is_finite(bias)
        & is_finite(allowable_error)
        & (cv > 0)
        & (allowable_error > 0)
    )
    sigma = when(
        is_valid, round_scaled(try_divide(allowable_error - F.abs(bias), cv), 2)
    )
    level_conditions = {
        level: col("sigma") >= min_sigma for level, min_sigma in CONTROL_LEVELS.items()
    }
    totals = performance.aggregate_review_totals(inputs, min_count)
    return (
        performance.grade_with_current_limits(totals, inputs.mappings, inputs.targets)
        .filter(isnotnull("is_ratio"))
        .select(*MEASURAND_KEY, cv, bias, allowable_error, sigma.alias("sigma"))
        .withColumn("control_level", first_matching_reason(level_conditions))
    )


def eqa_coverage(mappings: DataFrame) -> DataFrame:
    """Flag whether each assay maps to any EQA analyte, regardless of whether results exist."""
    has_analyte = count("eqa_analyte") > 0
    return named(mappings).groupBy("assay").agg(has_analyte.alias("has_eqa_analyte"))


def assay_coverage(inputs: ReviewInputs, min_count: int = MIN_COUNT) -> DataFrame:
    """Summarize data coverage per assay: QC lots, EQA mappings, limits and graded measurands."""
    totals = materialize(performance.aggregate_review_totals(inputs, min_count))
    qc_counts = totals.groupBy("assay").agg(count("cv_count").alias("n_with_lots"))
    count_exprs = {
        "n_with_cv": count("cv_pct"),
        "n_with_bias": count("bias_pct"),
        "n_with_targets": count("issued_on"),
        "n_graded": count_if(col("te_grade") != metrics.NOT_EVALUATED),
    }
    return (
        performance.grade_with_current_limits(totals, inputs.mappings, inputs.targets)
        .filter(isnotnull("is_ratio"))
        .groupBy("assay")
        .agg(
            count("*").alias("n_measurands"),
            *(expr.alias(name) for name, expr in count_exprs.items()),
        )
        .join(eqa_coverage(inputs.mappings), "assay")
        .join(qc_counts, "assay", "left")
        .withColumn("has_qc", zeroifnull("n_with_lots") > 0)
        .select("assay", "n_measurands", "has_qc", "has_eqa_analyte", *count_exprs)
    )


def uncertainty_budget(qc_summary: DataFrame, eqa_summary: DataFrame) -> DataFrame:
    """Combine imprecision and bias uncertainty into one expanded uncertainty per measurand.

    A bias is significant if it exceeds its own expanded uncertainty.
    """
    cv = col("cv_pct")
    combined = col("combined_pct")
    imprecision_share = when(
        is_finite(combined), try_divide(cv * cv, combined * combined)
    )
    return (
        qc_summary.join(eqa_summary, MEASURAND_KEY)
        .withColumn(
            "combined_pct", metrics.combined_uncertainty(cv, col("bias_combined"))
        )
        .select(
            *MEASURAND_KEY,
            cv,
            "bias_combined",
            combined,
            metrics.expanded_uncertainty(combined).alias("expanded_pct"),
            imprecision_share.alias("imprecision_share"),
            (F.abs("bias_mean") > col("bias_expanded")).alias("bias_significant"),
        )
    )
