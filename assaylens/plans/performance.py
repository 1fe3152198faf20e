"""Performance review: grade imprecision, bias and total error against their limits."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, make_date, when

from assaylens.functions import aggregates, metrics
from assaylens.functions.dates import utc_year
from assaylens.functions.numbers import round_columns
from assaylens.operators.joins import keep_matching, prevent_broadcast, skew_join
from assaylens.operators.rows import with_pushdown_barrier, union_by_name, where_equal
from assaylens.plans import eqa, qc
from assaylens.plans.catalog import (
    derive_ratio_metrics,
    get_distinct_measurands,
    build_series_links,
)
from assaylens.plans.targets import get_current_limits, build_limit_history, valid_on
from assaylens.schemas import MEASURAND_KEY, SERIES_KEY
from assaylens.storage import materialize

# Maps each graded metric to the column that holds its value.
METRIC_TO_COLUMN = {"cv": "cv_pct", "bias": "bias_pct", "te": "total_error"}
GRADED_COLUMNS = [
    "cv_pct",
    "cv_grade",
    "bias_pct",
    "bias_grade",
    "total_error",
    "te_grade",
]
TOTAL_COLUMNS = [*aggregates.CV_TOTALS, "n_results", "bias_sum"]


class ReviewInputs(NamedTuple):
    """Inputs to a review: prepared QC lots, cleaned EQA results, mappings and versioned targets."""

    lots: DataFrame
    clean: DataFrame
    mappings: DataFrame
    targets: DataFrame


def prepare_review_inputs(
    qc_report: DataFrame,
    eqa_results: DataFrame,
    exclusions: DataFrame | None,
    mappings: DataFrame,
    targets: DataFrame,
    assays: DataFrame | None = None,
    limit: float = eqa.BIAS_LIMIT,
) -> ReviewInputs:
    """Prepare the raw tables for review, dropping results with an absolute bias >= `limit` percent.

    If `assays` (a DataFrame of assay names) is given, the inputs are filtered to those assays first.
    """
    if assays is not None:
        mappings = keep_matching(mappings, assays, ["assay"])
        targets = keep_matching(targets, assays, ["assay"])
        qc_report = qc.filter_mapped_lines(qc_report, mappings)
        eqa_results = eqa.filter_mapped_results(eqa_results, mappings)
    clean = eqa.clean_results(eqa_results, exclusions, limit)
    return ReviewInputs(qc.prepare_qc(qc_report, mappings), clean, mappings, targets)


def merge_totals(
    totals: DataFrame, extra_keys: Sequence[str] = (), further: Sequence[Column] = ()
) -> DataFrame:
    """Sum `TOTAL_COLUMNS` per measurand, along with any additional aggregates in `further`."""
    return totals.groupBy(*MEASURAND_KEY, *extra_keys).agg(
        *aggregates.sum_columns(*TOTAL_COLUMNS), *further
    )


def aggregate_review_totals(
    inputs: ReviewInputs,
    min_count: int = qc.MIN_COUNT,
    extra_keys: Sequence[str] = (),
    of_series: DataFrame | None = None,
) -> DataFrame:
    """Aggregate lots and results into the per-measurand `TOTAL_COLUMNS` needed for grading.

    `cv_count` is 0 if all of a measurand's lots are below `min_count`, and null if it has no lots.
    Pass `eqa.aggregate_series_totals` output as `of_series` to avoid rescanning the cleaned results.
    """
    valid_cv = when(col("n") >= min_count, col("cv_pct"))
    qc_totals = inputs.lots.groupBy(*MEASURAND_KEY, *extra_keys).agg(
        *aggregates.cv_totals(valid_cv)
    )
    if of_series is None:
        of_series = eqa.aggregate_series_totals(inputs.clean, extra_keys)
    eqa_totals = of_series.join(
        prevent_broadcast(build_series_links(inputs.mappings)), SERIES_KEY
    )
    return merge_totals(union_by_name([qc_totals, eqa_totals]), extra_keys)


def compute_review_metrics(
    catalog: DataFrame, totals: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute CV and bias for each `catalog` row, then total error from their rounded values."""
    measured = totals.select(
        *MEASURAND_KEY,
        *extra_keys,
        aggregates.cv_mean().alias("cv_pct"),
        aggregates.bias_mean().alias("bias_pct"),
    )
    ratio_rules = {
        "cv_pct": metrics.combined_uncertainty,
        "bias_pct": metrics.ratio_bias,
    }
    review_metrics = derive_ratio_metrics(
        catalog, measured, ratio_rules, extra_keys
    ).withColumns(round_columns(2, *ratio_rules))
    return with_pushdown_barrier(
        review_metrics, total_error=metrics.total_error(col("cv_pct"), col("bias_pct"))
    )


def with_grades(metrics_with_limits: DataFrame) -> DataFrame:
    """Add a grade column per metric. Requires the three metric columns and nine limit columns."""
    return metrics_with_limits.withColumns(
        {
            f"{metric}_grade": metrics.grade(col(value_col), metric)
            for metric, value_col in METRIC_TO_COLUMN.items()
        }
    )


def grade_with_current_limits(
    totals: DataFrame, mappings: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return metrics, current limits and grades for every measurand in `mappings` or `targets`.

    `is_ratio` is null for measurands that appear only in `targets`, and `issued_on` is null for
    measurands without targets.
    """
    review_metrics = compute_review_metrics(get_distinct_measurands(mappings), totals)
    return with_grades(
        review_metrics.join(get_current_limits(targets), MEASURAND_KEY, "full")
    )


def performance_table(
    inputs: ReviewInputs, min_count: int = qc.MIN_COUNT, assay: str | None = None
) -> DataFrame:
    """Return the CV, bias and total error of each measurand, graded against the current limits."""
    if assay is not None:
        mappings = where_equal(inputs.mappings, assay=assay)
        inputs = ReviewInputs(
            where_equal(inputs.lots, assay=assay),
            eqa.filter_mapped_results(inputs.clean, mappings),
            mappings,
            where_equal(inputs.targets, assay=assay),
        )
    totals = aggregate_review_totals(inputs, min_count)
    return grade_with_current_limits(totals, inputs.mappings, inputs.targets).select(
        *MEASURAND_KEY, *GRADED_COLUMNS, "sort_order"
    )


def performance_by_year(
    inputs: ReviewInputs, min_count: int = qc.MIN_COUNT, year: int | None = None
) -> DataFrame:
    """Grade each year in which an assay has data against the limits in effect at year end."""
    extra_keys = ["review_year"]
    lots = inputs.lots.withColumn("review_year", F.year("period_end"))
    dated_results = inputs.clean.filter(isnotnull("tested_at"))
    clean = dated_results.withColumn("review_year", utc_year("tested_at"))
    yearly_inputs = inputs._replace(
        lots=where_equal(lots, review_year=year),
        clean=where_equal(clean, review_year=year),
    )
    totals = materialize(aggregate_review_totals(yearly_inputs, min_count, extra_keys))

    years = totals.select("assay", *extra_keys).distinct()
    year_end = make_date(col("review_year"), lit(12), lit(31))
    limits = skew_join(build_limit_history(inputs.targets), years, ["assay"]).filter(
        valid_on(year_end)
    )
    review_metrics = compute_review_metrics(
        skew_join(get_distinct_measurands(inputs.mappings), years, ["assay"]),
        totals,
        extra_keys,
    )
    return with_grades(
        review_metrics.join(limits, [*MEASURAND_KEY, *extra_keys], "left")
    ).select(*MEASURAND_KEY, *extra_keys, *GRADED_COLUMNS)
