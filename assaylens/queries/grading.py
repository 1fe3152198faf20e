"""Queries that grade imprecision and bias against the performance limits."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assaylens.jobs import performance_store
from assaylens.plans import catalog, grades, peers, performance, targets
from assaylens.plans.eqa import BIAS_LIMIT
from assaylens.plans.qc import MIN_COUNT
from assaylens.queries import bias, imprecision, inputs
from assaylens.sources.tables import LabTables

LATE_FROM = datetime(2025, 3, 1, tzinfo=UTC)


def measurand_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assay's measurands with their report order and ratio operands."""
    return catalog.measurand_catalog(LabTables(spark, data_dir).mappings)


def targets_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine current performance limits for each measurand."""
    return targets.get_current_limits(LabTables(spark, data_dir).targets)


def targets_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store every version of each measurand's limits with its validity period (SCD Type 2)."""
    history = targets.build_limit_history(LabTables(spark, data_dir).targets)
    return inputs.open_output_store(spark, output).replace("limit_history", history)


def performance_table(
    spark: SparkSession,
    data_dir: str,
    min_count: int = MIN_COUNT,
    assay: str | None = None,
    limit: float = BIAS_LIMIT,
) -> DataFrame:
    """Compute and grade the CV, bias and total error of each measurand."""
    review_inputs = inputs.load_review_inputs(LabTables(spark, data_dir), limit=limit)
    return performance.performance_table(review_inputs, min_count, assay)


def performance_by_year(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Store a performance review for each year, or recompute only `year` if given."""
    store = inputs.open_output_store(spark, output)
    review_inputs = inputs.load_review_inputs(LabTables(spark, data_dir))
    performance_store.store_yearly_performance(store, review_inputs, year=year)
    return performance_store.read_yearly_performance(store)


def performance_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    late_from: datetime = LATE_FROM,
) -> DataFrame:
    """Regrade assays affected by rows received at or after `late_from` and report the changes.

    If `output` has no performance table yet, a baseline is first built from the earlier rows.
    """
    tables = LabTables(spark, data_dir)
    store = inputs.open_output_store(spark, output)
    is_late = col("received_at") >= late_from
    if "performance" not in store.snapshot():
        baseline_inputs = performance.prepare_review_inputs(
            tables.qc_report.filter(~is_late),
            tables.eqa_results.filter(~is_late),
            tables.eqa_exclusions,
            tables.mappings,
            tables.targets,
        )
        performance_store.store_performance(store, baseline_inputs)
    affected_assays = performance_store.find_affected_assays(
        tables.qc_report.filter(is_late),
        tables.eqa_results.filter(is_late),
        tables.mappings,
    )
    return performance_store.refresh_performance(
        store, affected_assays, lambda assays: inputs.load_review_inputs(tables, assays)
    )


def grade_changes(
    spark: SparkSession, data_dir: str, limit: float = BIAS_LIMIT
) -> DataFrame:
    """Return the grades that changed between consecutive graded years."""
    review_inputs = inputs.load_review_inputs(LabTables(spark, data_dir), limit=limit)
    return grades.find_grade_changes(performance.performance_by_year(review_inputs))


def grade_scorecard(
    spark: SparkSession, data_dir: str, limit: float = BIAS_LIMIT
) -> DataFrame:
    """Count grades per assay and across the whole network."""
    return grades.grade_scorecard(performance_table(spark, data_dir, limit=limit))


def worst_measurands(
    spark: SparkSession, data_dir: str, limit: float = BIAS_LIMIT
) -> DataFrame:
    """Return the top three measurands per assay by ratio of total error to its minimal limit."""
    return grades.find_worst_measurands(
        inputs.load_review_inputs(LabTables(spark, data_dir), limit=limit)
    )


def assay_coverage(
    spark: SparkSession, data_dir: str, limit: float = BIAS_LIMIT
) -> DataFrame:
    """Report QC, EQA and target coverage for each assay, with measurand counts."""
    return grades.assay_coverage(
        inputs.load_review_inputs(LabTables(spark, data_dir), limit=limit)
    )


def uncertainty_budget(
    spark: SparkSession, data_dir: str, limit: float = BIAS_LIMIT
) -> DataFrame:
    """Compute each measurand's combined uncertainty and the share due to imprecision."""
    return grades.uncertainty_budget(
        imprecision.qc_summary(spark, data_dir),
        bias.eqa_summary(spark, data_dir, limit=limit),
    )


def sigma_metrics(
    spark: SparkSession,
    data_dir: str,
    min_count: int = MIN_COUNT,
    limit: float = BIAS_LIMIT,
) -> DataFrame:
    """Compute each measurand's sigma metric and the corresponding QC strictness level."""
    return grades.sigma_metrics(
        inputs.load_review_inputs(LabTables(spark, data_dir), limit=limit), min_count
    )


def assay_peer_comparison(
    spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT
) -> DataFrame:
    """Compare each CV, bias and total error with those of other assays for the same measurand."""
    return peers.compare_with_peers(
        inputs.load_review_inputs(LabTables(spark, data_dir)), min_count
    )
