"""Imprecision queries on internal quality control (QC) data."""

from pyspark.sql import DataFrame, SparkSession

from assaylens.plans import dependencies, lot_analysis, lot_sheets, qc, sensitivity
from assaylens.queries import inputs
from assaylens.sources.tables import LabTables


def qc_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated QC lots with their CV, joined to each mapped measurand within range."""
    return inputs.lots(LabTables(spark, data_dir))


def qc_lot_summary(
    spark: SparkSession,
    data_dir: str,
    min_count: int = qc.MIN_COUNT,
    assay: str | None = None,
) -> DataFrame:
    """List each measurand's lots with at least `min_count` points, keeping measurands with none."""
    tables = LabTables(spark, data_dir)
    return qc.qc_lot_summary(
        inputs.lots(tables, assay), tables.mappings, min_count, assay
    )


def qc_summary(
    spark: SparkSession,
    data_dir: str,
    min_count: int = qc.MIN_COUNT,
    assay: str | None = None,
) -> DataFrame:
    """Compute the CV and expanded uncertainty of each measurand, including ratios."""
    tables = LabTables(spark, data_dir)
    return qc.qc_summary(inputs.lots(tables, assay), tables.mappings, min_count, assay)


def qc_lot_summary_with_totals(
    spark: SparkSession,
    data_dir: str,
    min_count: int = qc.MIN_COUNT,
    assay: str | None = None,
) -> DataFrame:
    """Join each lot to its measurand's aggregate statistics, for all catalog assays by default."""
    tables = LabTables(spark, data_dir)
    lots = inputs.lots(tables, assay)
    return qc.qc_lot_summary_with_totals(lots, tables.mappings, min_count, assay)


def qc_report_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all QC report rows, numbered in order of control name and concentration."""
    return qc.sort_qc_report(LabTables(spark, data_dir).qc_report)


def qc_conditional_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each measurand's lot means and uncertainties where the max/min ratio is below 2."""
    return lot_analysis.conditional_means(qc_prepare(spark, data_dir))


def qc_pooled_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, pooled and median lot CV for each measurand."""
    return lot_analysis.pooled_cv(qc_prepare(spark, data_dir))


def qc_instrument_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare instruments pairwise on their shared lots."""
    return lot_analysis.compare_instruments(qc_prepare(spark, data_dir))


def qc_lot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lots with multiple rows for a measurand and report how those rows differ."""
    return lot_sheets.find_lot_conflicts(qc_prepare(spark, data_dir))


def qc_threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measurand's CV and grade at five thresholds for minimum points per lot."""
    tables = LabTables(spark, data_dir)
    lots = inputs.lots(tables)
    return sensitivity.qc_threshold_sensitivity(lots, tables.mappings, tables.targets)


def ratio_chain_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the CV of nested ratios, flagging circular dependencies and unknown operands."""
    tables = LabTables(spark, data_dir)
    return dependencies.ratio_chain_cv(inputs.lots(tables), tables.mappings)
