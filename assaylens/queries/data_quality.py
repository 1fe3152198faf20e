"""Data quality queries that validate the inputs and reconcile row counts."""

from pyspark.sql import DataFrame, SparkSession

from assaylens.plans import (
    accounting,
    audits,
    dependencies,
    eqa,
    lineage,
    targets,
    validation,
)
from assaylens.queries import inputs
from assaylens.sources.tables import LabTables


def mappings_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the mappings, returning one row per mapping row and fault."""
    return validation.validate_mappings(LabTables(spark, data_dir).mappings)


def targets_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the performance targets, returning one row per target row and fault."""
    tables = LabTables(spark, data_dir)
    return validation.validate_targets(tables.targets, tables.mappings)


def report_requests_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the report requests, returning one row per request and fault."""
    tables = LabTables(spark, data_dir)
    return validation.validate_requests(tables.report_requests, tables.mappings)


def qc_row_accounting(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine unused lot report lines and reconcile row counts per report file."""
    tables = LabTables(spark, data_dir)
    unused = accounting.unused_lines(tables.qc_report, tables.mappings)
    quarantine = inputs.open_output_store(spark, output).replace("unused_lines", unused)
    return accounting.reconcile_line_counts(tables.qc_report, quarantine)


def eqa_row_accounting(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine unused EQA results and reconcile row counts per scheme."""
    tables = LabTables(spark, data_dir)
    unused = accounting.unused_results(
        tables.eqa_results, tables.eqa_exclusions, tables.mappings
    )
    quarantine = inputs.open_output_store(spark, output).replace(
        "unused_results", unused
    )
    return accounting.reconcile_result_counts(tables.eqa_results, quarantine)


def eqa_file_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview five rows from the top of each loaded result file."""
    return eqa.preview_files(LabTables(spark, data_dir).eqa_results)


def eqa_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List resubmitted results and how each differs from its previous version."""
    return audits.find_amendments(LabTables(spark, data_dir).eqa_results)


def eqa_exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each exclusion as effective, redundant or unmatched."""
    tables = LabTables(spark, data_dir)
    return audits.audit_exclusions(tables.eqa_results, tables.eqa_exclusions)


def unmapped_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List names that map to no measurand and suggest the most likely mapped name for each."""
    tables = LabTables(spark, data_dir)
    return audits.find_unmapped_names(
        tables.qc_report, tables.eqa_results, tables.mappings
    )


def specimen_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct specimens and schemes for each analyte."""
    return audits.estimate_specimen_counts(LabTables(spark, data_dir).eqa_results)


def linked_assay_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group assays whose estimates share source data and should be reviewed together."""
    return dependencies.find_linked_assay_groups(LabTables(spark, data_dir).mappings)


def review_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each measurand's CV and bias to its source files, with a row count per file."""
    tables = LabTables(spark, data_dir)
    return lineage.review_lineage(
        tables.qc_report, inputs.clean(tables), tables.mappings
    )


def targets_biological_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stated limit against the limit derived from biological variation."""
    return targets.check_biological_limits(LabTables(spark, data_dir).targets)
