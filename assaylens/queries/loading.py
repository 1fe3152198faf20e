"""Queries that ingest inbox files and merge them into stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from assaylens.jobs import extra_columns, inbox_update, loads, merges, review
from assaylens.plans import validation
from assaylens.queries import inputs
from assaylens.sources import deliveries
from assaylens.sources.tables import LabTables

PERIOD_END = date(2025, 6, 30)


def _load_inbox_files(
    spark: SparkSession, data_dir: str, output: str | None, kind: deliveries.Delivery
) -> DataFrame:
    inbox = inputs.unpack_inbox(LabTables(spark, data_dir), kind)
    return loads.load_delivery(kind, inbox, inputs.open_output_store(spark, output))


def eqa_folder_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the EQA result files into one table, matching columns by name."""
    return _load_inbox_files(spark, data_dir, output, deliveries.EQA_FILES)


def qc_workbook_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the QC report workbooks into one table."""
    return _load_inbox_files(spark, data_dir, output, deliveries.QC_WORKBOOKS)


def targets_workbook_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the performance limit workbooks into one table."""
    return _load_inbox_files(spark, data_dir, output, deliveries.TARGET_WORKBOOKS)


def mappings_file_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the mapping files into one table."""
    return _load_inbox_files(spark, data_dir, output, deliveries.MAPPING_FILES)


def std_uncertainty_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the scraped files and store the target uncertainty of each specimen."""
    inbox = inputs.unpack_inbox(LabTables(spark, data_dir), deliveries.SCRAPE_FILES)
    return loads.load_std_uncertainties(inbox, inputs.open_output_store(spark, output))


def report_fields_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the report request files and store their mail merge fields."""
    inbox = inputs.unpack_inbox(LabTables(spark, data_dir), deliveries.REQUEST_FILES)
    return loads.load_report_fields(inbox, inputs.open_output_store(spark, output))


def eqa_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each EQA result file is readable and has the expected columns."""
    records = deliveries.EQA_FILES.records_in_table(
        LabTables(spark, data_dir).inbox_files
    )
    return validation.detect_header_drift(records, deliveries.EQA_FILES)


def eqa_results_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest version of each EQA result from the source table and the inbox files."""
    tables = LabTables(spark, data_dir)
    store = inputs.open_output_store(spark, output)
    merges.build_latest_results(store, tables.eqa_results)
    merges.merge_result_files(store, tables.inbox_files)
    return merges.read_latest_results(store)


def qc_report_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest statistics for each lot, merging the QC reports in yearly batches."""
    store = inputs.open_output_store(spark, output)
    merges.merge_lot_reports(store, LabTables(spark, data_dir).qc_report)
    return merges.read_latest_lots(store)


def mappings_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the stored mappings for assays in the inbox files and return the changes."""
    tables = LabTables(spark, data_dir)
    store = inputs.open_output_store(spark, output)
    if "mappings" not in store.snapshot():
        store.replace("mappings", tables.mappings)
    return merges.merge_mappings(
        store, deliveries.MAPPING_FILES.rows_in_table(tables.inbox_files)
    )


def eqa_extra_columns_carry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the EQA result files, preserving extra columns and adding each row's bias."""
    tables = LabTables(spark, data_dir)
    store = inputs.open_output_store(spark, output)
    inbox = inputs.unpack_inbox(tables, deliveries.EQA_FILES)
    extra_columns.load_with_extra_columns(inbox, tables.eqa_exclusions, store)
    return extra_columns.read_with_extra_cells(store)


def inbox_apply_and_regrade(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    inbox: str | None = None,
    period_end: date = PERIOD_END,
) -> DataFrame:
    """Apply the `inbox` folder (default: the `inbox_files` table) as one update; report changes."""
    tables = LabTables(spark, data_dir)
    store = inputs.open_output_store(spark, output)
    if inbox is not None:
        return inbox_update.apply_inbox(tables, inbox, period_end, store)
    inbox = inputs.unpack_inbox(tables, *review.DELIVERIES)
    return inbox_update.apply_inbox(
        tables, inbox, period_end, store, tables.inbox_files
    )
