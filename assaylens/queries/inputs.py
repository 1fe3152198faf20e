"""Shared query helpers for loading inputs and resolving output locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from assaylens.operators.rows import where_equal
from assaylens.plans import eqa, qc
from assaylens.plans.performance import ReviewInputs, prepare_review_inputs
from assaylens.sinks.store import Store
from assaylens.sources.deliveries import Delivery
from assaylens.sources.folders import unpack_files
from assaylens.sources.tables import LabTables
from assaylens.storage import new_scratch_path

REVIEW_INPUT_TABLES = (
    "qc_report",
    "eqa_results",
    "eqa_exclusions",
    "mappings",
    "targets",
)


def lots(tables: LabTables, assay: str | None = None) -> DataFrame:
    """Return the prepared QC lots, optionally filtered to one assay."""
    if assay is None:
        return qc.prepare_qc(tables.qc_report, tables.mappings)
    mappings = where_equal(tables.mappings, assay=assay)
    return qc.prepare_qc(qc.filter_mapped_lines(tables.qc_report, mappings), mappings)


def clean(tables: LabTables, limit: float = eqa.BIAS_LIMIT) -> DataFrame:
    """Return the cleaned EQA results used to estimate bias."""
    return eqa.clean_results(tables.eqa_results, tables.eqa_exclusions, limit)


def load_review_inputs(
    tables: LabTables, assays: DataFrame | None = None, limit: float = eqa.BIAS_LIMIT
) -> ReviewInputs:
    """Load the performance review inputs for `assays`, defaulting to all assays."""
    return prepare_review_inputs(*map(tables.read, REVIEW_INPUT_TABLES), assays, limit)


def read_inbox_files(tables: LabTables, *kinds: Delivery) -> DataFrame:
    """Return the inbox files in the folders of the given delivery kinds."""
    folder_name = substring_index("file_path", "/", 1)
    return tables.inbox_files.filter(
        folder_name.isin([kind.folder_name for kind in kinds])
    )


def unpack_inbox(tables: LabTables, *kinds: Delivery) -> str:
    """Unpack the inbox files of the given kinds into a new scratch folder and return its path."""
    inbox = new_scratch_path(tables.spark, "inbox")
    unpack_files(read_inbox_files(tables, *kinds), inbox)
    return inbox


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output`, defaulting to a new scratch folder."""
    return output or new_scratch_path(spark, "output")


def open_output_store(spark: SparkSession, output: str | None) -> Store:
    """Open the store at `output`, defaulting to a new scratch folder."""
    return Store(spark, resolve_output_folder(spark, output))
