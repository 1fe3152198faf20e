"""Load folders of delivered files into stored tables, quarantining invalid files and records."""

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, when

from assaylens.operators.joins import skew_join
from assaylens.operators.ordered import with_running_total
from assaylens.plans.reports import build_report_fields
from assaylens.plans.scrape import label_specimens
from assaylens.schemas import SPECIMEN_KEY
from assaylens.sinks.store import Store
from assaylens.sources import deliveries
from assaylens.sources.deliveries import Delivery
from assaylens.sources.folders import UNREADABLE, Folder, load_with_retry

_LOADED, _QUARANTINED = "loaded", "quarantined"


def load_delivery(delivery: Delivery, inbox: str, store: Store) -> DataFrame:
    """Load one delivery type from the `inbox` folder into `store`, and return the valid rows.

    Valid and quarantined rows are two partitions of one table, so files are parsed only once.
    A missing `inbox` raises an error, so that a mistyped path cannot empty the table. Persistent
    storage failures also raise. Files that change during the load are read again, and the load is
    skipped if the same set of files is already loaded.
    """

    def load(files: Folder) -> None:
        if files.version == get_loaded_version(delivery, store):
            return
        unreadable_stats = Observation()
        reason = col("reason")
        validated_df = (
            delivery.judged(delivery.records_in_folder(files))
            .withColumn(
                "outcome", when(isnull(reason), _LOADED).otherwise(_QUARANTINED)
            )
            .observe(unreadable_stats, count_if(reason == UNREADABLE).alias("n_files"))
        )
        with store.revise() as revision:
            revision.replace(delivery.folder_name, validated_df, ["outcome"])
            # A missing file may reappear unchanged, so record a random version to force a reload.
            version = (
                uuid.uuid4().hex if unreadable_stats.get["n_files"] else files.version
            )
            revision.marks[f"{delivery.folder_name} files"] = version

    load_with_retry(lambda: delivery.listed(store.spark, inbox), load)
    return read_loaded_rows(delivery, store)


def get_loaded_version(delivery: Delivery, store: Store) -> str | None:
    """Return the version of the last loaded set of files, or None if nothing has been loaded."""
    return store.snapshot().marks.get(f"{delivery.folder_name} files")


def _read_partition(delivery: Delivery, store: Store, outcome: str) -> DataFrame:
    return (
        store.read(delivery.folder_name)
        .filter(col("outcome") == outcome)
        .drop("outcome")
    )


def read_loaded_rows(delivery: Delivery, store: Store) -> DataFrame:
    """Read the valid rows from the last load."""
    return deliveries.accepted(_read_partition(delivery, store, _LOADED))


def read_quarantine(delivery: Delivery, store: Store) -> DataFrame:
    """Read the files and records quarantined by the last load, with their rejection reasons."""
    return deliveries.rejected(_read_partition(delivery, store, _QUARANTINED))


def with_load_ids(df: DataFrame, id_column: str, after: int = 0) -> DataFrame:
    """Add unique IDs greater than `after`, increasing by `file_path` and then `row_no`."""
    row_counts_df = df.groupBy("file_path").agg(F.max("row_no").alias("n_rows"))
    cumulative_df = with_running_total(
        row_counts_df, [], ["file_path"], col("n_rows"), "n_reached"
    )
    offsets_df = cumulative_df.select(
        "file_path", (col("n_reached") - col("n_rows")).alias(id_column)
    )
    joined_df = skew_join(df, offsets_df, ["file_path"])
    return joined_df.withColumn(id_column, col(id_column) + col("row_no") + after)


def load_std_uncertainties(inbox: str, store: Store) -> DataFrame:
    """Load the scraped files and store the standard uncertainty of each lettered specimen."""
    labeled_df = label_specimens(
        load_delivery(deliveries.SCRAPE_FILES, inbox, store), "file_path"
    )
    uncertainties_df = labeled_df.select(
        "file_path", "row_no", *SPECIMEN_KEY, "std_uncertainty"
    )
    return store.replace("std_uncertainties", uncertainties_df)


def load_report_fields(inbox: str, store: Store) -> DataFrame:
    """Load the document requests and store one mail-merge record per request."""
    requests_df = load_delivery(deliveries.REQUEST_FILES, inbox, store)
    return store.replace("report_fields", build_report_fields(requests_df))
