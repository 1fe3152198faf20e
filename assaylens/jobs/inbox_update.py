"""Merge an inbox into the store as one atomic update, and report which grades changed.

The store holds the latest `mappings`, `lots`, `results` and `targets`, the `review` derived from
them and the `previous_review`. All are committed in a single revision, so an interrupted run leaves
them unchanged.
"""

import functools
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    expr,
    greatest,
    isnull,
    lit,
    timestamp_micros,
    when,
    zeroifnull,
)

from assaylens.jobs import merges
from assaylens.jobs.loads import with_load_ids
from assaylens.operators.joins import skew_join
from assaylens.operators.rows import (
    any_null,
    content_digest,
    first_matching_reason,
    union_by_name,
)
from assaylens.plans.performance import (
    GRADED_COLUMNS,
    prepare_review_inputs,
    performance_table,
)
from assaylens.schemas import LIMIT_COLUMNS, MEASURAND_KEY, METRICS, SPECIMEN_KEY
from assaylens.session import run_concurrently
from assaylens.sinks.store import Revision, MergedKeyRange, Snapshot, Store
from assaylens.sources import deliveries
from assaylens.sources.deliveries import Delivery
from assaylens.sources.folders import Folder, load_with_retry
from assaylens.sources.tables import LabTables
from assaylens.storage import materialize, materialize_and_count

_TARGET_COLUMNS = ["target_id", *MEASURAND_KEY, *LIMIT_COLUMNS, "issued_on"]
_NULL_BIGINT = "cast(NULL AS bigint)"

# A merge may return the conflicting rows it resolved, so `read_merged` need not scan for them.
_MergeFn = Callable[[Revision, DataFrame, date], MergedKeyRange | None]


def _merge_results(
    revision: Revision, rows: DataFrame, period_end: date
) -> MergedKeyRange | None:
    versions_df = rows.withColumn("result_id", expr(_NULL_BIGINT))
    return merges.merge_result_versions(revision, versions_df, quarantine=None)


def _merge_lots(
    revision: Revision, rows: DataFrame, period_end: date
) -> MergedKeyRange | None:
    return merges.merge_lot_lines(
        revision, rows.withColumn("period_end", lit(period_end))
    )


def _merge_mappings(revision: Revision, rows: DataFrame, period_end: date) -> None:
    merges.replace_assays(revision, rows)


def _merge_targets(revision: Revision, rows: DataFrame, period_end: date) -> None:
    """Append a new edition, dated the later of `period_end` and the day after the last edition."""
    issued_on = greatest(date_add(F.max("issued_on"), 1), lit(period_end))
    max_id, issue_date = (
        revision.read("targets").agg(zeroifnull(F.max("target_id")), issued_on).first()
    )
    edition_df = with_load_ids(rows, "target_id", after=max_id).withColumn(
        "issued_on", lit(issue_date)
    )
    revision.append("targets", edition_df.select(*_TARGET_COLUMNS))


# Each delivery type, with its required (non-null) key columns and its merge function.
_MERGE_SPECS: list[tuple[Delivery, list[str], _MergeFn]] = [
    (deliveries.MAPPING_FILES, MEASURAND_KEY, _merge_mappings),
    (deliveries.QC_WORKBOOKS, ["qc_name", "instrument", "lot"], _merge_lots),
    (deliveries.EQA_FILES, SPECIMEN_KEY, _merge_results),
    (deliveries.TARGET_WORKBOOKS, MEASURAND_KEY, _merge_targets),
]


def _compute_review(
    snapshot: Snapshot,
    exclusions: DataFrame,
    merged_ranges: Mapping[str, MergedKeyRange | None],
) -> DataFrame:
    """Compute the performance table. `merged_ranges` maps each folder name to its merge result."""
    lots = snapshot.read_merged(
        "lots", merged_ranges.get(deliveries.QC_WORKBOOKS.folder_name)
    )
    results = snapshot.read_merged(
        "results", merged_ranges.get(deliveries.EQA_FILES.folder_name)
    )
    catalog_dfs = map(snapshot.read, ["mappings", "targets"])
    return performance_table(
        prepare_review_inputs(lots, results, exclusions, *catalog_dfs)
    )


def _initialize_store(store: Store, tables: LabTables) -> None:
    """Seed a new store with the latest record versions in `tables` and compute the first review."""
    results = tables.eqa_results.withColumn("row_no", expr(_NULL_BIGINT))
    with store.revise() as revision:
        jobs = [
            lambda: merges.merge_result_versions(revision, results, "unkeyed_results"),
            lambda: merges.merge_lot_batch(
                revision, "loaded", tables.qc_report, "unkeyed_lots"
            ),
            lambda: revision.replace("mappings", tables.mappings),
            lambda: revision.replace(
                "targets", tables.targets.select(*_TARGET_COLUMNS)
            ),
        ]
        run_concurrently(store.spark, jobs)
        revision.replace("review", _compute_review(revision, tables.eqa_exclusions, {}))


def _parse_files(
    kind: Delivery, arrivals: DataFrame | None, files: Folder
) -> tuple[DataFrame, DataFrame]:
    """Return the validated records of `files`, and each file's `digest` and `received_at`."""
    validated_df = materialize(kind.judged(kind.records_in_folder(files)))
    modified_at = timestamp_micros(expr("mtime_ns div 1000"))
    if arrivals is None:
        timestamps_df = files.listing().withColumn("received_at", modified_at)
    else:
        arrival_times_df = arrivals.select("file_path", "received_at")
        timestamps_df = files.listing().join(arrival_times_df, "file_path", "left")
        timestamps_df = timestamps_df.withColumn(
            "received_at", coalesce("received_at", modified_at)
        )
    digests_df = validated_df.groupBy("file_path").agg(content_digest().alias("digest"))
    return validated_df, digests_df.join(
        timestamps_df.select("file_path", "received_at"), "file_path"
    )


def apply_inbox(
    tables: LabTables,
    inbox: str,
    period_end: date,
    store: Store,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Merge the files in `inbox` into `store`, regrade, and return the `review_changes`.

    A new store is seeded from `tables`. Delivered lots cover the period up to `period_end`. Lots
    and results are upserted by `received_at`, which is looked up by `file_path` in `arrivals` and
    defaults to the file's modification time. Mappings replace whole assays, and targets are
    appended as a new edition.

    Files already applied with the same path and content are skipped. If there are no new files, the
    store is unchanged and the last update's changes are returned again. A persistent storage error
    fails the job.
    """
    if "review" not in store.snapshot():
        _initialize_store(store, tables)
    revision = Revision(store.spark, store.folder)
    merged_ranges = {}

    def apply_delivery(
        kind: Delivery, key_columns: list[str], merge_fn: _MergeFn
    ) -> int:
        parse_fn = functools.partial(_parse_files, kind, arrivals)
        applied_table = f"applied_{kind.folder_name}"
        validated_df, files_df = load_with_retry(
            lambda: kind.listed(store.spark, inbox), parse_fn
        )
        if applied_table in revision:
            files_df = files_df.join(
                revision.read(applied_table), ["file_path", "digest"], "left_anti"
            )
        new_files_df, n_new_files = materialize_and_count(files_df, lit(True))
        if n_new_files:
            reason = coalesce(
                "reason", when(any_null(*key_columns), merges.INCOMPLETE_KEY)
            )
            new_records_df = skew_join(
                validated_df, new_files_df, ["file_path"]
            ).withColumn("reason", reason)
            revision.upsert(applied_table, new_files_df, ["file_path"])
            revision.append(
                f"quarantine_{kind.folder_name}", deliveries.rejected(new_records_df)
            )
            valid_df = deliveries.accepted(new_records_df).withColumn(
                "source_file", col("file_path")
            )
            merged_ranges[kind.folder_name] = merge_fn(revision, valid_df, period_end)
        return n_new_files

    if any(
        run_concurrently(
            store.spark,
            [functools.partial(apply_delivery, *spec) for spec in _MERGE_SPECS],
        )
    ):
        revision.replace("previous_review", revision.read("review"))
        revision.replace(
            "review", _compute_review(revision, tables.eqa_exclusions, merged_ranges)
        )
        revision.publish()
    return review_changes(store)


def review_changes(store: Store) -> DataFrame:
    """Return each measurand's current and previous metrics and grades, with its `change` type."""
    snapshot = store.snapshot()
    old_names = {name: f"old_{name}" for name in GRADED_COLUMNS}
    previous_df = snapshot.read(
        "previous_review" if "previous_review" in snapshot else "review"
    )
    grades, old_grades = (
        array(*(f"{p}{m}_grade" for m in METRICS)) for p in ("", "old_")
    )
    change_conditions = {
        "added": isnull("old_cv_grade"),
        "removed": isnull("cv_grade"),
        "regraded": grades != old_grades,
        "same": lit(True),
    }
    joined_df = snapshot.read("review").join(
        previous_df.withColumnsRenamed(old_names), MEASURAND_KEY, "full"
    )
    change = first_matching_reason(change_conditions).alias("change")
    return joined_df.select(
        *MEASURAND_KEY, change, *GRADED_COLUMNS, *old_names.values()
    )


def inbox_quarantine(store: Store) -> DataFrame:
    """Return the files (`row_no` 0) and rows quarantined by all updates so far, with reasons."""
    snapshot = store.snapshot()
    table_names = [f"quarantine_{kind.folder_name}" for kind, *_ in _MERGE_SPECS]
    empty_df = store.spark.createDataFrame(
        [], "file_path string, row_no bigint, reason string"
    )
    return union_by_name(
        [empty_df, *(snapshot.read(name) for name in table_names if name in snapshot)]
    )
