"""Incrementally update the stored results, lots and mappings tables. All merges are idempotent."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from assaylens.functions.dates import utc_year
from assaylens.functions.numbers import nan_to_null
from assaylens.jobs.loads import with_load_ids
from assaylens.operators.joins import flag_matching, skew_join, will_be_broadcast
from assaylens.operators.rows import (
    any_null,
    content_digest,
    compute_fingerprint,
    first_matching_reason,
    last_per_key,
    union_by_name,
)
from assaylens.plans import qc
from assaylens.plans.catalog import named
from assaylens.schemas import MAPPING_FIELDS, MEASURAND_KEY, SPECIMEN_KEY
from assaylens.sinks.store import Revision, MergedKeyRange, Store
from assaylens.sources import deliveries
from assaylens.sources.folders import filter_files_in_folder
from assaylens.storage import materialize, materialized

LOT_KEY = ["qc_name", "instrument", "lot", "period_end"]
_LOT_STAT_COLUMNS = ["n", "mean", "uom"]
_LOT_PRECEDENCE = ["received_at", *_LOT_STAT_COLUMNS, "source_file"]

_RESULT_FIELDS = ["result_raw", "target_raw", "std_uncertainty", "source_file"]
INCOMPLETE_KEY = "incomplete key"


def _incomplete_row_key(is_incomplete: Column) -> Column:
    """Return an extra grouping key that puts each row with an incomplete key in its own group."""
    return when(is_incomplete, monotonically_increasing_id())


def _union_with_matching_stored(
    revision: Revision,
    table_name: str,
    df: DataFrame,
    keys: Sequence[str],
    may_conflict: Column | None,
) -> DataFrame:
    """Union `df`, flagged as `delivered`, with the stored rows it may conflict with.

    Stored rows are selected by the `may_conflict` predicate if given, otherwise by matching `keys`.
    """
    incoming_df = df.withColumn("delivered", lit(True))
    if may_conflict is None or table_name not in revision:
        return revision.with_stored(table_name, incoming_df, keys)
    return union_by_name(
        [incoming_df, revision.read_contested(table_name, may_conflict)]
    )


def _select_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key, flagged as `delivered` if any row with that key is."""
    latest_df = last_per_key(
        df, keys, order_by, bool_or("delivered").alias("any"), *aggregates
    )
    return latest_df.withColumn("delivered", col("any")).drop("any")


def merge_result_versions(
    revision: Revision, versions: DataFrame, quarantine: str | None = "quarantine"
) -> MergedKeyRange | None:
    """Upsert result versions identified by a `result_id` or, if read from a file, a `row_no`.

    Rows with an incomplete key are appended to the `quarantine` table, if given. Returns the key
    range to pass to `read_merged`, or None if the input was small enough for a key lookup.
    """
    from_file = isnotnull("row_no").alias("from_file")
    versions = versions.withColumn(
        "std_uncertainty", zeroifnull(nan_to_null("std_uncertainty"))
    )
    with_arrival_df = versions.select(
        *SPECIMEN_KEY,
        *_RESULT_FIELDS,
        struct("received_at", from_file, "result_id", "source_file", "row_no").alias(
            "arrival"
        ),
    )
    is_incomplete = any_null(*SPECIMEN_KEY)
    counted_df = with_arrival_df.withColumn("n_versions", lit(1).cast("long"))
    valid_df = counted_df.filter(~is_incomplete)
    may_conflict = revision.might_clash("results", valid_df, SPECIMEN_KEY)
    use_key_lookup = will_be_broadcast(valid_df, SPECIMEN_KEY)

    # Select potentially conflicting versions and rows to quarantine in a single scan.
    selected_df = counted_df.filter(
        is_incomplete | may_conflict if quarantine else ~is_incomplete & may_conflict
    )
    candidates_df = _union_with_matching_stored(
        revision,
        "results",
        selected_df,
        SPECIMEN_KEY,
        None if use_key_lookup else may_conflict,
    )
    candidates_df = candidates_df.withColumn(
        "group", _incomplete_row_key(is_incomplete)
    )
    total_versions = F.sum("n_versions")
    latest_df = _select_latest_per_key(
        candidates_df,
        [*SPECIMEN_KEY, "group"],
        ["arrival"],
        total_versions.alias("n_all"),
    )
    resolved_df = materialize(
        latest_df.withColumn("n_versions", col("n_all")).drop("n_all", "group")
    )
    delivered_df = resolved_df.filter("delivered").drop("delivered")
    if quarantine:
        invalid_df = delivered_df.filter(is_incomplete).drop("n_versions")
        revision.append(
            quarantine, invalid_df.withColumn("reason", lit(INCOMPLETE_KEY))
        )
    merged_df = union_by_name(
        [delivered_df.filter(~is_incomplete), valid_df.filter(~may_conflict)]
    )
    revision.upsert("results", merged_df, SPECIMEN_KEY)
    return (
        None
        if use_key_lookup
        else MergedKeyRange(
            may_conflict, resolved_df.filter(~is_incomplete).drop("delivered")
        )
    )


def build_latest_results(store: Store, eqa_results: DataFrame) -> None:
    """Initialize the latest-results table from the loaded results, unless it is already built."""
    if store.snapshot().marks.get("built"):
        return
    with store.revise() as revision:
        merge_result_versions(
            revision, eqa_results.withColumn("row_no", lit(None).cast("long"))
        )
        revision.marks["built"] = True


def merge_result_files(store: Store, files_df: DataFrame) -> None:
    """Merge the result files in `files_df`, skipping paths that have already been merged."""
    delivery = deliveries.EQA_FILES
    with store.revise() as revision:
        new_files_df = filter_files_in_folder(
            files_df, delivery.folder_name, delivery.suffix
        )
        if "merged_files" in revision:
            new_files_df = new_files_df.join(
                revision.read("merged_files"), "file_path", "left_anti"
            )
        arrivals_df = revision.append(
            "merged_files", new_files_df.select("file_path", "received_at")
        )
        lineage_columns = {
            "source_file": col("file_path"),
            "result_id": lit(None).cast("long"),
        }
        with materialized(
            delivery.judged(delivery.records_in_table(new_files_df))
        ) as validated_df:
            revision.append("unreadable", deliveries.rejected(validated_df))
            accepted_df = skew_join(
                deliveries.accepted(validated_df), arrivals_df, ["file_path"]
            )
            merge_result_versions(revision, accepted_df.withColumns(lineage_columns))


def read_latest_results(store: Store) -> DataFrame:
    """Return the latest version of each result with its version count."""
    return store.read("results").select(*SPECIMEN_KEY, *_RESULT_FIELDS, "n_versions")


def merge_lot_batch(
    revision: Revision, batch_id: str, lines: DataFrame, quarantine: str = "quarantine"
) -> None:
    """Merge one batch of lot report lines. Batches may arrive out of order or be replayed."""

    def quarantine_rows(invalid_df: DataFrame) -> None:
        audit_columns = {"batch": lit(batch_id), "reason": lit(INCOMPLETE_KEY)}
        revision.upsert(quarantine, invalid_df.withColumns(audit_columns), ["batch"])

    merge_lot_lines(revision, lines, quarantine_rows)


def merge_lot_lines(
    revision: Revision,
    lines: DataFrame,
    set_aside: Callable[[DataFrame], None] | None = None,
) -> MergedKeyRange | None:
    """Merge lot report lines with a complete key and pass the rest to the `set_aside` callback.

    Every distinct version of a lot is stored so that a duplicate never counts as a new version.
    Returns the key range to pass to `read_merged`, or None for a new table or a small input.
    """
    lines = qc.replace_nan_with_null(lines).select(*LOT_KEY, *_LOT_PRECEDENCE)
    is_incomplete = any_null(*LOT_KEY)
    valid_df = lines.filter(~is_incomplete)
    version_key = [*LOT_KEY, *_LOT_STAT_COLUMNS]
    may_conflict = revision.might_clash("lots", valid_df, LOT_KEY)
    use_key_lookup = "lots" not in revision or will_be_broadcast(valid_df, LOT_KEY)

    # Select potentially conflicting lines and lines to quarantine in a single scan.
    scan_filter = (
        is_incomplete | may_conflict if set_aside else ~is_incomplete & may_conflict
    )
    selected_df = lines.filter(scan_filter).withColumn(
        "group", _incomplete_row_key(is_incomplete)
    )
    deduplicated_df = last_per_key(
        selected_df, [*version_key, "group"], _LOT_PRECEDENCE
    ).drop("group")
    with materialized(deduplicated_df) as materialized_df:
        if set_aside:
            set_aside(materialized_df.filter(is_incomplete).select(*lines.columns))
        conflicting_df = materialized_df.filter(~is_incomplete)
        stored_filter = None if use_key_lookup else may_conflict
        candidates_df = _union_with_matching_stored(
            revision, "statements", conflicting_df, LOT_KEY, stored_filter
        )
        versions_df = _select_latest_per_key(
            candidates_df, version_key, _LOT_PRECEDENCE
        )
        latest_df = _select_latest_per_key(
            versions_df, LOT_KEY, _LOT_PRECEDENCE, count("*").alias("n_versions")
        )
        latest_df = latest_df if use_key_lookup else materialize(latest_df)
        appended_df = revision.append(
            "statements",
            union_by_name([conflicting_df, valid_df.filter(~may_conflict)]),
        )
        conflict_free_df = appended_df.filter(~may_conflict).withColumn(
            "n_versions", lit(1).cast("long")
        )
        resolved_df = latest_df.filter("delivered").drop("delivered")
        revision.upsert("lots", union_by_name([resolved_df, conflict_free_df]), LOT_KEY)
    return (
        None
        if use_key_lookup
        else MergedKeyRange(may_conflict, latest_df.drop("delivered"))
    )


def merge_lot_reports(store: Store, qc_report: DataFrame) -> None:
    """Merge the report by year received, skipping years whose exact content was already merged."""
    yearly_digests = sorted(
        qc_report.groupBy(utc_year("received_at")).agg(content_digest()).collect()
    )
    # An empty report still produces one batch so that the tables are created.
    for batch_year, digest in yearly_digests or [(1970, "empty")]:
        batch_id = f"received in {batch_year}: {digest}"
        if batch_id not in store.snapshot().marks:
            # A timestamp range is pushed down to the scan, unlike a filter on the extracted year.
            start, end = (
                datetime(batch_year + offset, 1, 1, tzinfo=UTC) for offset in (0, 1)
            )
            lines = qc_report.filter(
                (col("received_at") >= start) & (col("received_at") < end)
            )
            with store.revise() as revision:
                merge_lot_batch(revision, batch_id, lines)
                revision.marks[batch_id] = True


def read_latest_lots(store: Store) -> DataFrame:
    """Return the latest statistics for each lot with its number of distinct versions."""
    return store.read("lots").select(
        *LOT_KEY, *_LOT_STAT_COLUMNS, "source_file", "n_versions"
    )


def diff_mappings(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Classify the change to each measurand when the assays in `new_df` replace their old rows."""
    combined_df = union_by_name(
        named(df).select(*MEASURAND_KEY, *MAPPING_FIELDS, lit(is_new).alias("is_new"))
        for df, is_new in ((old_df, False), (new_df, True))
    )
    in_old, in_new = col("in_old"), col("in_new")
    change_conditions = {
        "kept": ~col("revised"),
        "inserted": col("n_before") == 0,
        "deleted": col("n_new") == 0,
        "unchanged": col("same"),
        "updated": lit(True),
    }
    return (
        combined_df.withColumns(
            {name: nan_to_null(name) for name in ("range_lower", "range_upper")}
        )
        .groupBy(*MEASURAND_KEY, *MAPPING_FIELDS)
        .agg(bool_or(~col("is_new")).alias("in_old"), bool_or("is_new").alias("in_new"))
        .groupBy(*MEASURAND_KEY)
        .agg(
            count_if(in_old).alias("n_before"),
            count_if(in_new).alias("n_new"),
            bool_and(in_old == in_new).alias("same"),
        )
        .transform(flag_matching, named(new_df), ["assay"], "revised")
        .select(
            *MEASURAND_KEY,
            first_matching_reason(change_conditions).alias("change"),
            "n_before",
            when(col("revised"), col("n_new"))
            .otherwise(col("n_before"))
            .alias("n_after"),
        )
    )


def replace_assays(revision: Revision, incoming_df: DataFrame) -> None:
    """Replace all stored mappings of the assays in `incoming_df`.

    The incoming rows must come from files and already be filtered by `named`.
    """
    stored_df = revision.read("mappings")
    max_id = stored_df.agg(zeroifnull(F.max("mapping_id"))).first()[0]
    with_ids_df = with_load_ids(incoming_df, "mapping_id", after=max_id)
    revision.upsert("mappings", with_ids_df.select(*stored_df.columns), ["assay"])


def merge_mappings(store: Store, incoming_df: DataFrame) -> DataFrame:
    """Merge incoming rows into the `mappings` table and return the `diff_mappings` result."""
    old_df = store.read("mappings")
    new_df = materialize(named(incoming_df))
    fingerprint = compute_fingerprint(new_df)
    if store.snapshot().marks.get("last delivery") != fingerprint:
        with store.revise() as revision:
            replace_assays(revision, new_df)
            revision.marks["last delivery"] = fingerprint
    return diff_mappings(old_df, new_df)
