"""Per-series bias statistics computed from the latest version of each result.

Every version is appended to the `versions` table. Most results arrive once and are added directly
to their series totals. Only the rest are compared with their earlier versions, so that the latest
version is added and the superseded one is retracted.

The `spans` table holds the min and max specimen of each series. A batch outside these ranges
cannot update existing results, so it skips the lookup of earlier versions. Otherwise, a small
batch reads the buckets for its schemes, and a large batch compares its key hashes with the stored
ones.
"""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    greatest,
    inline,
    isnotnull,
    lit,
    log2,
    nanvl,
    rint,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from assaylens.functions import aggregates
from assaylens.functions.numbers import is_finite
from assaylens.operators.joins import prevent_broadcast, skew_join, will_be_broadcast
from assaylens.operators.rows import union_by_name
from assaylens.plans import eqa
from assaylens.schemas import SERIES_KEY, SPECIMEN_KEY
from assaylens.sinks.store import Revision, Snapshot, Store
from assaylens.storage import materialized
from assaylens.streaming.runner import revise_per_batch

_ARRIVAL_ORDER = ["received_at", "result_id"]
_TOTAL_COLUMNS = [*aggregates.BIAS_TOTALS, "unc_units"]


def _get_latest_versions(df: DataFrame) -> DataFrame:
    """Return the latest version in each non-key column for each result."""
    max_exprs = [
        F.max(name).alias(name) for name in df.columns if name not in SPECIMEN_KEY
    ]
    return df.groupBy(*SPECIMEN_KEY).agg(*max_exprs)


def _build_result_versions(results: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Build each result's `version`. Unusable ones have null `figures` but supersede older ones."""
    is_usable = eqa.bias_below(eqa.BIAS_LIMIT) & ~col("excluded")
    metrics = when(is_usable, struct("bias_pct", "target_unc_pct"))
    version = struct(*_ARRIVAL_ORDER, metrics.alias("figures")).alias("version")
    flagged = eqa.flag_excluded(results.dropna(subset=SPECIMEN_KEY), exclusions)
    return eqa.with_bias(flagged).select(*SPECIMEN_KEY, version)


def _compute_total_deltas(version_changes: DataFrame) -> DataFrame:
    """Return `_TOTAL_COLUMNS` deltas that add each new `version` and retract the `displaced` one.

    Adding and then retracting a huge value would leave rounding error in a sum of doubles.
    Uncertainties are therefore summed as decimals, with a separate total per `unit` (scale factor):
    one tenth for normal values, a multiple of that for extreme values, and +/-inf for infinite ones.
    """
    signed_metrics = [
        struct(lit(sign).alias("sign"), col(f"{name}.figures"))
        for name, sign in (("version", 1), ("displaced", -1))
    ]
    bias_tenths = aggregates.bias_tenths()
    unc_tenths = rint(col("target_unc_pct") * 10)
    excess_bits = greatest(floor(log2(F.abs(unc_tenths))) - 62, lit(0))
    unit = when(is_finite(unc_tenths), F.pow(2, excess_bits)).otherwise(unc_tenths)
    n_units = (
        nanvl(unc_tenths / col("unit"), lit(1.0)).cast("long").cast("decimal(26, 0)")
    )
    deltas = [
        col("sign") * value
        for value in (lit(1), bias_tenths, bias_tenths * bias_tenths, n_units)
    ]
    return (
        version_changes.select(*SERIES_KEY, inline(array(*signed_metrics)))
        .filter(isnotnull("figures"))
        .select(*SERIES_KEY, "sign", "figures.*")
        .withColumn("unit", unit)
        .select(
            *SERIES_KEY,
            "unit",
            *(delta.alias(name) for name, delta in zip(_TOTAL_COLUMNS, deltas)),
        )
    )


def _filter_keys_in_stored_ranges(
    versions: DataFrame, snapshot: Snapshot, is_large_batch: bool
) -> DataFrame:
    """Return the keys in `versions` that fall within a stored range and so may already exist."""
    keys = versions.select(*SPECIMEN_KEY)
    if "spans" not in snapshot:
        return keys.limit(0)
    in_range = col("specimen").between(col("first"), col("last"))
    key_ranges = prevent_broadcast(snapshot.read("spans"), is_large_batch)
    return (
        skew_join(keys, key_ranges, SERIES_KEY).filter(in_range).select(*SPECIMEN_KEY)
    )


def _extend_key_ranges(
    revision: Revision, versions: DataFrame, is_large_batch: bool
) -> None:
    def aggregate_ranges(df: DataFrame, min_col: str, max_col: str) -> DataFrame:
        return df.groupBy(*SERIES_KEY).agg(
            F.min(min_col).alias("first"), F.max(max_col).alias("last")
        )

    with materialized(
        aggregate_ranges(versions, "specimen", "specimen")
    ) as batch_ranges:
        combined = revision.with_stored(
            "spans", prevent_broadcast(batch_ranges, is_large_batch), SERIES_KEY
        )
        revision.upsert(
            "spans", aggregate_ranges(combined, "first", "last"), SERIES_KEY
        )


def _update_totals(
    revision: Revision, version_changes: DataFrame, is_large_batch: bool
) -> None:
    def sum_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*SERIES_KEY, "unit").agg(
            *aggregates.sum_columns(*_TOTAL_COLUMNS)
        )

    changed = version_changes.filter(~col("version").eqNullSafe(col("displaced")))
    with materialized(sum_totals(_compute_total_deltas(changed))) as deltas:
        combined = revision.with_stored(
            "totals", prevent_broadcast(deltas, is_large_batch), SERIES_KEY
        )
        revision.upsert("totals", sum_totals(combined), SERIES_KEY)


def _apply_batch(
    exclusions: DataFrame, store: Store, revision: Revision, batch: DataFrame
) -> None:
    snapshot = store.snapshot()
    new_versions = revision.append(
        "versions", _build_result_versions(batch, exclusions), cluster="scheme"
    )
    is_large_batch = not will_be_broadcast(new_versions, SPECIMEN_KEY)
    may_conflict = snapshot.might_clash("versions", new_versions, SPECIMEN_KEY)
    with materialized(
        _filter_keys_in_stored_ranges(
            new_versions.filter(may_conflict), snapshot, is_large_batch
        )
    ) as lookup_keys:
        stored_versions = new_versions.limit(0)
        if not lookup_keys.isEmpty():
            stored_versions = snapshot.read(
                "versions", prevent_broadcast(lookup_keys, is_large_batch)
            )
        prior_versions = stored_versions.filter(may_conflict).withColumn(
            "displaced", col("version")
        )
        latest_versions = _get_latest_versions(
            union_by_name([new_versions.filter(may_conflict), prior_versions])
        )
        _update_totals(
            revision,
            union_by_name([latest_versions, new_versions.filter(~may_conflict)]),
            is_large_batch,
        )
    _extend_key_ranges(revision, new_versions, is_large_batch)


def start_bias_stats(
    results: DataFrame, exclusions: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert the totals of the series affected by each batch."""
    apply_batch = functools.partial(_apply_batch, exclusions, store)
    return revise_per_batch(results, store, apply_batch, every)


def read_bias_stats(store: Store) -> DataFrame:
    """Return the current statistics for every series with at least one usable result."""
    target_unc_sum = F.sum(col("unc_units").cast("double") * col("unit"))
    return (
        store.read("totals")
        .filter(col("n_results") > 0)
        .groupBy(*SERIES_KEY)
        .agg(
            *aggregates.sum_columns(*aggregates.BIAS_TOTALS),
            target_unc_sum.alias("target_unc_sum"),
        )
        .select(
            *SERIES_KEY,
            "n_results",
            aggregates.bias_mean().alias("bias_mean"),
            aggregates.bias_sd().alias("bias_sd"),
            aggregates.target_unc_mean().alias("target_unc_mean"),
        )
    )
