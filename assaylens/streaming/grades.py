"""Incrementally maintain the graded performance table from lot reports and EQA results.

Each batch updates a few running totals per measurand, so earlier results are never re-read.
"""

import functools

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_or, col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from assaylens.operators.joins import keep_matching
from assaylens.operators.rows import union_by_name
from assaylens.plans import eqa, performance, qc
from assaylens.plans.catalog import OPERAND_COLUMNS, get_distinct_measurands
from assaylens.plans.targets import get_current_limits
from assaylens.schemas import MEASURAND_KEY, SERIES_KEY, SPECIMEN_KEY
from assaylens.sinks.store import Revision, Store
from assaylens.storage import materialized
from assaylens.streaming.runner import revise_per_batch

_TAGGED_LINE_COLUMNS = ["qc_name", *qc.LOT_LINE_COLUMNS]
_CLEAN_RESULT_COLUMNS = [*SPECIMEN_KEY, "target", "bias_pct", "target_unc_pct"]


def _find_affected_measurands(mappings: DataFrame, changed: DataFrame) -> DataFrame:
    """Return the catalog rows for the `changed` measurands and the ratios derived from them."""
    sources = changed.select("assay", col("measurand").alias("source"))
    return (
        get_distinct_measurands(mappings)
        .withColumn("source", explode(array("measurand", *OPERAND_COLUMNS)))
        .transform(keep_matching, sources, ["assay", "source"])
        .drop("source")
        .distinct()
    )


def _regrade(
    revision: Revision, deltas: DataFrame, mappings: DataFrame, targets: DataFrame
) -> None:
    """Add `deltas` to the stored totals and regrade. Reads whole assays to get ratio operands."""
    combined = revision.with_stored(
        "totals", deltas.withColumn("changed", lit(True)), ["assay"]
    )
    is_changed = bool_or("changed").alias("changed")
    with materialized(
        performance.merge_totals(combined, further=[is_changed])
    ) as totals:
        changed = revision.upsert(
            "totals", totals.filter("changed").drop("changed"), MEASURAND_KEY
        )
        metrics = performance.compute_review_metrics(
            _find_affected_measurands(mappings, changed), totals.drop("changed")
        )
        graded = performance.with_grades(
            metrics.join(get_current_limits(targets), MEASURAND_KEY, "left")
        )
        revision.upsert(
            "grades",
            graded.select(*MEASURAND_KEY, *performance.GRADED_COLUMNS),
            MEASURAND_KEY,
        )


def _apply_batch(
    exclusions: DataFrame,
    mappings: DataFrame,
    targets: DataFrame,
    min_count: int,
    revision: Revision,
    batch: DataFrame,
) -> None:
    # Filters on a batch are not pushed down to its files, so every use of it scans both streams.
    # A single aggregation therefore both deduplicates the lot lines and computes the series totals.
    included = eqa.exclude_specimens(batch, exclusions)
    is_lot_line = col("is_lot_line")
    group_cols = [*_TAGGED_LINE_COLUMNS, "is_lot_line"]
    grouped = eqa.aggregate_series_totals(included, group_cols).select(
        *SERIES_KEY, "n_results", "bias_sum", *group_cols
    )
    with materialized(grouped, ["is_lot_line"]) as aggregated:
        tagged_lines = aggregated.filter(is_lot_line).select(*_TAGGED_LINE_COLUMNS)
        new_lines = revision.append_unseen(
            "seen_lines", tagged_lines, _TAGGED_LINE_COLUMNS, "period_end", ready=True
        )
        lots = qc.map_lots(new_lines, mappings)
        series_totals = aggregated.filter(~is_lot_line).drop(*group_cols)
        review_inputs = performance.ReviewInputs(
            lots, included.filter(~is_lot_line), mappings, targets
        )
        batch_totals = performance.aggregate_review_totals(
            review_inputs, min_count, of_series=series_totals
        )
        with materialized(batch_totals) as deltas:
            _regrade(revision, deltas, mappings, targets)


def start_performance_grades(
    lines: DataFrame,
    results: DataFrame,
    exclusions: DataFrame,
    mappings: DataFrame,
    targets: DataFrame,
    store: Store,
    every: str | None = None,
    min_count: int = qc.MIN_COUNT,
) -> StreamingQuery:
    """After each batch from either stream, regrade the affected measurands and their ratios."""
    tagged_lines = qc.tag_controls(qc.filter_large_lots(lines, min_count))
    sources = (tagged_lines, True), (
        eqa.clean_results(results).select(*_CLEAN_RESULT_COLUMNS),
        False,
    )
    combined = union_by_name(
        stream.withColumn("is_lot_line", lit(flag)) for stream, flag in sources
    )
    apply_batch = functools.partial(
        _apply_batch, exclusions, mappings, targets, min_count
    )
    return revise_per_batch(combined, store, apply_batch, every)


def read_performance_grades(store: Store) -> DataFrame:
    """Return the current grades for every measurand that has a CV or a bias."""
    return store.read("grades").dropna("all", subset=["cv_pct", "bias_pct"])
