"""Detect persistent bias: long runs of results consistently above or below their targets.

Results must arrive in `received_at` order. Each batch is split into chunks so that runs can be
detected in parallel, even within a single series. Runs at chunk boundaries are then merged with
each other and with the open run from the previous batch.
"""

import functools

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lag,
    max_by,
    min_by,
    row_number,
    signum,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from assaylens.functions import aggregates
from assaylens.operators.ordered import CHUNK, partition_into_chunks
from assaylens.operators.rows import union_by_name
from assaylens.plans.eqa import clean_results, filter_series_results
from assaylens.schemas import SERIES_KEY
from assaylens.sinks.store import Revision, Store
from assaylens.storage import materialized
from assaylens.streaming.runner import revise_per_batch

MIN_RUN_LENGTH = 10
_ARRIVAL_ORDER = ["received_at", "result_id"]


def _assign_run_id(continues_run: Column, window: WindowSpec) -> Column:
    return F.sum(when(continues_run, 0).otherwise(1)).over(window)


def _find_runs_per_chunk(results: DataFrame, min_run: int) -> DataFrame:
    """Return the runs in each chunk that already reach `min_run` or touch a chunk boundary."""
    chunk_window = Window.partitionBy(*SERIES_KEY, CHUNK)
    ordered_window = chunk_window.orderBy(*_ARRIVAL_ORDER)
    side = col("side")
    piece_no = col("piece_no")
    return (
        partition_into_chunks(results, SERIES_KEY, _ARRIVAL_ORDER)
        .withColumn("side", signum("bias_pct").cast("int"))
        .withColumns(
            {
                "place": row_number().over(ordered_window),
                "before": lag(side).over(ordered_window),
            }
        )
        .withColumn("piece_no", _assign_run_id(col("before") == side, ordered_window))
        .groupBy(*SERIES_KEY, CHUNK, piece_no, side)
        .agg(
            min_by("result_id", "place").alias("first_id"),
            max_by("result_id", "place").alias("last_id"),
            *aggregates.bias_totals(),
        )
        .withColumn(
            "inner", (piece_no > 1) & (piece_no < F.max(piece_no).over(chunk_window))
        )
        .filter(~col("inner") | (col("n_results") >= min_run))
    )


def _merge_runs_across_chunks(partial_runs: DataFrame) -> DataFrame:
    """Merge runs across chunk boundaries. The stored open run has a null chunk and sorts first.

    Interior runs are final and stay partitioned by chunk, so the window partition that spans a
    series receives at most two rows per chunk.
    """
    lane_window = Window.partitionBy(*SERIES_KEY, "lane")
    ordered_window = lane_window.orderBy(CHUNK, "piece_no")
    side = col("side")
    run_no = col("run_no")
    continues_run = (col("piece_no") == 1) & (col("before") == side)
    return (
        partial_runs.withColumn("lane", when(col("inner"), col(CHUNK)))
        .withColumns(
            {
                "place": row_number().over(ordered_window),
                "before": lag(side).over(ordered_window),
            }
        )
        .withColumn("run_no", _assign_run_id(continues_run, ordered_window))
        .groupBy(*SERIES_KEY, "lane", run_no, side)
        .agg(
            min_by("first_id", "place").alias("first_id"),
            max_by("last_id", "place").alias("last_id"),
            *aggregates.sum_columns("n_results", "bias_sum"),
        )
        .withColumn(
            "is_open", isnull("lane") & (run_no == F.max(run_no).over(lane_window))
        )
        .drop("lane", "run_no")
    )


def _apply_batch(
    exclusions: DataFrame, min_run: int, revision: Revision, batch: DataFrame
) -> None:
    results = filter_series_results(clean_results(batch, exclusions))
    partial_runs = [_find_runs_per_chunk(results, min_run)]
    if "open_runs" in revision:
        partial_runs.append(
            revision.read("open_runs", matching=batch.select(*SERIES_KEY))
        )
    is_notable = (col("n_results") >= min_run) & (col("side") != 0)
    with materialized(
        _merge_runs_across_chunks(union_by_name(partial_runs)).withColumn(
            "notable", is_notable
        )
    ) as runs:
        revision.upsert("open_runs", runs.filter("is_open"), SERIES_KEY)
        revision.append("closed_runs", runs.filter(~col("is_open") & col("notable")))


def start_bias_runs(
    results: DataFrame,
    exclusions: DataFrame,
    store: Store,
    every: str | None = None,
    min_run: int = MIN_RUN_LENGTH,
) -> StreamingQuery:
    """Append runs of at least `min_run` results as they close, and upsert each series' open run."""
    apply_batch = functools.partial(_apply_batch, exclusions, min_run)
    return revise_per_batch(results, store, apply_batch, every)


def read_bias_runs(store: Store) -> DataFrame:
    """Return all closed and open runs that have reached the minimum length."""
    snapshot = store.snapshot()
    return (
        union_by_name(snapshot.read(name) for name in ("closed_runs", "open_runs"))
        .filter("notable")
        .select(
            *SERIES_KEY,
            "first_id",
            "last_id",
            when(col("side") > 0, "high").otherwise("low").alias("direction"),
            "n_results",
            aggregates.bias_mean().alias("bias_mean"),
            "is_open",
        )
    )
