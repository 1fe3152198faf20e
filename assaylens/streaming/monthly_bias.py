"""Aggregate bias by scheme and test month, excluding late-arriving results.

Lateness is based on each row's own delay rather than on a watermark, which would depend on batch
boundaries and drop late rows without counting them. Each batch appends its own monthly totals.
"""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from assaylens.functions import aggregates
from assaylens.functions.dates import MICROS_PER_DAY, micros_between, utc_month
from assaylens.plans.eqa import clean_results
from assaylens.sinks.store import Revision, Store
from assaylens.streaming.runner import revise_per_batch

MAX_DELAY_DAYS = 60
_MONTH_KEY = ["scheme", "month_start"]


def _aggregate_by_month(totals: DataFrame) -> DataFrame:
    sums = aggregates.sum_columns("n_results", "n_late", "bias_sum")
    return totals.groupBy(*_MONTH_KEY).agg(
        *sums, F.max("max_abs_bias").alias("max_abs_bias")
    )


def _apply_batch(
    exclusions: DataFrame, max_delay_days: int, revision: Revision, batch: DataFrame
) -> None:
    results = clean_results(batch.dropna(subset=["scheme", "tested_at"]), exclusions)
    is_late = (
        micros_between("tested_at", "received_at") > max_delay_days * MICROS_PER_DAY
    )
    revision.append("late", results.filter(is_late))

    deltas = results.select(
        "scheme",
        utc_month("tested_at").alias("month_start"),
        (~is_late).cast("long").alias("n_results"),
        is_late.cast("long").alias("n_late"),
        when(~is_late, aggregates.bias_tenths()).alias("bias_sum"),
        when(~is_late, F.abs("bias_pct")).alias("max_abs_bias"),
    )
    revision.append("months", _aggregate_by_month(deltas))


def start_monthly_bias(
    results: DataFrame,
    exclusions: DataFrame,
    store: Store,
    every: str | None = None,
    max_delay_days: int = MAX_DELAY_DAYS,
) -> StreamingQuery:
    """Maintain the monthly aggregates and append late results to a separate table."""
    apply_batch = functools.partial(_apply_batch, exclusions, max_delay_days)
    return revise_per_batch(results, store, apply_batch, every)


def read_monthly_bias(store: Store) -> DataFrame:
    """Return the current bias metrics for each scheme and month."""
    return _aggregate_by_month(store.read("months")).select(
        *_MONTH_KEY,
        col("n_results").alias("n_on_time"),
        "n_late",
        aggregates.bias_mean().alias("bias_mean"),
        "max_abs_bias",
    )


def read_late_results(store: Store) -> DataFrame:
    """Return the results that were excluded for arriving late."""
    return store.read("late")
