"""Detect gaps in scheme activity, since accreditation requires regular participation.

Arrivals are aggregated to their first and last timestamp per scheme and tumbling window. The
window duration equals the maximum allowed gap, so no reportable gap can fall within one window.
"""

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lead, lit, window
from pyspark.sql.streaming import StreamingQuery

from assaylens.functions.dates import MICROS_PER_DAY, micros_between, micros_to_days
from assaylens.sinks.store import Revision, Store
from assaylens.streaming.runner import revise_per_batch

MAX_GAP_DAYS = 120
_SCHEME_KEY = ["named", "scheme"]
_MAX_GAP_COLUMN = "allowed microseconds"


def _apply_batch(max_silent_days: int, revision: Revision, changed: DataFrame) -> None:
    """Recompute the gaps of each updated scheme, including the open gap since its last arrival."""
    max_gap_micros = revision.marks[_MAX_GAP_COLUMN] = max_silent_days * MICROS_PER_DAY
    updated_schemes = revision.upsert(
        "activity", changed, [*_SCHEME_KEY, "window"]
    ).select(*_SCHEME_KEY)
    next_arrival = lead("first_at").over(
        Window.partitionBy(*_SCHEME_KEY).orderBy("first_at")
    )
    candidate_gaps = (
        revision.read("activity", updated_schemes)
        .select(
            *_SCHEME_KEY,
            col("last_at").alias("gap_start"),
            next_arrival.alias("gap_end"),
        )
        .filter(
            isnull("gap_end")
            | (micros_between("gap_start", "gap_end") > max_gap_micros)
        )
    )
    revision.upsert("silences", candidate_gaps, _SCHEME_KEY)


def start_scheme_gaps(
    results: DataFrame,
    store: Store,
    every: str | None = None,
    max_silent_days: int = MAX_GAP_DAYS,
) -> StreamingQuery:
    """Maintain the activity gaps of each scheme, including gaps that are still open.

    The current time is taken to be the latest arrival of any result, even one with a null scheme.
    """
    activity = results.groupBy(
        isnotnull("scheme").alias("named"),
        coalesce("scheme", lit("")).alias("scheme"),
        window("received_at", f"{max_silent_days} days"),
    ).agg(F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"))
    apply_batch = functools.partial(_apply_batch, max_silent_days)
    return revise_per_batch(activity, store, apply_batch, every, output_mode="update")


def read_scheme_gaps(store: Store) -> DataFrame:
    """Return the gaps detected so far; `gap_end` is null while a gap is still open."""
    snapshot = store.snapshot()
    candidate_gaps = snapshot.read("silences")
    latest_arrival = candidate_gaps.agg(F.max("gap_start")).scalar()
    gap_micros = micros_between("gap_start", coalesce("gap_end", latest_arrival))
    gaps = candidate_gaps.filter(
        col("named") & (gap_micros > snapshot.marks[_MAX_GAP_COLUMN])
    )
    return gaps.select(
        "scheme", "gap_start", "gap_end", micros_to_days(gap_micros).alias("gap_days")
    )
