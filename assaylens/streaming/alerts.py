"""Deduplicated alerts: each is raised once, however late or often the same row is redelivered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct
from pyspark.sql.streaming import StreamingQuery

from assaylens.operators.joins import skew_join
from assaylens.plans import eqa, qc
from assaylens.plans.catalog import build_series_links
from assaylens.plans.targets import valid_on
from assaylens.schemas import MEASURAND_KEY, SERIES_KEY, SPECIMEN_KEY
from assaylens.sinks.store import Revision, Store
from assaylens.streaming.runner import revise_per_batch


def start_outlier_alerts(
    results: DataFrame,
    exclusions: DataFrame,
    mappings: DataFrame,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Alert on each bias outlier, including the number of assays it would affect."""
    dedup_key = [*SPECIMEN_KEY, "result", "target"]
    assay_counts = (
        build_series_links(mappings)
        .groupBy(*SERIES_KEY)
        .agg(count_distinct("assay").alias("n_assays"))
    )

    def append_alerts(revision: Revision, batch: DataFrame) -> None:
        outliers = eqa.outlier_review(batch, exclusions).select(
            *dedup_key, "bias_pct", "verdict"
        )
        alerts = skew_join(outliers, assay_counts, SERIES_KEY, "left").fillna(
            0, "n_assays"
        )
        revision.append_unseen("alerts", alerts, dedup_key, cluster="scheme")

    return revise_per_batch(results, store, append_alerts, every)


def start_lot_alerts(
    lines: DataFrame,
    mappings: DataFrame,
    limit_history: DataFrame,
    store: Store,
    every: str | None = None,
    min_count: int = qc.MIN_COUNT,
) -> StreamingQuery:
    """Alert on each lot whose CV exceeds the minimal limit in effect at the end of its period."""
    dedup_key = [*MEASURAND_KEY, "instrument", "lot", "period_end", "cv_pct"]

    def append_alerts(revision: Revision, batch: DataFrame) -> None:
        lots = qc.filter_large_lots(
            qc.map_lots(qc.tag_controls(batch), mappings), min_count
        )
        exceeds_limit = valid_on(col("period_end")) & (
            F.abs("cv_pct") > col("cv_minimal")
        )
        alerts = skew_join(lots, limit_history, MEASURAND_KEY).filter(exceeds_limit)
        revision.append_unseen(
            "alerts", alerts.select(*dedup_key, "cv_minimal"), dedup_key, "period_end"
        )

    return revise_per_batch(lines, store, append_alerts, every)


def read_alerts(store: Store) -> DataFrame:
    """Return the alerts raised so far by either job."""
    return store.read("alerts")
