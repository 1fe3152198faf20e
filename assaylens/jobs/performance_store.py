"""Store performance tables and refresh them incrementally by assay or by year."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct

from assaylens.operators.joins import keep_matching, prevent_broadcast
from assaylens.operators.rows import union_by_name, where_equal
from assaylens.plans import qc
from assaylens.plans.catalog import build_series_links
from assaylens.plans.performance import (
    GRADED_COLUMNS,
    ReviewInputs,
    performance_by_year,
    performance_table,
)
from assaylens.schemas import MEASURAND_KEY, SERIES_KEY
from assaylens.sinks.store import Store
from assaylens.storage import materialize


def find_affected_assays(
    lines: DataFrame, results: DataFrame, mappings: DataFrame
) -> DataFrame:
    """Return the distinct assays that the lot report `lines` and EQA `results` map to.

    Both inputs are small relative to the mappings, so the mappings are not broadcast.
    """
    qc_matches_df = qc.map_lots(qc.tag_controls(lines), prevent_broadcast(mappings))
    eqa_matches_df = keep_matching(
        build_series_links(mappings), prevent_broadcast(results), SERIES_KEY
    )
    return union_by_name(
        df.select("assay") for df in (qc_matches_df, eqa_matches_df)
    ).distinct()


def store_performance(
    store: Store, inputs: ReviewInputs, min_count: int = qc.MIN_COUNT
) -> DataFrame:
    """Compute and overwrite the full performance table."""
    return store.replace("performance", performance_table(inputs, min_count))


def refresh_performance(
    store: Store,
    assays: DataFrame,
    load_inputs: Callable[[DataFrame], ReviewInputs],
    min_count: int = qc.MIN_COUNT,
) -> DataFrame:
    """Recompute and upsert the rows for `assays`, using all data `load_inputs` returns for them.

    Returns the refreshed table with the previous total error and grade, and a `changed` flag.
    """
    with store.revise() as revision:
        previous_df = revision.read("performance")
        recomputed_df = performance_table(load_inputs(materialize(assays)), min_count)
        revision.upsert("performance", recomputed_df, ["assay"])
    metrics = struct(*GRADED_COLUMNS)
    return (
        store.read("performance")
        .join(
            prevent_broadcast(previous_df.select(*MEASURAND_KEY, metrics.alias("old"))),
            MEASURAND_KEY,
            "left",
        )
        .select(
            *MEASURAND_KEY,
            *GRADED_COLUMNS,
            col("old.total_error").alias("old_total_error"),
            col("old.te_grade").alias("old_te_grade"),
            (~metrics.eqNullSafe(col("old"))).alias("changed"),
        )
    )


def store_yearly_performance(
    store: Store,
    inputs: ReviewInputs,
    min_count: int = qc.MIN_COUNT,
    year: int | None = None,
) -> None:
    """Store performance partitioned by year. If `year` is given, overwrite only that partition."""
    yearly_df = performance_by_year(inputs, min_count, year)
    partition_columns = ["review_year"]
    with store.revise() as revision:
        if year is None:
            revision.replace("performance_by_year", yearly_df, partition_columns)
        else:
            # A sentinel row with a null assay overwrites the partition even if the year is now empty.
            sentinel_df = store.spark.range(1).select(lit(year).alias("review_year"))
            revision.upsert(
                "performance_by_year",
                union_by_name([yearly_df, sentinel_df]),
                partition_columns,
                partition_columns,
            )


def read_yearly_performance(store: Store, year: int | None = None) -> DataFrame:
    """Read the stored performance for `year`, or for all years if it is None."""
    yearly_df = store.read("performance_by_year").filter(isnotnull("assay"))
    return where_equal(yearly_df, review_year=year)
