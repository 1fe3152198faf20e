"""End-to-end review pipeline: load a folder of input files and export all result tables."""

import contextlib
import functools
from collections.abc import Callable, Iterator, Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from assaylens import storage
from assaylens.jobs import exports, loads
from assaylens.operators.rows import compute_fingerprint
from assaylens.plans.catalog import get_distinct_measurands
from assaylens.plans.eqa import BIAS_LIMIT, RESULT_COLUMNS, aggregate_series_totals
from assaylens.plans.performance import ReviewInputs, prepare_review_inputs
from assaylens.plans.qc import MIN_COUNT
from assaylens.session import run_concurrently
from assaylens.sinks.store import Store
from assaylens.sinks.text_files import FAILED
from assaylens.sources.deliveries import (
    EQA_FILES,
    MAPPING_FILES,
    QC_WORKBOOKS,
    TARGET_WORKBOOKS,
    Delivery,
)

DELIVERIES = [MAPPING_FILES, QC_WORKBOOKS, EQA_FILES, TARGET_WORKBOOKS]

# A step returns the manifest of its exported files, or None if it has no manifest.
Step = Callable[..., DataFrame | None]


def get_delivery_store(spark: SparkSession, output: str, delivery: Delivery) -> Store:
    """Return the store holding the loaded and quarantined rows for one delivery type."""
    return Store(spark, f"{output}/loaded/{delivery.folder_name}")


def _get_pending_steps(
    output: str, version: str, steps: Mapping[str, Step]
) -> list[Step]:
    """Return the steps not yet completed for this input `version`.

    Each step is wrapped to write a completion marker when it succeeds.
    """

    def run_step(step: Step, marker_path: str, *args: ReviewInputs) -> None:
        storage.write_bytes(marker_path, b"")
        manifest = step(*args)
        if manifest is None or manifest.filter(col("status") == FAILED).isEmpty():
            storage.write_bytes(marker_path, version.encode())

    steps_by_marker = {
        f"{output}/_finished/{name}": step for name, step in steps.items()
    }
    return [
        functools.partial(run_step, step, marker_path)
        for marker_path, step in steps_by_marker.items()
        if not storage.file_has_content(marker_path, version.encode())
    ]


def _materialize_evidence(
    spark: SparkSession, output: str, exclusions: DataFrame | None, limit: float
) -> ReviewInputs:
    """Prepare and materialize the review inputs once for reuse by all exports.

    The input files represent a single period and target edition, so their dates are set to null.
    """

    def read_delivery(delivery: Delivery, id_col: str | None) -> DataFrame:
        df = loads.read_loaded_rows(
            delivery, get_delivery_store(spark, output, delivery)
        )
        return loads.with_load_ids(df, id_col) if id_col else df

    read_args = zip(DELIVERIES, ["mapping_id", None, "result_id", "target_id"])
    read_tasks = [functools.partial(read_delivery, *args) for args in read_args]
    mappings, lines, results, targets = run_concurrently(spark, read_tasks)
    null_date = lit(None).cast("date")
    lines = lines.withColumn("period_end", null_date)
    targets = targets.withColumn("issued_on", null_date)
    evidence = prepare_review_inputs(
        lines, results, exclusions, mappings, targets, limit=limit
    )
    projected_inputs = evidence._replace(clean=evidence.clean.select(*RESULT_COLUMNS))
    materialize_tasks = [
        functools.partial(storage.materialize, df) for df in projected_inputs
    ]
    return ReviewInputs(*run_concurrently(spark, materialize_tasks))


@contextlib.contextmanager
def sharing_summaries(evidence: ReviewInputs) -> Iterator[None]:
    """Cache the measurand catalog and series totals for all queries run inside the block.

    Spark reuses the cached data for matching subplans. It is persisted to disk, so it does not
    need to fit in memory.
    """
    shared_dfs = get_distinct_measurands(evidence.mappings), aggregate_series_totals(
        evidence.clean
    )
    try:
        cache_tasks = [df.persist(StorageLevel.DISK_ONLY).count for df in shared_dfs]
        run_concurrently(evidence.clean.sparkSession, cache_tasks)
        yield
    finally:
        for df in shared_dfs:
            df.unpersist()


def run_review(
    spark: SparkSession,
    inbox: str,
    output: str,
    min_count: int = MIN_COUNT,
    exclusions: DataFrame | None = None,
    limit: float = BIAS_LIMIT,
) -> DataFrame:
    """Run the review on the files in `inbox` and return the rows of the combined performance file.

    `inbox` contains the folders `mappings`, `qc`, `eqa` and `targets`. The job writes
    `qc_summaries`, `eqa_summaries`, `bias_points` and `performance` to `output`, with the typed and
    quarantined rows under `loaded`. Reruns skip completed steps: changed thresholds or exclusions
    rerun the exports, and changed files also reload their delivery type. Nothing is exported
    unless every listed file was read successfully or no longer exists.
    """
    inbox, output = storage.qualify_path(spark, inbox), storage.qualify_path(
        spark, output
    )

    def load(delivery: Delivery) -> str:
        store = get_delivery_store(spark, output, delivery)
        loads.load_delivery(delivery, inbox, store)
        return loads.get_loaded_version(delivery, store)

    input_versions = run_concurrently(
        spark, [functools.partial(load, delivery) for delivery in DELIVERIES]
    )

    export_steps = {
        "qc_summaries": lambda evidence: exports.export_qc_summaries(
            evidence.lots, evidence.mappings, f"{output}/qc_summaries", min_count
        ),
        "eqa_summaries": lambda evidence: exports.export_eqa_summaries(
            evidence.clean, evidence.mappings, f"{output}/eqa_summaries"
        ),
        "bias_points": lambda evidence: exports.export_assay_bias_points(
            evidence.clean, evidence.mappings, Store(spark, f"{output}/bias_points")
        ),
        "performance": lambda evidence: exports.export_performance_combined(
            evidence, f"{output}/performance", min_count
        ),
    }
    settings = (
        min_count,
        float(limit),
        None if exclusions is None else compute_fingerprint(exclusions),
    )
    if pending_steps := _get_pending_steps(
        output, f"{input_versions} {settings}", export_steps
    ):
        evidence = _materialize_evidence(spark, output, exclusions, limit)
        with sharing_summaries(evidence):
            run_concurrently(
                spark, [functools.partial(step, evidence) for step in pending_steps]
            )
    return exports.read_performance_combined(spark, f"{output}/performance").drop(
        "line_no"
    )
