"""Export three CSV review sheets per assay, using thresholds chosen by the analyst.

`lots` is the wide table of unrounded lot statistics, `dropped` lists any results removed by the
outlier limit, and `grades` contains the resulting metrics and grades.
"""

import hashlib
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, stack

from assaylens.jobs import exports
from assaylens.operators.joins import keep_matching, skew_join
from assaylens.operators.rows import union_by_name, where_equal
from assaylens.plans import eqa, lot_sheets, qc
from assaylens.plans.catalog import named, report_order, build_series_links
from assaylens.plans.performance import (
    METRIC_TO_COLUMN,
    prepare_review_inputs,
    performance_table,
)
from assaylens.schemas import MEASURAND_KEY, SERIES_KEY
from assaylens.sinks.csv_files import read_csv_files, write_csv_files
from assaylens.sinks.wide_files import read_wide_files
from assaylens.storage import materialize

_DROPPED_RESULTS_SCHEMA = """
    measurand string, result_id bigint, scheme string, eqa_analyte string, specimen string,
    result double, target double, bias_pct double"""


class ReviewConfig(NamedTuple):
    """Review thresholds and an optional single-assay filter."""

    limit: float = eqa.REVIEW_LIMIT
    min_count: int = qc.MIN_COUNT
    assay: str | None = None

    def folder(self, output: str) -> str:
        """Return the output folder, whose name encodes the config so that reviews never collide."""
        name = f"limit-{float(self.limit)}_min-count-{self.min_count}"
        if self.assay is not None:
            name += f"_only-{hashlib.sha256(self.assay.encode()).hexdigest()[:24]}"
        return f"{output}/{name}"


def write_review_sheets(
    qc_report: DataFrame,
    eqa_results: DataFrame,
    exclusions: DataFrame | None,
    mappings: DataFrame,
    targets: DataFrame,
    output: str,
    config: ReviewConfig = ReviewConfig(),
) -> None:
    """Write one file per assay and sheet. A duplicate cell skips only that assay's lot sheet."""
    folder = config.folder(output)
    mappings = where_equal(named(mappings), assay=config.assay)
    if config.assay is not None:
        qc_report = qc.filter_mapped_lines(qc_report, mappings)
        eqa_results = eqa.filter_mapped_results(eqa_results, mappings)
    targets = keep_matching(targets, mappings, ["assay"])
    tables = qc_report, eqa_results, exclusions, mappings, targets
    inputs = prepare_review_inputs(*tables, limit=config.limit)

    sheet_layout = lot_sheets.build_sheet_layout(
        inputs.lots, mappings, config.min_count, for_report=False
    )
    exports.export_lot_sheets(sheet_layout, f"{folder}/lots")

    outliers_df = eqa.outlier_review(
        eqa_results, exclusions, config.limit, config.limit
    )
    dropped_df = skew_join(
        outliers_df,
        build_series_links(mappings).drop("mapping_id").distinct(),
        SERIES_KEY,
    )
    write_args = (
        f"{folder}/dropped",
        _DROPPED_RESULTS_SCHEMA,
        "assay",
        ["measurand", "result_id"],
    )
    write_csv_files(materialize(dropped_df), *write_args, always=mappings)

    grades_df = materialize(performance_table(inputs, config.min_count))
    write_csv_files(
        grades_df,
        f"{folder}/grades",
        exports.PERFORMANCE_SCHEMA,
        "assay",
        report_order(),
    )


def read_review_sheets(
    spark: SparkSession, output: str, config: ReviewConfig = ReviewConfig()
) -> DataFrame:
    """Read all review sheets in long format, with one row per `item` (cell, result or metric)."""
    folder = config.folder(output)
    lots_df = read_wide_files(spark, f"{folder}/lots", "assay", "measurand")
    dropped_df = read_csv_files(
        spark, f"{folder}/dropped", _DROPPED_RESULTS_SCHEMA, "assay"
    )
    grades_df = read_csv_files(
        spark, f"{folder}/grades", exports.PERFORMANCE_SCHEMA, "assay"
    )

    stack_args = [
        column
        for metric_no, (metric, value_col) in enumerate(METRIC_TO_COLUMN.items(), 1)
        for column in (lit(metric_no), lit(metric), value_col, f"{metric}_grade")
    ]
    null_grade = lit(None).cast("string")
    cell_value = col("text").cast("double")
    sheets = {
        "lots": lots_df.select(
            *MEASURAND_KEY, "column_no", "heading", cell_value, null_grade
        ),
        "dropped": dropped_df.select(
            *MEASURAND_KEY, "result_id", "specimen", "bias_pct", null_grade
        ),
        "grades": grades_df.select(
            *MEASURAND_KEY, stack(lit(len(METRIC_TO_COLUMN)), *stack_args)
        ),
    }
    item_columns = ["item_no", "item", "value", "grade"]
    return union_by_name(
        df.toDF(*MEASURAND_KEY, *item_columns).withColumn("sheet", lit(name))
        for name, df in sheets.items()
    ).select("assay", "sheet", "measurand", *item_columns)
