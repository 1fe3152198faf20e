"""Export review outputs: summaries, grades and plot points.

Each CSV export returns a manifest that reports every assay as exported or failed. Rerunning an
export overwrites the files that changed and skips completed ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    format_string,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    regexp_replace,
)

from assaylens.functions import metrics
from assaylens.functions.text import csv_cell
from assaylens.operators.joins import drop_matching, keep_matching, skew_join
from assaylens.operators.ordered import nulls_last
from assaylens.operators.rows import union_by_name
from assaylens.plans import bias_points, eqa, performance, qc
from assaylens.plans.catalog import report_order
from assaylens.plans.grades import eqa_coverage
from assaylens.plans.lot_sheets import LotSheets
from assaylens.plans.performance import METRIC_TO_COLUMN, GRADED_COLUMNS, ReviewInputs
from assaylens.schemas import MEASURAND_KEY
from assaylens.sinks.clustered import read_clustered, write_clustered
from assaylens.sinks.csv_files import csv_header, read_csv_files, write_csv_files
from assaylens.sinks.store import Store
from assaylens.sinks.text_files import FAILED, find_completed_files
from assaylens.sinks.wide_files import write_wide_files
from assaylens.storage import materialize, qualify_path, write_bytes

QC_SUMMARY_SCHEMA = """
    measurand string, instrument string, lot string, period_end date, n bigint, mean double,
    uom double, cv_pct double, all_n bigint, all_uom double, all_cv_pct double,
    all_expanded_uncertainty double"""
EQA_SUMMARY_SCHEMA = """
    measurand string, n_specimens bigint, target_min double, target_max double, bias_mean double,
    bias_sd double, target_unc_mean double, bias_combined double, bias_expanded double"""
PERFORMANCE_SCHEMA = """
    measurand string, cv_pct double, cv_grade string, bias_pct double, bias_grade string,
    total_error double, te_grade string"""
COMBINED_SCHEMA = f"{PERFORMANCE_SCHEMA}, assay string"
COMBINED_FILE = "combined.csv"


def export_qc_summaries(
    lots: DataFrame, mappings: DataFrame, folder: str, min_count: int = qc.MIN_COUNT
) -> DataFrame:
    """Write one CSV per assay with QC data, listing each lot with its measurand's overall metrics.

    `lots` is scanned several times, so it should be materialized.
    """
    overall_df = qc.filter_assays_with_qc(
        qc.compute_overall_metrics(lots, mappings, min_count), lots
    )
    summary_df = qc.join_lot_details(overall_df, lots, min_count)
    order_by = [*report_order(), *nulls_last(*qc.LOT_LINE_COLUMNS, "cv_pct")]
    return write_csv_files(summary_df, folder, QC_SUMMARY_SCHEMA, "assay", order_by)


def export_eqa_summaries(
    clean: DataFrame, mappings: DataFrame, folder: str
) -> DataFrame:
    """Write one CSV of bias metrics per assay, including assays with no results."""
    summary_df = materialize(eqa.eqa_summary(clean, mappings))
    return write_csv_files(
        summary_df, folder, EQA_SUMMARY_SCHEMA, "assay", report_order()
    )


def _grade_assays_with_lots(review_inputs: ReviewInputs, min_count: int) -> DataFrame:
    """Materialize the performance table for assays whose totals show that they have lots."""
    totals_df = materialize(
        performance.aggregate_review_totals(review_inputs, min_count)
    )
    graded_df = performance.grade_with_current_limits(
        totals_df, review_inputs.mappings, review_inputs.targets
    )
    with_lots_df = keep_matching(
        graded_df, totals_df.filter(isnotnull("cv_count")), ["assay"]
    )
    return materialize(
        with_lots_df.select(*MEASURAND_KEY, *GRADED_COLUMNS, "sort_order")
    )


def export_performance_by_assay(
    review_inputs: ReviewInputs,
    folder: str,
    min_count: int = qc.MIN_COUNT,
    version: str | None = None,
) -> DataFrame:
    """Write one CSV of graded metrics per assay with QC data.

    If `version` is given, assays completed by an earlier run are not recomputed. The version must
    change whenever the inputs do.
    """
    version = version and f"{version}_{min_count}"
    completed_df = version and find_completed_files(
        review_inputs.lots.sparkSession, folder, "assay", version
    )
    if completed_df is not None:
        lots, mappings, targets = (
            drop_matching(df, completed_df, ["assay"])
            for df in (
                review_inputs.lots,
                review_inputs.mappings,
                review_inputs.targets,
            )
        )
        review_inputs = ReviewInputs(
            lots,
            eqa.filter_mapped_results(review_inputs.clean, mappings),
            mappings,
            targets,
        )
    graded_df = _grade_assays_with_lots(review_inputs, min_count)
    return write_csv_files(
        graded_df,
        folder,
        PERFORMANCE_SCHEMA,
        "assay",
        report_order(),
        skipped=completed_df,
        version=version,
    )


def describe_performance_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read back the files written by `export_performance_by_assay` and summarize each one."""
    null_count = sum(isnull(column).cast("int") for column in METRIC_TO_COLUMN.values())
    grades = array(*(f"{metric}_grade" for metric in METRIC_TO_COLUMN))
    return (
        read_csv_files(spark, folder, PERFORMANCE_SCHEMA, "assay")
        .groupBy("assay")
        .agg(
            count("*").alias("n_rows"),
            min_by("measurand", "line_no").alias("first_measurand"),
            max_by("measurand", "line_no").alias("last_measurand"),
            F.sum(null_count).alias("n_blank_cells"),
            count_if(array_contains(grades, metrics.NOT_MET)).alias("n_not_met"),
            F.max("total_error").alias("max_total_error"),
        )
    )


def export_performance_combined(
    review_inputs: ReviewInputs, folder: str, min_count: int = qc.MIN_COUNT
) -> DataFrame:
    """Write the graded metrics of all assays with QC data to one CSV. Raises OSError on failure."""
    graded_df = _grade_assays_with_lots(review_inputs, min_count).withColumn(
        "file", lit(COMBINED_FILE)
    )
    order_by = ["assay", *report_order()]
    manifest = write_csv_files(
        graded_df, folder, COMBINED_SCHEMA, "file", order_by, col("file")
    )
    write_result = manifest.filter(isnotnull("rewritten")).first()
    if write_result is None:
        path = qualify_path(graded_df.sparkSession, f"{folder}/{COMBINED_FILE}")
        write_bytes(path, f"{csv_header(COMBINED_SCHEMA)}\n".encode())
    elif write_result.status == FAILED:
        raise OSError(write_result.error)
    return manifest


def read_performance_combined(spark: SparkSession, folder: str) -> DataFrame:
    """Read the combined CSV, including each row's `line_no`."""
    df = read_csv_files(spark, folder, COMBINED_SCHEMA, "file")
    return df.select("assay", "measurand", "line_no", *GRADED_COLUMNS)


def export_lot_sheets(sheets: LotSheets, folder: str) -> DataFrame:
    """Write one wide CSV per sheet. An assay fails if two of its lot lines map to the same cell."""
    headers_df = sheets.lines.filter(col("seq_no") == 1).withColumns(
        {"seq_no": lit(0), "measurand": lit("measurand")}
    )
    lines_df = sheets.lines.union(headers_df).withColumnRenamed("seq_no", "line_no")
    formatted_value = regexp_replace(col("value").cast("string"), r"\.0\z", "")
    cell_dfs = [
        lines_df.withColumns({"column_no": lit(0), "text": csv_cell(col("measurand"))}),
        lines_df.withColumn("column_no", col("n_columns") + 1),
        sheets.columns.withColumns(
            {"line_no": lit(0), "text": csv_cell(col("heading"))}
        ),
        skew_join(sheets.cells, sheets.lines, MEASURAND_KEY).withColumns(
            {"line_no": col("seq_no"), "text": formatted_value}
        ),
    ]
    error = format_string("cells claimed by more than one lot line: %d", "n_conflicts")
    rejected_df = sheets.refused.select("assay", error.alias("error"))
    return write_wide_files(union_by_name(cell_dfs), folder, "assay", rejected_df)


def export_assay_bias_points(
    clean: DataFrame, mappings: DataFrame, store: Store
) -> None:
    """Write plot points clustered by assay, and list assays with no plot in `assays_without_eqa`."""
    points_df = bias_points.assay_bias_points(clean, mappings)
    unmapped_df = eqa_coverage(mappings).filter(~col("has_eqa_analyte")).select("assay")
    with store.revise() as revision:
        write_clustered(
            revision, "points", points_df, "assay", ["panel_no", "result_id"]
        )
        revision.replace("assays_without_eqa", unmapped_df)


def export_scheme_bias_points(clean: DataFrame, store: Store) -> None:
    """Write plot points clustered by scheme."""
    points_df = bias_points.scheme_bias_points(clean)
    with store.revise() as revision:
        write_clustered(
            revision, "points", points_df, "scheme", ["panel_no", "result_id"]
        )


def read_bias_points(store: Store, name: str | None = None) -> DataFrame:
    """Read the stored plot points, optionally filtered to the assay or scheme `name`."""
    return read_clustered(store.snapshot(), "points", name)
