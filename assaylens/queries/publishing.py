"""Queries that export the review to files and build the content of its report documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assaylens.jobs import exports, plots, report_documents, review, review_sheets
from assaylens.operators.rows import compute_fingerprint
from assaylens.plans import bias_points, eqa, lot_sheets, reports
from assaylens.plans.eqa import BIAS_LIMIT
from assaylens.plans.qc import MIN_COUNT
from assaylens.queries import inputs
from assaylens.schemas import MEASURAND_KEY
from assaylens.sinks.csv_files import read_csv_files
from assaylens.sources.folders import unpack_files
from assaylens.sources.tables import LabTables
from assaylens.storage import materialize, read_bytes


def full_review_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_count: int = MIN_COUNT,
    limit: float = BIAS_LIMIT,
) -> DataFrame:
    """Run the review directly from the inbox files, write all exports and return the grades."""
    tables = LabTables(spark, data_dir)
    folder = inputs.resolve_output_folder(spark, output)
    files = inputs.read_inbox_files(tables, *review.DELIVERIES)
    # The same file paths map to the same folder, so a rerun only rewrites changed files.
    inbox = f"{folder}/inbox/{compute_fingerprint(files.select('file_path'))}"
    unpack_files(files, inbox)
    return review.run_review(
        spark, inbox, folder, min_count, tables.eqa_exclusions, limit=limit
    )


def qc_summary_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Export lot statistics and overall imprecision to one CSV per assay."""
    tables = LabTables(spark, data_dir)
    folder = inputs.resolve_output_folder(spark, output)
    lots = materialize(inputs.lots(tables))
    exports.export_qc_summaries(lots, tables.mappings, folder, min_count)
    return read_csv_files(spark, folder, exports.QC_SUMMARY_SCHEMA, "assay").drop(
        "line_no"
    )


def qc_lot_pivot(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Pivot lots into columns and export one wide CSV per assay."""
    tables = LabTables(spark, data_dir)
    folder = inputs.resolve_output_folder(spark, output)
    sheets = lot_sheets.build_sheet_layout(
        inputs.lots(tables), tables.mappings, min_count
    )
    exports.export_lot_sheets(sheets, folder)
    return lot_sheets.to_wide_rows(sheets)


def assay_review_sheets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_count: int = MIN_COUNT,
    limit: float = eqa.REVIEW_LIMIT,
    assay: str | None = None,
) -> DataFrame:
    """Write each assay's lots, dropped results and grades using analyst-supplied thresholds."""
    tables = LabTables(spark, data_dir)
    folder = inputs.resolve_output_folder(spark, output)
    config = review_sheets.ReviewConfig(limit, min_count, assay)
    review_sheets.write_review_sheets(
        *map(tables.read, inputs.REVIEW_INPUT_TABLES), folder, config
    )
    return review_sheets.read_review_sheets(spark, folder, config)


def eqa_summary_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: float = BIAS_LIMIT,
) -> DataFrame:
    """Export bias statistics to one CSV per assay."""
    tables = LabTables(spark, data_dir)
    folder = inputs.resolve_output_folder(spark, output)
    exports.export_eqa_summaries(inputs.clean(tables, limit), tables.mappings, folder)
    return read_csv_files(spark, folder, exports.EQA_SUMMARY_SCHEMA, "assay").select(
        *MEASURAND_KEY, col("line_no").cast("int"), "n_specimens", *eqa.SUMMARY_METRICS
    )


def performance_export_combined(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_count: int = MIN_COUNT,
    limit: float = BIAS_LIMIT,
) -> DataFrame:
    """Export the grades of all assays with QC data to a single CSV."""
    tables = LabTables(spark, data_dir)
    folder = inputs.resolve_output_folder(spark, output)
    exports.export_performance_combined(
        inputs.load_review_inputs(tables, limit=limit), folder, min_count
    )
    return exports.read_performance_combined(spark, folder)


def performance_export_by_assay(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_count: int = MIN_COUNT,
    limit: float = BIAS_LIMIT,
) -> DataFrame:
    """Export grades to one CSV per assay and return a summary of each file."""
    tables = LabTables(spark, data_dir)
    folder = inputs.resolve_output_folder(spark, output)
    version = f"{tables.version(*inputs.REVIEW_INPUT_TABLES)}_{float(limit)}"
    review_inputs = inputs.load_review_inputs(tables, limit=limit)
    exports.export_performance_by_assay(review_inputs, folder, min_count, version)
    return exports.describe_performance_files(spark, folder)


def assay_bias_points_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: float = BIAS_LIMIT,
) -> DataFrame:
    """Store the points of every assay's bias plot, with a panel per measurand."""
    tables = LabTables(spark, data_dir)
    store = inputs.open_output_store(spark, output)
    exports.export_assay_bias_points(
        inputs.clean(tables, limit), tables.mappings, store
    )
    return exports.read_bias_points(store)


def scheme_bias_points_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: float = BIAS_LIMIT,
) -> DataFrame:
    """Store the points and axes of every scheme's bias plot, with a panel per analyte."""
    store = inputs.open_output_store(spark, output)
    exports.export_scheme_bias_points(
        inputs.clean(LabTables(spark, data_dir), limit), store
    )
    return exports.read_bias_points(store)


def assay_bias_plots_render(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    assay: str | None = None,
    limit: float = BIAS_LIMIT,
) -> DataFrame:
    """Render one bias-versus-target SVG plot per assay and return the list of files."""
    tables = LabTables(spark, data_dir)
    folder = inputs.resolve_output_folder(spark, output)
    points = bias_points.assay_bias_points(
        inputs.clean(tables, limit), tables.mappings, assay
    )
    return plots.render_bias_plots(points, "assay", "measurand", folder)


def scheme_bias_plots_render(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scheme: str | None = None,
    limit: float = BIAS_LIMIT,
) -> DataFrame:
    """Render one bias-versus-target SVG plot per scheme and return the list of files."""
    tables = LabTables(spark, data_dir)
    folder = inputs.resolve_output_folder(spark, output)
    points = bias_points.scheme_bias_points(inputs.clean(tables, limit), scheme)
    return plots.render_bias_plots(points, "scheme", "eqa_analyte", folder)


def report_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merge fields and file name of every requested report."""
    return reports.build_report_fields(LabTables(spark, data_dir).report_requests)


def report_measurand_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table of measurands and their imprecision for each requested report."""
    tables = LabTables(spark, data_dir)
    lots = inputs.lots(tables)
    return reports.report_measurand_table(tables.report_requests, lots, tables.mappings)


def report_documents_render(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    template: str | None = None,
) -> DataFrame:
    """Render a Word document per request from a shared .docx `template` or the plain default."""
    tables = LabTables(spark, data_dir)
    folder = inputs.resolve_output_folder(spark, output)
    templates = report_documents.build_default_template(
        spark, read_bytes(template) if template else None
    )
    return report_documents.render_reports(
        tables.report_requests, templates, inputs.lots(tables), tables.mappings, folder
    )


def report_documents_with_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Render each requested report from its assay's template and return the document contents."""
    tables = LabTables(spark, data_dir)
    folder = inputs.resolve_output_folder(spark, output)
    requests = tables.report_requests
    templates = tables.report_templates
    lots = inputs.lots(tables)
    report_documents.render_reports(requests, templates, lots, tables.mappings, folder)
    return report_documents.read_reports(spark, folder)
