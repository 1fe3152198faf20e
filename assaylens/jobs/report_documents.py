"""Render one measurement uncertainty report per request as a Word document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_remove,
    array_size,
    col,
    collect_list,
    format_string,
    lit,
    nullif,
    sort_array,
    struct,
    transform,
    when,
)

from assaylens.functions.text import blank_if_null, sanitize_file_name
from assaylens.plans import reports
from assaylens.schemas import REQUEST_FIELDS, TABLE_SCHEMAS
from assaylens.sinks import documents
from assaylens.sinks.text_files import EXPORTED, STALE
from assaylens.sinks.word import build_plain_template

_REPORT_TEXT = [
    "{mu_doc_no}: {mu_doc_name}",
    "This report gives the measurement uncertainty of {assay_name}.",
    "The procedure is set out in {assay_sop_doc_no}: {assay_sop_name}.",
    "{measurand}",
    "Imprecision rests on internal quality control from {qc_start_date} to {qc_end_date}.",
]
# Measurand table columns: name -> (heading, data type).
_TABLE_COLUMNS = {
    "measurand": ("Measurand", "string"),
    "n": ("Points", "bigint"),
    "cv_pct": ("CV (%)", "double"),
    "expanded_uncertainty": ("Expanded uncertainty (%)", "double"),
}


def build_default_template(
    spark: SparkSession, content: bytes | None = None
) -> DataFrame:
    """Return a templates table with a single default template for all assays.

    Uses the .docx bytes in `content` if given, otherwise a plain built-in template.
    """
    row = 0, None, build_plain_template(_REPORT_TEXT) if content is None else content
    return spark.createDataFrame([row], TABLE_SCHEMAS["report_templates"])


def render_reports(
    requests: DataFrame,
    templates: DataFrame,
    lots: DataFrame,
    mappings: DataFrame,
    folder: str,
) -> DataFrame:
    """Render each request's template, filling merge fields from the columns of the same name.

    The `measurand` field is filled with a full sentence, followed by a table if the request covers
    multiple measurands. File names include the request ID so that documents with the same name
    never overwrite each other.

    Returns the manifest, where `unknown_fields` lists unrecognized template fields, which are left
    empty, and `complete` is true if every field was populated.
    """
    cells = array(*(col(name).cast("string") for name in _TABLE_COLUMNS))
    sorted_rows = sort_array(collect_list(struct("seq_no", cells.alias("cells"))))
    has_multiple_measurands = col("measurand") == reports.MULTIPLE_MEASURANDS
    tables_df = (
        reports.report_measurand_table(
            requests.filter(has_multiple_measurands), lots, mappings
        )
        .groupBy("request_id")
        .agg(sorted_rows["cells"].alias("rows"))
    )
    merge_table = documents.build_merge_table(
        [heading for heading, _ in _TABLE_COLUMNS.values()], col("rows")
    )

    field_values = {name: col(name) for name in REQUEST_FIELDS}
    field_values["measurand"] = reports.measurand_sentence(col("measurand"))
    populated_fields = array(
        *(
            when(blank_if_null(value) != "", name)
            for name, value in field_values.items()
        )
    )
    stem = sanitize_file_name(col("mu_doc_name"))
    extension = reports.DOCUMENT_EXTENSION
    documents_df = reports.with_templates(
        requests.join(tables_df, "request_id", "left"), templates
    ).select(
        "request_id",
        "template_id",
        format_string(f"%s.%d{extension}", stem, "request_id").alias("file_name"),
        col("content").alias("template"),
        documents.build_merge_values(field_values).alias("values"),
        when(has_multiple_measurands, merge_table).alias("table"),
        array_compact(populated_fields).alias("given_fields"),
    )
    manifest_columns = {
        "unknown_fields": array_except("fields", lit(REQUEST_FIELDS)),
        "complete": array_size(array_except("fields", "given_fields")).eqNullSafe(0),
    }
    return documents.write_documents(
        documents_df, folder, "measurand", manifest_columns
    )


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `written` status and document content for each request in the last run."""

    def parse_table_row(cells: Column) -> Column:
        raw_values = {
            name: nullif(cells[index], lit(""))
            for index, name in enumerate(_TABLE_COLUMNS)
        }
        return struct(
            *(
                raw_values[name].cast(data_type).alias(name)
                for name, (_, data_type) in _TABLE_COLUMNS.items()
            )
        )

    is_written = col("status") == EXPORTED
    data_rows = F.slice("cells", 2, array_size("cells"))
    return (
        documents.read_documents(spark, folder)
        .filter(col("status") != STALE)
        .select(
            "request_id",
            "template_id",
            is_written.alias("written"),
            when(is_written, col("file_name")).alias("document_file"),
            "unknown_fields",
            array_join(array_remove("paragraphs", ""), "\n").alias("body_text"),
            transform(data_rows, parse_table_row).alias("table_rows"),
        )
    )
