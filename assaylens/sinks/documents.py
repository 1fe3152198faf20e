"""Render one Word document per row from templates with merge fields.

Spark renders each row's values and table as XML. Python tasks insert that XML into the row's
template and write the file. Documents are processed in small batches to bound memory usage.
"""

import functools
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    concat_ws,
    lit,
    map_from_arrays,
    replace,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from assaylens import storage
from assaylens.functions.text import escape_xml
from assaylens.operators.rows import repartition_across_cores
from assaylens.session import small_transfers
from assaylens.sinks.text_files import EXPORTED, publish_manifest, read_manifest
from assaylens.sinks.word import (
    CLOSE_TEXT,
    OPEN_TEXT,
    TABLE_CAPTION,
    Template,
    read_document,
)
from assaylens.sources.workbooks import CORRUPT_ARCHIVE_ERRORS

_INPUT_COLUMNS = ["template", "values", "table"]
_STRING_LIST_TYPE = pa.list_(pa.string())
_WRITE_RESULT_SCHEMA = pa.schema(
    {"fields": _STRING_LIST_TYPE, "n_bytes": pa.int64(), "error": pa.string()}
)
_CONTENT_SCHEMA = pa.schema(
    {"paragraphs": _STRING_LIST_TYPE, "cells": pa.list_(_STRING_LIST_TYPE)}
)
_BORDERS = "top", "left", "bottom", "right", "insideH", "insideV"
_DOCUMENTS_PER_BATCH = 100


def _wrap_xml(start_tags: str, xml: Column, end_tags: str) -> Column:
    return concat_ws("", lit(start_tags), xml, lit(end_tags))


def _text(value: Column) -> Column:
    """Render a Word run's text XML, turning line feeds into breaks and dropping carriage returns."""
    escaped = replace(escape_xml(value, replacement=""), lit("\r"))
    with_breaks = replace(escaped, lit("\n"), lit(f"{CLOSE_TEXT}<w:br/>{OPEN_TEXT}"))
    return _wrap_xml(OPEN_TEXT, with_breaks, CLOSE_TEXT)


def build_merge_values(values: Mapping[str, Column]) -> Column:
    """Build the `values` column for `write_documents` from a mapping of merge field to text."""
    return map_from_arrays(lit(list(values)), array(*map(_text, values.values())))


def build_merge_table(headers: Sequence[str], rows: Column) -> Column:
    """Build the `table` column for `write_documents` from an array of string arrays.

    A null array produces a header-only table.
    """

    def render_cell(value: Column) -> Column:
        return _wrap_xml("<w:tc><w:p><w:r>", _text(value), "</w:r></w:p></w:tc>")

    def render_row(values: Column) -> Column:
        return _wrap_xml("<w:tr>", transform(values, render_cell), "</w:tr>")

    borders = "".join(f'<w:{side} w:val="single" w:sz="4"/>' for side in _BORDERS)
    table_start = (
        f'<w:tbl><w:tblPr><w:tblW w:w="5000" w:type="pct"/><w:tblBorders>{borders}</w:tblBorders>'
        f'<w:tblCaption w:val="{TABLE_CAPTION}"/></w:tblPr>'
        f"<w:tblGrid>{'<w:gridCol/>' * len(headers)}</w:tblGrid>"
    )
    rows_xml = concat_ws(
        "", render_row(lit(list(headers))), transform(rows, render_row)
    )
    # Word requires a paragraph between adjacent tables, and after a table at the end of a cell.
    return _wrap_xml(table_start, rows_xml, "</w:tbl><w:p/>")


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _DOCUMENTS_PER_BATCH):
            yield batch.slice(start, _DOCUMENTS_PER_BATCH)


def _extended(
    batch: pa.RecordBatch, rows: list[dict], schema: pa.Schema
) -> pa.RecordBatch:
    extra = pa.RecordBatch.from_pylist(rows, schema)
    return pa.record_batch(
        [*batch.columns, *extra.columns], [*batch.column_names, *schema.names]
    )


def write_documents(
    rows: DataFrame,
    folder: str,
    table_field: str,
    derived_columns: Mapping[str, Column],
) -> DataFrame:
    """Write one document per row to `folder`, named by the row's `file_name`.

    Each row has `template` bytes, merge `values` and a nullable `table`. The table is inserted
    after the first paragraph containing `table_field`. Returns the manifest: the remaining input
    columns, the template's `fields`, `n_bytes`, an `error` if no document was written, the
    `derived_columns` computed from those, and `status`. The input is not repartitioned here, so
    call `repartition_across_cores` before joining in the templates.
    """
    folder = storage.qualify_path(rows.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parse_template = functools.lru_cache(maxsize=32)(Template)

        def write_document(
            file_name: str, template: bytes | None, values: list, table: str | None
        ) -> dict:
            if template is None:
                return {"error": "no template"}
            try:
                parsed_template = parse_template(template, table_field)
            except CORRUPT_ARCHIVE_ERRORS as error:
                return {"error": f"unreadable template: {error}"}
            content = parsed_template.filled(dict(values), table)
            try:
                storage.write_bytes(f"{folder}/{file_name}", content)
            except OSError as error:
                return {"error": str(error)}
            return {"fields": parsed_template.fields, "n_bytes": len(content)}

        for batch in _slice_batches(batches):
            results = [
                write_document(**row)
                for row in batch.select(["file_name", *_INPUT_COLUMNS]).to_pylist()
            ]
            yield _extended(
                batch.drop_columns(_INPUT_COLUMNS), results, _WRITE_RESULT_SCHEMA
            )

    schema = f"{rows.drop(*_INPUT_COLUMNS).schema.toDDL()}, {from_arrow_schema(_WRITE_RESULT_SCHEMA).toDDL()}"
    results_df = rows.mapInArrow(write_partition, schema)
    with small_transfers(rows.sparkSession):
        return publish_manifest(results_df.withColumns(dict(derived_columns)), folder)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the manifest with the `paragraphs` and table `cells` of each exported document."""
    folder, manifest = storage.qualify_path(spark, folder), read_manifest(spark, folder)

    def read_content(file_name: str, status: str) -> dict:
        if status != EXPORTED:
            return {}
        return dict(
            zip(
                _CONTENT_SCHEMA.names,
                read_document(storage.read_bytes(f"{folder}/{file_name}")),
            )
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            contents = [
                read_content(**row)
                for row in batch.select(["file_name", "status"]).to_pylist()
            ]
            yield _extended(batch, contents, _CONTENT_SCHEMA)

    schema = f"{manifest.schema.toDDL()}, {from_arrow_schema(_CONTENT_SCHEMA).toDDL()}"
    return repartition_across_cores(manifest, "file_name").mapInArrow(
        read_partition, schema
    )
