"""Read the first sheet of XLSX workbooks into the same schema as CSV records.

Spark cannot open zip archives, so cells are extracted as strings in Python tasks, many workbooks
at a time. Column alignment and type casting are left to Spark. `row_no` is the sheet's row number,
and `header` holds row 1.

Corruption invalidates a whole workbook, but may only be detected after its last row. Rows are
therefore streamed into a temporary table, and those from corrupt workbooks are dropped afterwards.
"""

import io
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from xml.etree import ElementTree
from xml.parsers.expat import ExpatError

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from assaylens.operators.joins import bloom_lookup_join
from assaylens.sources import sheets
from assaylens.sources.folders import UNREADABLE, Folder, to_listed_files
from assaylens.sources.listed_files import FileMissingError
from assaylens.storage import materialize, materialize_and_count

_RECORD_SCHEMA = """
    file_path string, row_no bigint, header array<string>, fields array<string>, problem string,
    voids_rows boolean"""
# Exceptions that can be raised when reading a corrupt zip archive of XML parts.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ExpatError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def _batch(
    file_path: str,
    rows: sheets.Rows,
    header: list[str | None] | None = None,
    problem: str | None = None,
    voids_rows: bool = False,
) -> pa.RecordBatch:
    string_list_type = pa.list_(pa.string())
    return pa.record_batch(
        {
            "file_path": pa.repeat(file_path, len(rows)),
            "row_no": pa.array(list(rows), pa.int64()),
            "header": pa.repeat(pa.scalar(header, string_list_type), len(rows)),
            "fields": pa.array(list(rows.values()), string_list_type),
            "problem": pa.repeat(pa.scalar(problem, pa.string()), len(rows)),
            "voids_rows": pa.repeat(voids_rows, len(rows)),
        }
    )


def stream_records(file_path: str, workbook: BinaryIO) -> Iterator[pa.RecordBatch]:
    """Yield the first sheet's rows as they are read, then an error record (row 0) if reading fails."""
    header, has_rows = None, False
    try:
        for rows in filter(None, sheets.first_sheet(workbook)):
            header, has_rows = rows.get(1, header), True
            yield _batch(file_path, rows, header)
    except (FileMissingError, *CORRUPT_ARCHIVE_ERRORS) as error:
        problem = (
            UNREADABLE
            if isinstance(error, FileMissingError)
            else f"unreadable workbook: {error}"
        )
        yield _batch(file_path, {0: None}, problem=problem, voids_rows=has_rows)


def _apply_file_errors(raw_records: DataFrame) -> DataFrame:
    materialized, n_failed_files = materialize_and_count(raw_records, col("voids_rows"))
    records = materialized.drop("voids_rows")
    is_data_row = isnull("problem")
    if not n_failed_files:
        return records
    failed_files = materialize(materialized.filter("voids_rows").select("file_path"))
    valid_records = bloom_lookup_join(
        records.filter(is_data_row), failed_files, ["file_path"], "left_anti"
    )
    return records.filter(~is_data_row).unionByName(valid_records)


def read_workbooks(folder: Folder) -> DataFrame:
    """Read the sheet rows of the listed workbooks, regardless of size. Triggers a Spark job."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, file in zip(
                batch["file_path"].to_pylist(), to_listed_files(batch)
            ):
                yield from stream_records(file_path, file.open())

    return _apply_file_errors(
        folder.listing()
        .repartition(folder.n_tasks)
        .mapInArrow(read_batches, _RECORD_SCHEMA)
    )


def parse_workbooks(files: DataFrame) -> DataFrame:
    """Parse the sheet rows of workbooks stored in a `content` column. Triggers a Spark job."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(
                batch["file_path"].to_pylist(), batch["content"]
            ):
                yield from stream_records(file_path, io.BytesIO(content.as_py()))

    return _apply_file_errors(
        files.select("file_path", "content").mapInArrow(parse_batches, _RECORD_SCHEMA)
    )
