"""Parse CSV files into numbered records, each carrying the header of its source file.

Spark's CSV source aligns columns across files by position, does not number records and silently
repairs malformed quoting. Incoming files need the opposite, so they are parsed here with built-in
string functions. The result has these columns:

- `file_path`
- `row_no`: 0 for the header, then from 1; empty lines are not counted
- `header`, `fields`: string arrays; an empty field is null unless it was quoted
- `problem`: why the record cannot be read; an unreadable file has only a row 0, with its error
"""

import codecs

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    decode,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    posexplode_outer,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    substring,
    transform,
    try_validate_utf8,
    when,
    zeroifnull,
)

from assaylens import storage
from assaylens.operators.rows import (
    with_pushdown_barrier,
    first_matching_reason,
    union_by_name,
)
from assaylens.sources import csv_blocks
from assaylens.sources.folders import UNREADABLE, Folder, with_content

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"

# Larger files are split into blocks of about this size, each parsed by a separate task.
BLOCK_BYTES = 16 * 2**20

RECORD_COLUMNS = ["file_path", "row_no", "header", "fields", "problem"]

# The RFC 4180 grammar. Possessive quantifiers keep matching linear and avoid stack overflows.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|(?:[^",\r\n]++|\r(?!\n))*+)'
_VALID_CSV_PATTERN = rf"\A(?:{_FIELD_PATTERN}(?:,|\r?\n))*+{_FIELD_PATTERN}\z"
_RECORD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^"\r\n]++|\r(?!\n))++'


def _decode(content: Column, encoding: str) -> Column:
    """Decode bytes to a string, or return null if they are not valid in the encoding."""
    if encoding == UTF_8:
        return try_validate_utf8(content.cast("string"))
    return decode(content, encoding)


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)


def _fields(record: Column) -> Column:
    quote_aware_split = regexp_extract_all(
        concat(lit(","), record), lit(f",({_QUOTED_FIELD_PATTERN}|[^,]*+)")
    )
    raw_fields = when(record.contains('"'), quote_aware_split).otherwise(
        split(record, ",")
    )
    return transform(raw_fields, _unquote)


def _split(blocks: DataFrame, encoding: str) -> DataFrame:
    """Split `content`, read from byte offset `start`, into `records` and report any `problem`."""
    content = col("content")
    text = col("text")
    bom = codecs.BOM_UTF8
    has_bom = (col("start") == 0) & (substring(content, 1, len(bom)) == lit(bom))
    without_bom = when(has_bom, substr(content, lit(len(bom) + 1))).otherwise(content)
    error_conditions = {
        UNREADABLE: content.isNull(),
        "undecodable": text.isNull(),
        "misquoted": ~text.rlike(_VALID_CSV_PATTERN),
    }
    return blocks.withColumn("text", _decode(without_bom, encoding)).withColumns(
        {
            "records": regexp_extract_all(text, lit(_RECORD_PATTERN), 0),
            "problem": first_matching_reason(error_conditions),
        }
    )


def _explode_records(parsed_blocks: DataFrame, first_row_no: Column) -> DataFrame:
    row_no = (first_row_no + zeroifnull("pos")).cast("long")
    return (
        parsed_blocks.select(
            "*", posexplode_outer(when(isnull("problem"), col("records")))
        )
        .withColumns({"row_no": row_no, "fields": _fields(col("col"))})
        .select(*RECORD_COLUMNS)
    )


def parse_csv_files(files: DataFrame, encoding: str = UTF_8) -> DataFrame:
    """Parse records from a DataFrame that holds one whole file per row in its `content` column."""
    validated = with_pushdown_barrier(
        _split(files.select("file_path", "content", lit(0).alias("start")), encoding),
        problem=coalesce("problem", when(size("records") == 0, "empty")),
        header=_fields(get("records", 0)),
    )
    return _explode_records(validated, lit(0))


def _parse_in_blocks(folder: Folder, encoding: str, block_bytes: int) -> DataFrame:
    """Parse files in two passes: first validate and count the records, then emit them.

    Both passes read the same file version. A file that goes missing after validation fails the job.
    """
    blocks = csv_blocks.split_into_record_blocks(folder, block_bytes)
    is_oversized = col("oversized")
    block_stats = storage.materialize(
        _split(with_content(blocks, folder.n_tasks), encoding).select(
            *blocks.columns,
            coalesce("flaw", "problem").alias("problem"),
            when(is_oversized, 1).otherwise(array_size("records")).alias("n_records"),
            get("records", 0).alias("first_record"),
        )
    )
    start_if_non_empty = when(col("n_records") > 0, col("start"))
    first_record = min_by("first_record", start_if_non_empty)
    header_errors = {
        "header too long": min_by(is_oversized, start_if_non_empty),
        "empty": first_record.isNull(),
    }
    file_status = block_stats.groupBy("file_path").agg(
        _fields(first_record).alias("header"),
        coalesce(F.max("problem"), first_matching_reason(header_errors)).alias(
            "problem"
        ),
    )

    running_count = F.sum("n_records").over(
        Window.partitionBy("file_path").orderBy("start")
    )
    readable = (
        block_stats.filter(col("n_records") > 0)
        .withColumn("first_row_no", running_count - col("n_records"))
        .select(*blocks.columns, "first_row_no")
        .join(file_status.filter(isnull("problem")), "file_path")
        .transform(with_content, folder.n_tasks, may_be_gone=False)
        .transform(_split, encoding)
        .withColumn("problem", when(is_oversized, "record too long"))
    )
    unreadable = file_status.filter(isnotnull("problem")).withColumn("row_no", lit(0))
    return union_by_name([_explode_records(readable, col("first_row_no")), unreadable])


def read_csv_records(
    folder: Folder, encoding: str = UTF_8, block_bytes: int | None = None
) -> DataFrame:
    """Read the records of all listed files. Files larger than `block_bytes` are split across tasks."""
    block_bytes = block_bytes or BLOCK_BYTES
    records = parse_csv_files(
        folder.only(lambda file: file.size <= block_bytes).read(), encoding
    )
    large_files = folder.only(lambda file: file.size > block_bytes)
    if not large_files.files:
        return records
    return records.unionByName(_parse_in_blocks(large_files, encoding, block_bytes))


def read_csv_folder(
    spark: SparkSession,
    path: str,
    encoding: str = UTF_8,
    block_bytes: int | None = None,
) -> DataFrame:
    """Read the records of every `*.csv` file directly under `path`, regardless of name or size."""
    return read_csv_records(Folder.listed(spark, path, ".csv"), encoding, block_bytes)


def get_field_by_header(header_name: str) -> Column:
    """Return the field under the first header named `header_name`, or null if either is absent."""
    return get("fields", array_position("header", header_name).cast("int") - 1)
