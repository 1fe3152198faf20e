"""Write sorted, human-readable CSV files and read them back as typed rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    get,
    isnull,
    lit,
    substring_index,
    when,
)
from pyspark.sql.types import StringType, StructType

from assaylens.functions.text import blank_if_null, csv_cell, unique_file_name
from assaylens.operators.joins import drop_matching, skew_join
from assaylens.operators.rows import union_by_name
from assaylens.sinks.text_files import EXPORTED, read_manifest, write_text_files
from assaylens.sources.csv_records import read_csv_folder


def csv_header(schema_ddl: str) -> str:
    """Return the CSV header line for a DDL schema string."""
    return ",".join(StructType.fromDDL(schema_ddl).names)


def write_csv_files(
    rows: DataFrame,
    folder: str,
    schema_ddl: str,
    key: str,
    order: Sequence[Column | str],
    file_name: Column | None = None,
    skipped: DataFrame | None = None,
    version: str | None = None,
    always: DataFrame | None = None,
) -> DataFrame:
    """Write one CSV per value of `key`, with the columns in `schema_ddl`.

    Nulls are written as empty cells. Files are named after their key unless `file_name` is
    given. Keys in `always` that have no rows get a header-only file. See `write_text_files` for
    `skipped` and `version`. Returns the manifest.
    """
    cells = [
        (csv_cell if field.dataType == StringType() else blank_if_null)(col(field.name))
        for field in StructType.fromDDL(schema_ddl)
    ]
    line = concat_ws(",", *cells)
    if always is not None:
        missing_keys = drop_matching(always.select(key).distinct(), rows, [key])
        rows = union_by_name([rows, missing_keys.withColumn("_empty", lit(True))])
        line = when(isnull("_empty"), line)
    return write_text_files(
        rows,
        folder,
        key=key,
        order=order,
        file_name=(
            unique_file_name(col(key), ".csv") if file_name is None else file_name
        ),
        header=lit(csv_header(schema_ddl)),
        line=line,
        skipped=skipped,
        version=version,
    )


def read_exported_records(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """Read the raw records of the latest export in `folder` with their `key`, skipping headers."""
    exported_files = read_manifest(spark, folder).filter(col("status") == EXPORTED)
    return (
        read_csv_folder(spark, folder)
        .filter(col("row_no") > 0)
        .withColumn("file_name", substring_index("file_path", "/", -1))
        .transform(skew_join, exported_files.select("file_name", key), ["file_name"])
    )


def read_csv_files(
    spark: SparkSession, folder: str, schema_ddl: str, key: str
) -> DataFrame:
    """Read the latest export in `folder` as typed rows, each with its `key` and `line_no`."""
    typed_columns = [
        get("fields", position).cast(field.dataType).alias(field.name)
        for position, field in enumerate(StructType.fromDDL(schema_ddl))
    ]
    records = read_exported_records(spark, folder, key)
    return records.select(key, col("row_no").alias("line_no"), *typed_columns)
