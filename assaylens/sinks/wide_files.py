"""Write and read CSV files with per-file columns, using a long format of one row per cell.

Lines are never aggregated into a single row, so a file can be far wider than a Spark row allows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    inline,
    isnull,
    lit,
    repeat,
    struct,
    transform,
    zeroifnull,
)

from assaylens.functions.text import unique_file_name
from assaylens.operators.ordered import with_lag
from assaylens.sinks.csv_files import read_exported_records
from assaylens.sinks.text_files import write_text_files
from assaylens.storage import materialize


def write_wide_files(
    cells: DataFrame, folder: str, key: str, rejected: DataFrame | None = None
) -> DataFrame:
    """Write one file per `key` and return the manifest, which also lists the `rejected` keys.

    Each cell has a `line_no`, a zero-based `column_no` and its CSV `text`. Empty cells may be
    omitted. Each line is terminated by a cell with null text, one column past its last column.
    """
    position_cols = ["line_no", "column_no"]
    column_no = col("column_no")
    materialized = materialize(cells.select(key, *position_cols, "text"))
    lagged = with_lag(
        materialized, [key, "line_no"], ["column_no"], column_no, "before"
    )
    n_commas = column_no - zeroifnull("before") - isnull("text").cast("int")
    text = concat(repeat(lit(","), n_commas.cast("int")), coalesce("text", lit("\n")))
    return write_text_files(
        materialize(lagged.select(key, *position_cols, text.alias("text"))),
        folder,
        key=key,
        order=position_cols,
        file_name=unique_file_name(col(key), ".csv"),
        header=lit(""),
        line=col("text"),
        ending="",
        skipped=rejected,
    )


def read_wide_files(
    spark: SparkSession, folder: str, key: str, label_col: str
) -> DataFrame:
    """Unpivot non-null cells to `column_no`, `heading` and `text`, labelled by their line's first cell."""
    non_null_cells = F.filter(
        transform("fields", _build_cell_struct), lambda cell: cell["text"].isNotNull()
    )
    return (
        read_exported_records(spark, folder, key)
        .select(key, get("fields", 0).alias(label_col), inline(non_null_cells))
        .filter(col("column_no") > 0)
    )


def _build_cell_struct(text: Column, column_no: Column) -> Column:
    heading = get("header", column_no)
    return struct(
        column_no.alias("column_no"), heading.alias("heading"), text.alias("text")
    )
