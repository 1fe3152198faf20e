"""Pivoted sheets per assay: a row per measurand, columns per instrument and lot, then overall metrics."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    flatten,
    get,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from assaylens.functions.numbers import round_columns
from assaylens.operators.joins import drop_matching, keep_matching, skew_join
from assaylens.operators.ordered import with_running_total
from assaylens.operators.rows import union_by_name, where_equal
from assaylens.plans import qc
from assaylens.plans.catalog import measurand_catalog
from assaylens.schemas import MEASURAND_KEY
from assaylens.storage import materialize

LOT_KEYS = ["instrument", "lot"]
LOT_STATISTICS = ["n", "mean", "uom", "cv_pct"]


def _select_sheet_lots(lots: DataFrame, min_count: int) -> DataFrame:
    return qc.filter_large_lots(lots, min_count).fillna("", LOT_KEYS)


def _find_duplicate_lots(lots: DataFrame) -> DataFrame:
    return lots.groupBy(*MEASURAND_KEY, *LOT_KEYS).count().filter(col("count") > 1)


def find_lot_conflicts(lots: DataFrame, min_count: int = qc.MIN_COUNT) -> DataFrame:
    """Return lots with multiple rows for one measurand, which would collide in the same sheet cell."""
    cell_key = [*MEASURAND_KEY, *LOT_KEYS]
    sheet_lots = _select_sheet_lots(lots, min_count)
    # Conflicts are rare, so find duplicate keys with a plain count before running the distinct counts.
    return (
        keep_matching(sheet_lots, _find_duplicate_lots(sheet_lots), cell_key)
        .groupBy(*cell_key)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("qc_name").alias("n_controls"),
            count_distinct(struct("period_end")).alias("n_periods"),
            count_distinct(struct("n", "mean", "uom")).alias("n_versions"),
            F.min("cv_pct").alias("cv_min"),
            F.max("cv_pct").alias("cv_max"),
        )
    )


class LotSheets(NamedTuple):
    """Lot sheets in long format, so an assay does not need to fit in a single row or task."""

    # One row per assay and 1-based `column_no`, with its `heading`.
    columns: DataFrame
    # One row per measurand, with its `seq_no` and its sheet's `n_columns`.
    lines: DataFrame
    # One row per measurand and `column_no`, with its `value`. Null values are omitted.
    cells: DataFrame
    # Assays rejected because of lot conflicts, with their `n_conflicts`.
    refused: DataFrame


def _explode_with_column_no(
    start: Column, values: list[Column], value_name: str
) -> Column:
    """Explode `values` into rows with a consecutive `column_no` beginning at `start`."""
    return inline(
        array(
            *(
                struct((start + offset).alias("column_no"), value.alias(value_name))
                for offset, value in enumerate(values)
            )
        )
    )


def build_sheet_layout(
    lots: DataFrame,
    mappings: DataFrame,
    min_count: int = qc.MIN_COUNT,
    for_report: bool = True,
) -> LotSheets:
    """Build sheets with four columns per lot, named `<instrument>__<lot>__<statistic>`.

    If `for_report` is true, round the values, append the overall metrics and skip assays without
    lots. Otherwise, include assays without lots and leave the values unrounded.
    """
    lots = materialize(lots)
    rejected_assays = materialize(
        _find_duplicate_lots(_select_sheet_lots(lots, min_count))
        .groupBy("assay")
        .agg(count("*").alias("n_conflicts"))
    )
    valid_lots = drop_matching(
        _select_sheet_lots(lots, min_count), rejected_assays, ["assay"]
    )
    mappings = drop_matching(mappings, rejected_assays, ["assay"])
    if for_report:
        mappings = qc.filter_assays_with_qc(mappings, lots)

    columns_per_lot = len(LOT_STATISTICS)
    distinct_lots = materialize(valid_lots.select("assay", *LOT_KEYS).distinct())
    lot_positions = materialize(
        with_running_total(
            distinct_lots, ["assay"], LOT_KEYS, lit(columns_per_lot), "n_columns"
        )
    )
    sheet_widths = lot_positions.groupBy("assay").agg(
        F.max("n_columns").alias("n_columns")
    )
    catalog = measurand_catalog(materialize(mappings)).select(*MEASURAND_KEY, "seq_no")
    lines = materialize(
        skew_join(catalog, sheet_widths, ["assay"], "left").fillna(0, "n_columns")
    )

    lot_start = col("n_columns") - columns_per_lot + 1
    overall_start = col("n_columns") + 1
    headings = [
        concat_ws("__", *LOT_KEYS, lit(statistic)) for statistic in LOT_STATISTICS
    ]
    values = [col(statistic).cast("double") for statistic in LOT_STATISTICS]
    columns = lot_positions.select(
        "assay", _explode_with_column_no(lot_start, headings, "heading")
    )
    cells = skew_join(valid_lots, lot_positions, ["assay", *LOT_KEYS])
    cells = cells.select(
        *MEASURAND_KEY, _explode_with_column_no(lot_start, values, "value")
    )
    if for_report:
        headings = [lit(f"all_{metric}") for metric in qc.SUMMARY_METRICS]
        values = [col(metric).cast("double") for metric in qc.SUMMARY_METRICS]
        overall = qc.qc_summary(valid_lots, mappings, min_count).join(
            lines, MEASURAND_KEY
        )
        overall_cells = overall.select(
            *MEASURAND_KEY, _explode_with_column_no(overall_start, values, "value")
        )
        cells = union_by_name(
            [cells.withColumns(round_columns(2, "value")), materialize(overall_cells)]
        )
        assays = lines.filter(col("seq_no") == 1)
        columns = columns.union(
            assays.select(
                "assay", _explode_with_column_no(overall_start, headings, "heading")
            )
        )
        lines = lines.withColumn("n_columns", col("n_columns") + len(headings))
    return LotSheets(columns, lines, cells.filter(isnotnull("value")), rejected_assays)


def _null_array(length: Column) -> Column:
    return array_repeat(lit(None).cast("double"), length.cast("int"))


def _to_dense_array(entries: Column, n_columns: Column) -> Column:
    """Convert sparse `entries`, sorted by `column_no`, to a dense array with nulls in the gaps."""

    def get_column_no(index: Column) -> Column:
        return zeroifnull(get(entries, index)["column_no"])

    def left_pad_entry(entry: Column, index: Column) -> Column:
        padding = _null_array(entry["column_no"] - get_column_no(index - 1) - 1)
        return array_append(padding, entry["value"])

    padded_values = flatten(transform(entries, left_pad_entry))
    trailing_nulls = _null_array(n_columns - get_column_no(array_size(entries) - 1))
    return coalesce(concat(padded_values, trailing_nulls), trailing_nulls)


def to_wide_rows(sheets: LotSheets) -> DataFrame:
    """Return one row per measurand, with `headers` and `cells` as array columns.

    The arrays span the full sheet width, so prefer the long format for assays with very many lots.
    """

    def collect_sorted(col_name: str) -> Column:
        return sort_array(collect_list(struct("column_no", col_name)))

    headers = sheets.columns.groupBy("assay").agg(
        collect_sorted("heading")["heading"].alias("headers")
    )
    entries = sheets.cells.groupBy(*MEASURAND_KEY).agg(
        collect_sorted("value").alias("entries")
    )
    return (
        sheets.lines.join(entries, MEASURAND_KEY, "left")
        .transform(skew_join, headers, ["assay"], "left")
        .select(
            *MEASURAND_KEY,
            "seq_no",
            coalesce("headers", array()).alias("headers"),
            _to_dense_array(col("entries"), col("n_columns")).alias("cells"),
        )
    )


def lot_sheet(
    lots: DataFrame,
    mappings: DataFrame,
    assay: str,
    min_count: int = qc.MIN_COUNT,
    for_report: bool = True,
) -> DataFrame:
    """Return one assay's sheet (see `build_sheet_layout`) as a wide DataFrame in report order.

    Raises ValueError if multiple rows map to the same cell.
    """
    lots = where_equal(lots, assay=assay)
    mappings = where_equal(mappings, assay=assay)
    conflict = find_lot_conflicts(lots, min_count).first()
    if conflict is not None:
        raise ValueError(
            f"Lot {conflict.lot!r} on {conflict.instrument!r} reaches {conflict.measurand!r} "
            f"{conflict.n_rows} times"
        )
    sheet = materialize(
        to_wide_rows(build_sheet_layout(lots, mappings, min_count, for_report))
    )
    headers = [
        header for row in sheet.select("headers").take(1) for header in row.headers
    ]
    cells = [get("cells", index).alias(header) for index, header in enumerate(headers)]
    return sheet.orderBy("seq_no").select("measurand", *cells)
