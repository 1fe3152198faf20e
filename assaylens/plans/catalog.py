"""The measurand catalog of each assay, and derivation of ratio metrics from their operands."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    posexplode,
    when,
)

from assaylens.operators.ordered import nulls_last, with_row_number
from assaylens.operators.rows import last_per_key
from assaylens.schemas import MEASURAND_KEY, SERIES_KEY

OPERAND_COLUMNS = ["ratio_numerator", "ratio_denominator"]

RatioRule = Callable[[Column, Column], Column]


def named(df: DataFrame) -> DataFrame:
    """Keep the rows where both `assay` and `measurand` are non-null."""
    return df.filter(isnotnull("assay") & isnotnull("measurand"))


def report_order() -> list[Column]:
    """Return the sort columns that order an assay's measurands in every report."""
    return [*nulls_last("sort_order"), col("measurand")]


def number_measurands(df: DataFrame, output_col: str = "seq_no") -> DataFrame:
    """Number each assay's measurands from 1 in report order."""
    numbered = with_row_number(df, ["assay"], report_order(), output_col)
    return numbered.withColumn(output_col, col(output_col).cast("int"))


def get_distinct_measurands(mappings: DataFrame) -> DataFrame:
    """Deduplicate mappings to one row per assay and measurand, keeping the lowest `mapping_id`."""
    is_ratio = coalesce("is_ratio", lit(False))
    definitions = named(mappings).select(
        *MEASURAND_KEY,
        "mapping_id",
        "sort_order",
        is_ratio.alias("is_ratio"),
        *(when(is_ratio, col(operand)).alias(operand) for operand in OPERAND_COLUMNS),
    )
    id_descending = [bitwise_not("mapping_id")]
    deduplicated = last_per_key(
        definitions, MEASURAND_KEY, id_descending, count("*").alias("n_rows")
    )
    return deduplicated.drop("mapping_id")


def measurand_catalog(mappings: DataFrame) -> DataFrame:
    """Return one row per measurand, with its report position and ratio definition."""
    return number_measurands(get_distinct_measurands(mappings)).select(
        *MEASURAND_KEY, "sort_order", "seq_no", "is_ratio", *OPERAND_COLUMNS, "n_rows"
    )


def build_series_links(mappings: DataFrame) -> DataFrame:
    """Link each measurand to its series. A duplicate mapping row counts its results again."""
    return (
        named(mappings)
        .dropna(subset=SERIES_KEY)
        .select("mapping_id", *MEASURAND_KEY, *SERIES_KEY)
    )


def derive_ratio_metrics(
    catalog: DataFrame,
    measured: DataFrame,
    rules: Mapping[str, RatioRule],
    by: Sequence[str] = (),
) -> DataFrame:
    """Join the `measured` metrics to each `catalog` row, deriving those in `rules` for ratios.

    Both DataFrames have at most one row per measurand and `by`. A rule receives the directly
    measured metrics of the numerator and denominator. A single join looks up each row's own
    metrics and its operands', so `measured` is computed once and an assay's rows never have to
    be collected into one partition.
    """
    metric_cols = [
        name for name in measured.columns if name not in (*MEASURAND_KEY, *by)
    ]
    exploded = catalog.select(
        *(name for name in catalog.columns if name not in (*OPERAND_COLUMNS, "n_rows")),
        posexplode(array("measurand", *OPERAND_COLUMNS)).alias("role", "source"),
    ).filter(isnotnull("source"))
    source_metrics = measured.withColumnRenamed("measurand", "source")
    joined = exploded.join(source_metrics, ["assay", "source", *by], "left")

    def resolve_metric(name: str) -> Column:
        direct_value, *operands = (
            F.max(when(col("role") == role, col(name))) for role in range(3)
        )
        if name not in rules:
            return direct_value
        return when(col("is_ratio"), rules[name](*operands)).otherwise(direct_value)

    return joined.groupBy(*exploded.columns[:-2]).agg(
        *(resolve_metric(name).alias(name) for name in metric_cols)
    )
