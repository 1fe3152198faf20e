"""Load result files with all their columns, preserving units and comments alongside each bias.

A column is identified by its exact header and its 1-based occurrence among duplicate headers in a
file. Unlike Spark column names, headers may be empty or differ only in case. Each column therefore
gets a sanitized name derived only from that pair, and the `extra_columns` table maps names back to
headers.
"""

import hashlib
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    sequence,
    struct,
    transform,
    when,
)

from assaylens.plans import eqa
from assaylens.sinks.store import Store
from assaylens.sources.csv_records import get_field_by_header
from assaylens.sources.deliveries import EQA_FILES, accepted, rejected
from assaylens.sources.folders import Folder, load_with_retry
from assaylens.storage import materialized

# A wider table would be unusable, so exceeding this many distinct extra columns is an error.
MAX_EXTRA_COLUMNS = 10_000

_EXTRA_COLUMNS_SCHEMA = "name string, header string, occurrence int"
_EXTRA_CELL_TYPE = "struct<header: string, occurrence: int, value: string>"


class ExtraColumn(NamedTuple):
    """A result file column that is not in the declared schema."""

    header: str
    occurrence: int

    @property
    def name(self) -> str:
        """The sanitized column name used in the stored table."""
        slug = re.sub("[^a-z0-9]+", "_", self.header.lower())[:40]
        digest = hashlib.sha256(self.header.encode()).hexdigest()[:12]
        return f"extra_{slug}_{digest}_{self.occurrence}"

    def value(self) -> Column:
        """Extract this column from a record; null if it is empty or missing from the file."""
        if self.occurrence == 1:
            text = get_field_by_header(self.header)
        else:
            matching_fields = F.filter(
                "fields", lambda _, i: get("header", i) == self.header
            )
            text = get(matching_fields, self.occurrence - 1)
        return nullif(text, lit("")).alias(self.name, metadata=self._asdict())


def _discover_extra_columns(records: DataFrame) -> list[ExtraColumn]:
    """Return the extra columns of all readable files, including files with no data rows."""
    max_occurrences_df = (
        records.filter((col("row_no") == 0) & isnull("problem"))
        .select("file_path", explode("header").alias("header"))
        .groupBy("file_path", "header")
        .count()
        .groupBy("header")
        .agg(F.max("count").cast("int").alias("count"))
    )
    declared_columns = {(field.source, 1) for field in EQA_FILES.columns.values()}
    columns_df = max_occurrences_df.select("header", explode(sequence(lit(1), "count")))
    extra_columns = (
        set(map(tuple, columns_df.take(MAX_EXTRA_COLUMNS + len(declared_columns) + 1)))
        - declared_columns
    )
    if len(extra_columns) > MAX_EXTRA_COLUMNS:
        raise ValueError(
            f"The result files have over {MAX_EXTRA_COLUMNS} different columns"
        )
    return [ExtraColumn(*column) for column in sorted(extra_columns)]


def _add_bias_and_clean_flag(
    rows: DataFrame, exclusions: DataFrame, limit: float
) -> DataFrame:
    """Add bias metrics to numeric rows, and an `is_clean` flag for rows used in bias statistics."""
    derived_columns = {
        "bias_pct": col("bias_pct"),
        "target_unc_pct": when(isnotnull("result"), col("target_unc_pct")),
        "is_clean": coalesce(eqa.bias_below(limit) & ~col("excluded"), lit(False)),
    }
    flagged_df = eqa.with_bias(eqa.flag_excluded(rows, exclusions))
    return flagged_df.withColumns(derived_columns).select(
        *rows.columns, *derived_columns
    )


def load_with_extra_columns(
    inbox: str, exclusions: DataFrame, store: Store, limit: float = eqa.BIAS_LIMIT
) -> None:
    """Load the result files in `inbox` into the `results`, `extra_columns` and `quarantine` tables.

    No readable row is dropped: `is_clean` flags those used in bias statistics. Files are parsed
    once, with the same guarantees as `loads.load_delivery`.
    """

    def load(files: Folder) -> None:
        header = transform("header", lambda name: coalesce(name, lit("")))
        parsed_df = EQA_FILES.records_in_folder(files).withColumn("header", header)
        with materialized(parsed_df) as records, store.revise() as revision:
            extra_columns = _discover_extra_columns(records)
            validated_df = EQA_FILES.judged(
                records, *(column.value() for column in extra_columns)
            )
            revision.replace(
                "results",
                _add_bias_and_clean_flag(accepted(validated_df), exclusions, limit),
            )
            revision.replace("quarantine", rejected(validated_df))
            lookup_rows = [(column.name, *column) for column in extra_columns]
            lookup_df = store.spark.createDataFrame(lookup_rows, _EXTRA_COLUMNS_SCHEMA)
            revision.replace("extra_columns", lookup_df.repartition(1))

    load_with_retry(lambda: EQA_FILES.listed(store.spark, inbox), load)


def read_with_extra_cells(store: Store) -> DataFrame:
    """Read the stored results, packing non-null extra columns into an `extra_cells` array."""
    snapshot = store.snapshot()
    extra_columns = (
        snapshot.read("extra_columns").orderBy("header", "occurrence").collect()
    )
    cells = [struct(*map(lit, header_key), name) for name, *header_key in extra_columns]
    cell_array = array(*(cell.cast(_EXTRA_CELL_TYPE) for cell in cells)).cast(
        f"array<{_EXTRA_CELL_TYPE}>"
    )
    non_null_cells = F.filter(cell_array, lambda cell: isnotnull(cell.value))
    results_df = snapshot.read("results").withColumn("extra_cells", non_null_cells)
    return results_df.drop(*(column.name for column in extra_columns))
