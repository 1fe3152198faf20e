"""Estimate imprecision (CV) per measurand from the internal quality control (QC) lot report."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    when,
)

from assaylens.functions import aggregates, metrics
from assaylens.functions.numbers import nan_to_null, round_columns
from assaylens.operators.joins import drop_matching, keep_matching, skew_join
from assaylens.operators.ordered import nulls_last, with_row_number
from assaylens.operators.rows import union_by_name, where_equal
from assaylens.plans.catalog import derive_ratio_metrics, get_distinct_measurands, named
from assaylens.schemas import MAPPING_FIELDS, MEASURAND_KEY
from assaylens.storage import materialize

# Minimum number of data points per lot for a reliable imprecision estimate.
MIN_COUNT = 10

# The report uses the same name for plasma, urine and CSF controls; the mappings distinguish them by
# these tags. Urine lots are identified by prefix, and `CSF_INSTRUMENT` rows also apply to CSF.
URINE_LOT_PREFIX = "AAU"
CSF_INSTRUMENT = "AAA+"
URINE_TAG = " (Urine)"
CSF_TAG = "(CSF)"

LOT_LINE_COLUMNS = ["instrument", "lot", "period_end", "n", "mean", "uom"]
SUMMARY_METRICS = ["n", "uom", "cv_pct", "expanded_uncertainty"]


def replace_nan_with_null(qc_report: DataFrame) -> DataFrame:
    """Replace NaN with null in the `mean` and `uom` columns."""
    return qc_report.withColumns({name: nan_to_null(name) for name in ("mean", "uom")})


def control_names(
    urine_lot_prefix: str = URINE_LOT_PREFIX, csf_instrument: str = CSF_INSTRUMENT
) -> Column:
    """Return an array of the one or two control names used to join a report row to the mappings."""
    name = col("qc_name")
    is_urine = col("lot").startswith(urine_lot_prefix)
    primary_name = when(is_urine, concat(name, lit(URINE_TAG))).otherwise(name)
    names_with_csf = array(primary_name, concat(name, lit(CSF_TAG)))
    return when(col("instrument") == csf_instrument, names_with_csf).otherwise(
        array(primary_name)
    )


def strip_control_tag(qc_name: Column) -> Column:
    """Strip the trailing urine or CSF tag to get the control name used in the lot report."""
    return regexp_replace(
        qc_name, rf"(?:{re.escape(URINE_TAG)}|{re.escape(CSF_TAG)})\z", ""
    )


def in_reportable_range() -> Column:
    """Return a predicate that is true if a lot's mean is within its mapping's range (inclusive)."""
    return col("mean").between(nan_to_null("range_lower"), nan_to_null("range_upper"))


def lot_cv() -> Column:
    """Return the `cv_pct` expression for a report row."""
    return metrics.cv_pct(col("uom"), col("mean")).alias("cv_pct")


def tag_controls(qc_report: DataFrame, names: Column | None = None) -> DataFrame:
    """Explode the report to one row per tagged name in `names` (default: `control_names()`)."""
    names = control_names() if names is None else names
    return replace_nan_with_null(qc_report).select(
        explode(names).alias("qc_name"), *LOT_LINE_COLUMNS
    )


def map_lots(tagged_lots: DataFrame, mappings: DataFrame) -> DataFrame:
    """Join tagged lots (batch or streaming) to each distinct mapping whose range contains their mean."""
    controls = named(mappings).select(*MEASURAND_KEY, *MAPPING_FIELDS).distinct()
    return (
        skew_join(tagged_lots, controls, ["qc_name"])
        .filter(in_reportable_range())
        .select(*MEASURAND_KEY, "qc_name", *LOT_LINE_COLUMNS, lot_cv())
    )


def prepare_qc(
    qc_report: DataFrame, mappings: DataFrame, names: Column | None = None
) -> DataFrame:
    """Tag and deduplicate lots, map them to measurands and filter to the reportable range.

    Deduplicating on all columns before the join spreads a hot control evenly across partitions.
    """
    return map_lots(tag_controls(qc_report, names).distinct(), mappings)


def filter_mapped_lines(qc_report: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return report rows whose control name appears in `mappings`, with or without a tag."""
    name_variants = array("qc_name", strip_control_tag(col("qc_name")))
    controls = mappings.select(explode(name_variants).alias("qc_name"))
    return keep_matching(qc_report, controls, ["qc_name"])


def filter_large_lots(lots: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Return lots with at least `min_count` data points."""
    return lots.filter(col("n") >= min_count)


def filter_assays_with_qc(df: DataFrame, lots: DataFrame) -> DataFrame:
    """Filter `df` to assays that have at least one lot of any size."""
    return keep_matching(df, lots, ["assay"])


def qc_lot_summary(
    lots: DataFrame,
    mappings: DataFrame,
    min_count: int = MIN_COUNT,
    assay: str | None = None,
) -> DataFrame:
    """Return each measurand's large lots, or one row with null lot columns if it has none."""
    catalog = get_distinct_measurands(where_equal(mappings, assay=assay))
    large_lots = filter_large_lots(where_equal(lots, assay=assay), min_count)
    # Union an inner and an anti join: Spark cannot split skewed keys on the right side of a left join.
    branches = [
        skew_join(large_lots, catalog, MEASURAND_KEY),
        drop_matching(catalog, large_lots, MEASURAND_KEY),
    ]
    return union_by_name(branches).select(
        *MEASURAND_KEY, *LOT_LINE_COLUMNS, "cv_pct", "sort_order"
    )


def estimate_imprecision(
    catalog: DataFrame, totals: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the rounded CV and expanded uncertainty for each `catalog` row from its CV `totals`.

    Other columns in `totals` are passed through and are not derived for ratios.
    """
    measured = totals.withColumn("cv_pct", aggregates.cv_mean()).drop(
        *aggregates.CV_TOTALS
    )
    return (
        derive_ratio_metrics(
            catalog, measured, {"cv_pct": metrics.combined_uncertainty}, extra_keys
        )
        .withColumn("expanded_uncertainty", metrics.expanded_uncertainty(col("cv_pct")))
        .withColumns(round_columns(2, "cv_pct", "expanded_uncertainty"))
    )


def qc_summary(
    lots: DataFrame,
    mappings: DataFrame,
    min_count: int = MIN_COUNT,
    assay: str | None = None,
) -> DataFrame:
    """Return the data point count, mean uncertainty, mean CV and expanded uncertainty per measurand.

    Lot averages are unweighted. A ratio's CV is derived from the CVs of its operands.
    """
    totals = (
        filter_large_lots(where_equal(lots, assay=assay), min_count)
        .groupBy(*MEASURAND_KEY)
        .agg(
            F.sum("n").alias("n"),
            aggregates.decimal_mean(col("uom")).alias("uom"),
            *aggregates.cv_totals(col("cv_pct")),
        )
        .withColumns(round_columns(2, "uom"))
    )
    catalog = get_distinct_measurands(where_equal(mappings, assay=assay))
    return estimate_imprecision(catalog, totals).select(
        *MEASURAND_KEY, *SUMMARY_METRICS, "sort_order"
    )


def compute_overall_metrics(
    lots: DataFrame,
    mappings: DataFrame,
    min_count: int = MIN_COUNT,
    assay: str | None = None,
) -> DataFrame:
    """Return `qc_summary` with metrics prefixed by `all_` to avoid collisions with per-lot columns."""
    summary = qc_summary(lots, mappings, min_count, assay)
    return summary.withColumnsRenamed({name: f"all_{name}" for name in SUMMARY_METRICS})


def join_lot_details(
    overall: DataFrame, lots: DataFrame, min_count: int = MIN_COUNT
) -> DataFrame:
    """Left join `compute_overall_metrics` output to its large lots, rounded for display."""
    overall = materialize(overall)
    large_lots = (
        filter_large_lots(lots, min_count)
        .drop("qc_name")
        .withColumns(round_columns(2, "mean", "uom"))
    )
    return union_by_name(
        [skew_join(large_lots, overall, MEASURAND_KEY), overall.filter(isnull("all_n"))]
    )


def qc_lot_summary_with_totals(
    lots: DataFrame,
    mappings: DataFrame,
    min_count: int = MIN_COUNT,
    assay: str | None = None,
) -> DataFrame:
    """Return the `qc_lot_summary` rows with each measurand's overall metrics."""
    return join_lot_details(
        compute_overall_metrics(lots, mappings, min_count, assay), lots, min_count
    )


def sort_qc_report(qc_report: DataFrame) -> DataFrame:
    """Number all report rows in order of control name and concentration, and add each row's CV."""
    columns = ["qc_name", "mean", "instrument", "lot", "period_end", "n", "uom"]
    # A materialized ID breaks ties, so even heavily duplicated rows can be split across partitions.
    report_with_ids = replace_nan_with_null(qc_report).select(
        *columns, monotonically_increasing_id().alias("copy")
    )
    numbered = with_row_number(
        materialize(report_with_ids), [], [*nulls_last(*columns), "copy"], "line_no"
    )
    return numbered.select("line_no", *columns, lot_cv())
