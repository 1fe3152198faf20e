"""Estimate bias and its uncertainty per measurand from external quality assessment (EQA) results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from assaylens.functions import aggregates, metrics
from assaylens.functions.numbers import nan_to_null, parse_number, round_columns
from assaylens.operators.joins import (
    join_nulls_alike,
    keep_matching,
    bloom_lookup_join,
    skew_join,
)
from assaylens.operators.ordered import nulls_last, with_row_number, sketched
from assaylens.operators.rows import (
    with_pushdown_barrier,
    top_n_per_key,
    union_by_name,
    where_equal,
)
from assaylens.plans.catalog import (
    derive_ratio_metrics,
    get_distinct_measurands,
    named,
    build_series_links,
)
from assaylens.schemas import MEASURAND_KEY, SERIES_KEY, SPECIMEN_KEY

# Outlier threshold (%). A bias this large indicates a zero target or a data entry error, not method bias.
BIAS_LIMIT = 100
# Manual review threshold (%). Applies even to results that pass the outlier filter.
REVIEW_LIMIT = 75

RESULT_COLUMNS = [
    "result_id",
    *SPECIMEN_KEY,
    "result",
    "target",
    "bias_pct",
    "target_unc_pct",
]
SUMMARY_METRICS = [
    "target_min",
    "target_max",
    "bias_mean",
    "bias_sd",
    "target_unc_mean",
    "bias_combined",
    "bias_expanded",
]


def with_bias(eqa_results: DataFrame) -> DataFrame:
    """Add `result`, `target`, `bias_pct` and `target_unc_pct`; non-numeric input yields null.

    A missing target uncertainty is treated as zero.
    """
    result, target = col("result"), col("target")
    uncertainty = zeroifnull(nan_to_null("std_uncertainty"))
    return with_pushdown_barrier(
        eqa_results,
        result=parse_number(col("result_raw")),
        target=parse_number(col("target_raw")),
    ).withColumns(
        {
            "bias_pct": metrics.bias_pct(result, target),
            "target_unc_pct": metrics.target_unc_pct(uncertainty, target),
        }
    )


def eqa_bias(eqa_results: DataFrame) -> DataFrame:
    """Return numeric results with their bias and target uncertainty, preserving other columns."""
    return with_bias(eqa_results).filter(isnotnull("result") & isnotnull("target"))


def exclude_specimens(results: DataFrame, exclusions: DataFrame | None) -> DataFrame:
    """Drop all versions of manually excluded results."""
    if exclusions is None:
        return results
    return bloom_lookup_join(
        results, exclusions.select(*SPECIMEN_KEY).distinct(), SPECIMEN_KEY, "left_anti"
    )


def flag_excluded(results: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Add a boolean `excluded` column that marks manually excluded results."""
    excluded_keys = (
        exclusions.select(*SPECIMEN_KEY).distinct().withColumn("excluded", lit(True))
    )
    return bloom_lookup_join(results, excluded_keys, SPECIMEN_KEY, "left").fillna(
        False, "excluded"
    )


def bias_below(limit: Column | float) -> Column:
    """Return a predicate that is true if the absolute rounded bias is strictly below `limit`."""
    return F.abs("bias_pct") < limit


def clean_results(
    eqa_results: DataFrame,
    exclusions: DataFrame | None = None,
    limit: float = BIAS_LIMIT,
) -> DataFrame:
    """Drop non-numeric, outlier and manually excluded results. Supports batch and streaming input."""
    return exclude_specimens(
        eqa_bias(eqa_results).filter(bias_below(limit)), exclusions
    )


def filter_series_results(results: DataFrame) -> DataFrame:
    """Return results with a non-null scheme and analyte."""
    return results.filter(isnotnull("scheme") & isnotnull("eqa_analyte"))


def filter_mapped_results(results: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return results whose series key matches a row in `mappings`."""
    return keep_matching(results, build_series_links(mappings), SERIES_KEY)


def prepare_eqa(clean: DataFrame, mappings: DataFrame) -> DataFrame:
    """Join results to mappings, keeping unmatched rows from both sides.

    Implemented as a union of two branches because Spark cannot split skewed keys in a full outer
    join. Both branches reuse one shuffle, so the results are scanned and parsed only once.
    """
    links = build_series_links(mappings).hint("shuffle_hash")
    joined_results = skew_join(clean.select(*RESULT_COLUMNS), links, SERIES_KEY, "left")
    # Spark only reuses a shuffle if both branches read the same columns, so hash all of them.
    matched_ids = joined_results.groupBy("mapping_id").agg(
        F.max(xxhash64(*RESULT_COLUMNS)).alias("trace")
    )
    flagged_mappings = join_nulls_alike(
        named(mappings), matched_ids, ["mapping_id"], "left"
    )
    unmatched_mappings = flagged_mappings.filter(isnull("trace"))
    return union_by_name([joined_results, unmatched_mappings]).select(
        "mapping_id", *MEASURAND_KEY, *RESULT_COLUMNS
    )


def aggregate_series_totals(
    clean: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Pre-aggregate results per series to avoid joining individual results to the mappings."""
    return clean.groupBy(*SERIES_KEY, *extra_keys).agg(
        count("specimen").alias("n_specimens"),
        F.min("target").alias("target_min"),
        F.max("target").alias("target_max"),
        aggregates.target_unc_total(),
        *aggregates.bias_totals(),
    )


def estimate_bias(
    catalog: DataFrame,
    totals: DataFrame,
    mappings: DataFrame,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Compute rounded bias metrics for each `catalog` row from `aggregate_series_totals` output."""
    bias_sd = aggregates.bias_sd()
    target_unc_mean = aggregates.target_unc_mean()
    measured = (
        totals.join(build_series_links(mappings), SERIES_KEY)
        .groupBy(*MEASURAND_KEY, *extra_keys)
        .agg(
            F.min("target_min").alias("target_min"),
            F.max("target_max").alias("target_max"),
            *aggregates.sum_columns(
                "n_specimens", "target_unc_sum", *aggregates.BIAS_TOTALS
            ),
        )
        .withColumns(
            {
                "bias_mean": aggregates.bias_mean(),
                "bias_sd": bias_sd,
                "target_unc_mean": target_unc_mean,
                "bias_combined": metrics.combined_uncertainty(bias_sd, target_unc_mean),
            }
        )
        .drop("target_unc_sum", *aggregates.BIAS_TOTALS)
    )
    ratio_rules = {
        "bias_mean": metrics.ratio_bias,
        "bias_combined": metrics.combined_uncertainty,
    }
    return (
        derive_ratio_metrics(catalog, measured, ratio_rules, extra_keys)
        .withColumn("n_specimens", zeroifnull("n_specimens"))
        .withColumn("bias_expanded", metrics.expanded_uncertainty(col("bias_combined")))
        .withColumns(round_columns(2, *SUMMARY_METRICS))
    )


def eqa_summary(
    clean: DataFrame, mappings: DataFrame, assay: str | None = None
) -> DataFrame:
    """Return the mean bias of each measurand with its combined and expanded uncertainty.

    Bias is assumed constant over the measuring range. Its uncertainty combines the standard
    deviation of the bias with the target uncertainty. Ratios are derived from their operands.
    """
    if assay is not None:
        mappings = where_equal(mappings, assay=assay)
        clean = filter_mapped_results(clean, mappings)
    return estimate_bias(
        get_distinct_measurands(mappings), aggregate_series_totals(clean), mappings
    ).select(*MEASURAND_KEY, "n_specimens", *SUMMARY_METRICS, "sort_order")


def outlier_review(
    eqa_results: DataFrame,
    exclusions: DataFrame | None = None,
    review_limit: float = REVIEW_LIMIT,
    limit: float = BIAS_LIMIT,
) -> DataFrame:
    """Return high-bias results (batch or streaming) and whether the outlier filter drops them."""
    high_bias_results = eqa_bias(eqa_results).filter(~bias_below(review_limit))
    return exclude_specimens(high_bias_results, exclusions).select(
        "result_id",
        *SPECIMEN_KEY,
        "result",
        "target",
        "bias_pct",
        when(bias_below(limit), "kept").otherwise("dropped").alias("verdict"),
        (col("target") == 0).alias("zero_target"),
    )


def specimen_history(
    eqa_results: DataFrame, scheme: str | None = None, analyte: str | None = None
) -> DataFrame:
    """Return each series' numeric results, numbered in specimen order, with no exclusions applied."""
    results = filter_series_results(
        eqa_bias(where_equal(eqa_results, scheme=scheme, eqa_analyte=analyte))
    )
    order_by = [*nulls_last("specimen"), "result_id"]
    output_cols = ["specimen", "result", "target", "bias_pct"]
    parsed = sketched(
        results.select("result_id", *SERIES_KEY, *output_cols), SERIES_KEY, order_by
    )
    return with_row_number(parsed, SERIES_KEY, order_by, "seq_no").select(
        "result_id", *SERIES_KEY, "seq_no", *output_cols
    )


def preview_files(eqa_results: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return the first `n_rows` rows and the row count of each source file, to spot-check a load."""
    row_counts = eqa_results.groupBy("source_file").agg(count("*").alias("n_file_rows"))
    output_cols = ["result_id", *SPECIMEN_KEY, "result_raw", "target_raw"]
    return (
        top_n_per_key(eqa_results, ["source_file"], ["result_id"], n_rows, "seq_no")
        .join(row_counts, "source_file")
        .select("source_file", "seq_no", "n_file_rows", *output_cols)
    )
