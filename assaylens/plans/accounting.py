"""Row count reconciliation: every input row is either used in an estimate or has a reject reason."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    min_by,
    struct,
    zeroifnull,
)

from assaylens.functions.numbers import parse_number
from assaylens.operators.joins import flag_matching, join_nulls_alike, skew_join
from assaylens.operators.rows import any_null, first_matching_reason
from assaylens.plans import eqa, qc
from assaylens.plans.catalog import named, build_series_links
from assaylens.schemas import SERIES_KEY

# Reject reasons in order of precedence; the first match is reported.
LINE_REJECT_REASONS = ["unnamed", "unmapped", "no_mean", "out_of_range", "low_count"]
RESULT_REJECT_REASONS = [
    "not_numeric",
    "excluded",
    "zero_target",
    "outlier",
    "unmapped",
]


def unused_lines(
    qc_report: DataFrame, mappings: DataFrame, min_count: int = qc.MIN_COUNT
) -> DataFrame:
    """Return the report lines not used in any imprecision estimate, each with its `reason`."""
    lines = qc.replace_nan_with_null(qc_report).withColumn("names", qc.control_names())
    ranges = named(mappings).select("qc_name", "range_lower", "range_upper").distinct()
    range_checks = (
        lines.select("names", "mean", explode("names").alias("qc_name"))
        .transform(skew_join, ranges, ["qc_name"])
        .groupBy("names", "mean")
        .agg((count_if(qc.in_reportable_range()) > 0).alias("in_range"))
    )
    conditions = [
        isnull("qc_name"),
        isnull("in_range"),
        isnull("mean"),
        ~col("in_range"),
        isnull("n") | (col("n") < min_count),
    ]
    reason = first_matching_reason(dict(zip(LINE_REJECT_REASONS, conditions)))
    return (
        join_nulls_alike(lines, range_checks, ["names", "mean"], "left")
        .select(*qc_report.columns, reason.alias("reason"))
        .filter(isnotnull("reason"))
    )


def unused_results(
    eqa_results: DataFrame,
    exclusions: DataFrame,
    mappings: DataFrame,
    limit: float = eqa.BIAS_LIMIT,
) -> DataFrame:
    """Return the results not used in any bias estimate, each with its `reason`."""
    conditions = [
        any_null("result", "target"),
        col("excluded"),
        col("target") == 0,
        ~eqa.bias_below(limit),
        ~col("mapped"),
    ]
    reason = first_matching_reason(dict(zip(RESULT_REJECT_REASONS, conditions)))
    return (
        eqa.with_bias(eqa_results)
        .transform(eqa.flag_excluded, exclusions)
        .transform(flag_matching, build_series_links(mappings), SERIES_KEY, "mapped")
        .select(*eqa_results.columns, reason.alias("reason"))
        .filter(isnotnull("reason"))
    )


def _reconcile_counts(
    df: DataFrame, unused: DataFrame, key: str, reasons: Sequence[str]
) -> DataFrame:
    """Count total rows, unused rows by reason, and used rows per `key`."""
    total_counts = df.groupBy(key).agg(count("*").alias("n_rows"))
    reject_counts = unused.groupBy(key).agg(
        *(count_if(col("reason") == reason).alias(reason) for reason in reasons)
    )
    return join_nulls_alike(total_counts, reject_counts, [key], "left").select(
        key,
        "n_rows",
        *(zeroifnull(reason).alias(f"n_{reason}") for reason in reasons),
        (col("n_rows") - sum(map(zeroifnull, reasons))).alias("n_used"),
    )


def reconcile_line_counts(qc_report: DataFrame, unused: DataFrame) -> DataFrame:
    """Count used and rejected lines per lot report file, given the `unused_lines` output."""
    return _reconcile_counts(qc_report, unused, "source_file", LINE_REJECT_REASONS)


def reconcile_result_counts(eqa_results: DataFrame, unused: DataFrame) -> DataFrame:
    """Count used and rejected results per scheme, given the `unused_results` output.

    `top_bad_text` is the scheme's most frequent non-numeric result value.
    """
    raw_result = col("result_raw")
    top_non_numeric = (
        unused.filter(raw_result.isNotNull() & parse_number(raw_result).isNull())
        .groupBy("scheme", raw_result)
        .count()
        .groupBy("scheme")
        .agg(
            min_by(raw_result, struct(-col("count"), raw_result)).alias("top_bad_text")
        )
    )
    counts = _reconcile_counts(eqa_results, unused, "scheme", RESULT_REJECT_REASONS)
    return join_nulls_alike(counts, top_non_numeric, ["scheme"], "left")
