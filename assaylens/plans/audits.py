"""Audits of EQA results: amendments, exclusions, unmapped names and specimen counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
    zeroifnull,
)

from assaylens.functions import aggregates, metrics
from assaylens.functions.dates import micros_between, utc_year, micros_to_days
from assaylens.functions.numbers import parse_number
from assaylens.operators.ordered import with_lag
from assaylens.operators.rows import first_matching_reason, union_by_name
from assaylens.operators.spelling import suggest_spellings
from assaylens.plans import eqa, qc
from assaylens.schemas import SPECIMEN_KEY
from assaylens.storage import materialize


def _is_unchanged(col_name: str) -> Column:
    """True if the current and previous versions have the same text or the same numeric value."""
    new = col(col_name)
    old = col(f"previous.{col_name}")
    return new.eqNullSafe(old) | coalesce(
        parse_number(new) == parse_number(old), lit(False)
    )


def _bias_of(prefix: str) -> Column:
    result, target = (
        parse_number(col(prefix + name)) for name in ("result_raw", "target_raw")
    )
    return metrics.bias_pct(result, target)


def find_amendments(eqa_results: DataFrame) -> DataFrame:
    """Return each version of a result after the first, with its predecessor and change type."""
    version = struct("result_id", "result_raw", "target_raw", "received_at")
    keyed_results = eqa_results.dropna(subset=SPECIMEN_KEY)
    same_result = _is_unchanged("result_raw")
    same_target = _is_unchanged("target_raw")
    change_conditions = {
        "repeat": same_result & same_target,
        "result": same_target,
        "target": same_result,
        "both": lit(True),
    }
    return (
        with_lag(
            keyed_results,
            SPECIMEN_KEY,
            ["received_at", "result_id"],
            version,
            "previous",
        )
        .filter(isnotnull("previous"))
        .select(
            "result_id",
            col("previous.result_id").alias("previous_id"),
            *SPECIMEN_KEY,
            first_matching_reason(change_conditions).alias("change"),
            _bias_of("previous.").alias("old_bias_pct"),
            _bias_of("").alias("new_bias_pct"),
            micros_to_days(micros_between("previous.received_at", "received_at")).alias(
                "days_later"
            ),
        )
    )


def audit_exclusions(
    eqa_results: DataFrame, exclusions: DataFrame, limit: float = eqa.BIAS_LIMIT
) -> DataFrame:
    """Summarize the results each exclusion removes that would have passed the outlier filter."""
    removed_bias = when(eqa.bias_below(limit), col("bias_pct"))
    match_totals = (
        eqa.with_bias(eqa.flag_excluded(eqa_results, exclusions).filter("excluded"))
        .withColumn("bias_pct", removed_bias)
        .groupBy(*SPECIMEN_KEY)
        .agg(count("*").alias("n_matches"), *aggregates.bias_totals())
    )
    status_conditions = {
        "unmatched": isnull("n_matches"),
        "redundant": col("n_results") == 0,
        "effective": lit(True),
    }
    return (
        exclusions.groupBy(*SPECIMEN_KEY)
        .agg(count("*").alias("n_entries"))
        .join(match_totals, SPECIMEN_KEY, "left")
        .select(
            *SPECIMEN_KEY,
            "n_entries",
            zeroifnull("n_matches").alias("n_results"),
            zeroifnull("n_results").alias("n_removed"),
            aggregates.bias_mean().alias("removed_bias_mean"),
            first_matching_reason(status_conditions).alias("status"),
        )
    )


def _names(controls: DataFrame, control_name: Column, analytes: DataFrame) -> DataFrame:
    """Union control and analyte names into one DataFrame of `kind`, `scheme` and `name`."""
    name_dfs = [
        controls.select(lit("qc"), lit(""), control_name),
        analytes.select(lit("eqa"), "scheme", "eqa_analyte"),
    ]
    return union_by_name(df.toDF("kind", "scheme", "name") for df in name_dfs).dropna()


def find_unmapped_names(
    qc_report: DataFrame, eqa_results: DataFrame, mappings: DataFrame
) -> DataFrame:
    """Return unmapped control and analyte names, each with the closest mapped name."""
    scope_keys = ["kind", "scheme"]
    mapped_names = _names(
        mappings, qc.strip_control_tag(col("qc_name")), mappings
    ).distinct()
    unmapped_names = (
        _names(qc_report, col("qc_name"), eqa_results)
        .groupBy(*scope_keys, "name")
        .agg(count("*").alias("n_rows"))
        .join(mapped_names, [*scope_keys, "name"], "left_anti")
    )
    suggestions = suggest_spellings(
        materialize(unmapped_names), mapped_names, scope_keys
    )
    return suggestions.withColumnRenamed("name", "raw_name")


def estimate_specimen_counts(eqa_results: DataFrame) -> DataFrame:
    """Estimate distinct specimen and scheme counts per analyte and year, per analyte and overall.

    Theta sketches are exact up to 4,096 values and within a few percent beyond. Their unions
    depend only on the set of values, not on duplicates or order.
    """
    hashes = {
        "n_specimens": xxhash64("scheme", "specimen"),
        "n_schemes": xxhash64("scheme"),
    }
    sketches = [theta_sketch_agg(value).alias(name) for name, value in hashes.items()]
    estimates = [
        theta_sketch_estimate(theta_union_agg(name)).alias(name) for name in hashes
    ]
    return (
        eqa_results.dropna(subset=[*SPECIMEN_KEY, "tested_at"])
        .groupBy("eqa_analyte", utc_year("tested_at").alias("test_year"))
        .agg(count("*").alias("n_rows"), *sketches)
        .rollup("eqa_analyte", "test_year")
        .agg(*aggregates.sum_columns("n_rows"), *estimates)
    )
