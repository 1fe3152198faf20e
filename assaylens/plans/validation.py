"""Validate manually maintained tables and delivered files. Faults are returned, not raised."""

import functools
import itertools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    transform,
    when,
)

from assaylens.functions.dates import parse_day_first
from assaylens.functions.numbers import nan_to_null
from assaylens.functions.text import blank_if_null
from assaylens.operators.joins import flag_matching, skew_join
from assaylens.operators.rows import (
    any_null,
    first_matching_reason,
    explode_faults,
    union_by_name,
)
from assaylens.plans.catalog import OPERAND_COLUMNS, get_distinct_measurands, named
from assaylens.plans.reports import MULTIPLE_MEASURANDS
from assaylens.schemas import MEASURAND_KEY, METRICS, REQUEST_FIELDS, TIERS
from assaylens.sources.deliveries import Delivery


def _find_operand_faults(mappings: DataFrame) -> DataFrame:
    """Find ratio rows with an operand that is not a measurand of the assay or is itself a ratio."""
    known_operands = get_distinct_measurands(mappings).select(
        "assay", col("measurand").alias("operand"), "is_ratio"
    )
    ratios = (
        named(mappings)
        .filter("is_ratio")
        .select(
            "mapping_id",
            *MEASURAND_KEY,
            explode(array(*OPERAND_COLUMNS)).alias("operand"),
        )
        .transform(skew_join, known_operands, ["assay", "operand"], "left")
        .groupBy("mapping_id", *MEASURAND_KEY)
        .agg(
            bool_or(isnull("is_ratio")).alias("unknown"),
            bool_or("is_ratio").alias("nested"),
        )
    )
    faults = {"unknown_operand": col("unknown"), "nested_ratio": col("nested")}
    return explode_faults(ratios, faults)


def validate_mappings(mappings: DataFrame) -> DataFrame:
    """Find mapping rows that would break a ratio, drop lots or double-count results."""
    keyed_mappings = named(mappings)
    first_ids = keyed_mappings.groupBy(*MEASURAND_KEY).agg(
        F.min("mapping_id").alias("first_id")
    )
    sort_order_counts = keyed_mappings.groupBy("assay", "sort_order").agg(
        count_distinct("measurand").alias("n_claims")
    )
    lower = nan_to_null("range_lower")
    upper = nan_to_null("range_upper")
    faults = {
        "repeated_key": col("mapping_id") > col("first_id"),
        "missing_order": isnull("sort_order"),
        "tied_order": col("n_claims") > 1,
        "missing_flag": isnull("is_ratio"),
        "bad_range": isnotnull("qc_name")
        & (lower.isNull() | upper.isNull() | (lower > upper)),
        "half_eqa_link": isnull("scheme") != isnull("eqa_analyte"),
    }
    with_first_id = skew_join(keyed_mappings, first_ids, MEASURAND_KEY)
    enriched = skew_join(
        with_first_id, sort_order_counts, ["assay", "sort_order"], "left"
    )
    fault_dfs = [
        explode_faults(mappings, {"missing_key": any_null(*MEASURAND_KEY)}),
        explode_faults(enriched, faults),
        _find_operand_faults(mappings),
    ]
    return union_by_name(
        df.select("mapping_id", "fault", *MEASURAND_KEY) for df in fault_dfs
    )


def _limit_fault_conditions(metric: str) -> dict[str, Column]:
    limits = [nan_to_null(f"{metric}_{tier}") for tier in TIERS]
    conditions = {
        "missing": [limit.isNull() for limit in limits],
        "not_positive": [limit <= 0 for limit in limits],
        "misordered": [
            stricter > looser for stricter, looser in itertools.combinations(limits, 2)
        ],
    }
    return {
        f"{metric}_{fault}": functools.reduce(operator.or_, predicates)
        for fault, predicates in conditions.items()
    }


def validate_targets(targets: DataFrame, mappings: DataFrame) -> DataFrame:
    """Find target rows, across all versions, that would produce no grade or an incorrect one."""
    version_key = [*MEASURAND_KEY, "issued_on"]
    last_ids = targets.groupBy(*version_key).agg(F.max("target_id").alias("last_id"))
    faults = {
        "missing_key": any_null(*MEASURAND_KEY),
        "unknown_measurand": ~any_null(*MEASURAND_KEY) & ~col("known"),
        "repeated_in_edition": col("target_id") < col("last_id"),
    }
    for metric in METRICS:
        faults |= _limit_fault_conditions(metric)
    with_last_id = skew_join(targets, last_ids, version_key, "left")
    enriched = flag_matching(with_last_id, mappings, MEASURAND_KEY, "known")
    return explode_faults(enriched, faults).select("target_id", "fault", *MEASURAND_KEY)


def validate_requests(requests: DataFrame, mappings: DataFrame) -> DataFrame:
    """Find requests whose document would have missing data, a duplicate name or wrong wording."""
    assays = mappings.select(col("assay").alias("assay_name"))
    name_counts = requests.groupBy("mu_doc_name").agg(count("*").alias("n_namesakes"))
    start_text = col("qc_start_date")
    end_text = col("qc_end_date")
    start = parse_day_first(start_text)
    end = parse_day_first(end_text)
    measurand = col("measurand")
    field_values = array(*(blank_if_null(col(name)) for name in REQUEST_FIELDS))
    faults = {
        "missing_field": array_contains(field_values, ""),
        "unknown_assay": isnotnull("assay_name") & ~col("known"),
        "name_clash": col("n_namesakes") > 1,
        "bad_date": (start_text.isNull() != start.isNull())
        | (end_text.isNull() != end.isNull()),
        "reversed_dates": start > end,
        "near_multiple": measurand.rlike(rf"(?i)\A *{MULTIPLE_MEASURANDS} *\z")
        & (measurand != MULTIPLE_MEASURANDS),
    }
    with_name_counts = skew_join(requests, name_counts, ["mu_doc_name"], "left")
    enriched = flag_matching(with_name_counts, assays, ["assay_name"], "known")
    return explode_faults(enriched, faults).select("request_id", "fault", "mu_doc_name")


def detect_header_drift(records: DataFrame, delivery: Delivery) -> DataFrame:
    """Report how the header of each CSV file in `records` differs from the declared schema."""
    expected = lit([field.source for field in delivery.columns.values()])
    header = transform("header", blank_if_null)
    missing = array_except(expected, header)
    extra = F.filter(header, lambda name: ~array_contains(expected, name))
    status_conditions = {
        "unreadable": isnotnull("problem"),
        "missing": size(missing) > 0,
        "extra": size(extra) > 0,
        "reordered": header != expected,
        "ok": lit(True),
    }
    detail_columns = {
        "missing_columns": array_join(missing, "|"),
        "extra_columns": array_join(extra, "|"),
        "n_records": col("n_records"),
        "n_ragged": col("n_ragged"),
    }
    return (
        records.groupBy("file_path", "problem", "header")
        .agg(
            F.max("row_no").alias("n_records"),
            count_if(size("fields") != size("header")).alias("n_ragged"),
        )
        .select(
            "file_path",
            first_matching_reason(status_conditions).alias("status"),
            *(
                when(isnull("problem"), value).alias(name)
                for name, value in detail_columns.items()
            ),
        )
    )
