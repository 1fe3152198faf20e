"""Dependency graphs: nested ratios, and assays that share controls or EQA series."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    exists,
    explode,
    explode_outer,
    isnull,
    lit,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from assaylens.functions import aggregates
from assaylens.functions.numbers import nan_to_null
from assaylens.operators.components import connected_components
from assaylens.operators.joins import skew_join
from assaylens.operators.rows import first_matching_reason
from assaylens.plans import qc
from assaylens.plans.catalog import OPERAND_COLUMNS, get_distinct_measurands, named
from assaylens.schemas import MEASURAND_KEY
from assaylens.storage import materialize_and_count

_OPERAND_KEYS = ["assay", "operand"]
# Only sums with at most this many unresolved terms are expanded, capping each ratio at its square.
_SMALL_TERM_COUNT = 16


def _merge_terms(terms: DataFrame) -> tuple[DataFrame, int]:
    """Merge each ratio's terms by operand, and count the fully resolved ratios.

    A ratio's squared CV is a sum of terms: `weight` times the squared CV of the ratio `operand`,
    or just `weight` where `operand` is null. The former are unresolved and counted in `n_open`.
    """
    merged = terms.groupBy(*MEASURAND_KEY, "operand").agg(
        F.sum("weight").alias("weight"),
        F.max("depth").alias("depth"),
        bool_or("broken").alias("broken"),
    )
    with_counts = merged.withColumn(
        "n_open", count("operand").over(Window.partitionBy(*MEASURAND_KEY))
    )
    return materialize_and_count(with_counts, col("n_open") == 0)


def _build_initial_terms(
    lots: DataFrame, mappings: DataFrame, min_count: int
) -> DataFrame:
    """Build two terms per ratio. A missing CV becomes NaN so that it propagates through sums."""
    catalog = get_distinct_measurands(mappings)
    grouped_lots = qc.filter_large_lots(lots, min_count).groupBy(*MEASURAND_KEY)
    operands = catalog.join(
        grouped_lots.agg(*aggregates.cv_totals(col("cv_pct"))), MEASURAND_KEY, "left"
    )
    is_ratio = col("is_ratio")
    cv = coalesce(aggregates.cv_mean(), lit(math.nan))
    return (
        catalog.filter(is_ratio)
        .select(*MEASURAND_KEY, explode(array(*OPERAND_COLUMNS)).alias("operand"))
        .transform(
            skew_join,
            operands.withColumnRenamed("measurand", "operand"),
            _OPERAND_KEYS,
            "left",
        )
        .select(
            *MEASURAND_KEY,
            when(is_ratio, col("operand")).alias("operand"),
            when(is_ratio, 1.0).otherwise(cv * cv).alias("weight"),
            lit(1.0).alias("depth"),
            is_ratio.isNull().alias("broken"),
        )
    )


def _substitute(terms: DataFrame) -> DataFrame:
    """Replace operands with their own terms, which halves the depth of chains and lattices.

    A ratio with more than `_SMALL_TERM_COUNT` unresolved terms only substitutes definitions that
    do not increase that count.
    """
    has_few_terms = col("n_open") <= _SMALL_TERM_COUNT
    term_list = collect_list(struct("operand", "weight", "depth", "broken"))
    definitions = (
        terms.filter(has_few_terms)
        .groupBy("assay", col("measurand").alias("operand"))
        .agg(term_list.alias("parts"), (F.max("n_open") <= 1).alias("adds_none"))
    )
    inner_term = explode_outer(when(has_few_terms | col("adds_none"), col("parts")))
    expanded = skew_join(terms, definitions, _OPERAND_KEYS, "left").withColumn(
        "inner", inner_term
    )
    is_unchanged = isnull("inner")
    return expanded.select(
        *MEASURAND_KEY,
        when(is_unchanged, col("operand"))
        .otherwise(col("inner.operand"))
        .alias("operand"),
        (col("weight") * coalesce("inner.weight", lit(1.0))).alias("weight"),
        (col("depth") + zeroifnull("inner.depth")).alias("depth"),
        (col("broken") | (~is_unchanged & col("inner.broken"))).alias("broken"),
    )


def ratio_chain_cv(
    lots: DataFrame, mappings: DataFrame, min_count: int = qc.MIN_COUNT
) -> DataFrame:
    """Compute the CV of every ratio, resolving nested ratios to any depth.

    Each iteration resolves at least one more ratio as long as any can be resolved, so ratios
    that are still unresolved when an iteration makes no progress depend on a cycle.
    """
    terms, n_resolved = _merge_terms(_build_initial_terms(lots, mappings, min_count))
    prev_n_resolved = 0
    while n_resolved > prev_n_resolved:
        prev_n_resolved = n_resolved
        terms, n_resolved = _merge_terms(_substitute(terms))

    error_conditions = {
        "cycle": F.max("n_open") > 0,
        "unknown_operand": bool_or("broken"),
    }
    error_reason = first_matching_reason(error_conditions)
    return terms.groupBy(*MEASURAND_KEY).agg(
        coalesce(error_reason, lit("ok")).alias("status"),
        when(error_reason.isNull(), F.max("depth").try_cast("int")).alias(
            "chain_depth"
        ),
        when(error_reason.isNull(), nan_to_null(sqrt(F.sum("weight")))).alias("cv_pct"),
    )


def find_linked_assay_groups(mappings: DataFrame) -> DataFrame:
    """Find groups of assays that share a control or a series, directly or transitively.

    Each assay gets an edge only to the first assay of each control or series it uses, which
    avoids generating all pairs.
    """
    valid_mappings = named(mappings)
    source_keys = array(
        array(qc.strip_control_tag(col("qc_name"))), array("scheme", "eqa_analyte")
    )
    assay_sources = valid_mappings.select("assay", explode(source_keys).alias("thing"))
    assay_sources = assay_sources.filter(~exists("thing", isnull)).distinct()
    first_assays = assay_sources.groupBy("thing").agg(
        F.min("assay").alias("first_user")
    )
    edges = skew_join(assay_sources, first_assays, ["thing"])
    components = connected_components(edges, "assay", "first_user")

    members = (
        valid_mappings.groupBy("assay")
        .agg(count_distinct("measurand").alias("n_measurands"))
        .join(components.withColumnRenamed("node", "assay"), "assay", "left")
        .withColumn("group_name", coalesce("component", "assay"))
    )
    group_sizes = members.groupBy("group_name").agg(
        count("*").alias("group_size"), F.sum("n_measurands").alias("group_measurands")
    )
    return skew_join(members, group_sizes, ["group_name"]).select(
        "assay", "group_name", "group_size", "group_measurands"
    )
