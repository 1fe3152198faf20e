"""Source file lineage of each measurand's metrics, for audits and impact analysis of withdrawn files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when

from assaylens.operators.joins import skew_join
from assaylens.operators.rows import union_by_name
from assaylens.plans import qc
from assaylens.plans.catalog import OPERAND_COLUMNS, get_distinct_measurands
from assaylens.schemas import MEASURAND_KEY, SERIES_KEY


def _resolve_source_mappings(mappings: DataFrame) -> DataFrame:
    """Return the mapping rows for each measurand, resolving ratios to their operands' mappings."""
    sources = when(col("is_ratio"), array(*OPERAND_COLUMNS)).otherwise(
        array("measurand")
    )
    measurand_sources = get_distinct_measurands(mappings).select(
        *MEASURAND_KEY, explode(sources).alias("source")
    )
    return skew_join(
        measurand_sources,
        mappings.withColumnRenamed("measurand", "source"),
        ["assay", "source"],
    )


def _collapse_rows_per_file(df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate by source file and `group_cols`; rows in a group map to the same measurands."""
    return df.groupBy(*group_cols, "source_file").agg(
        count("*").alias("n_rows"), F.max("received_at").alias("last_received")
    )


def review_lineage(
    qc_report: DataFrame,
    clean: DataFrame,
    mappings: DataFrame,
    min_count: int = qc.MIN_COUNT,
) -> DataFrame:
    """Return the contributing row count and latest arrival time per measurand, metric and file.

    Duplicate rows are all counted, but each only once per measurand even if it matches several mappings.
    """
    source_mappings = _resolve_source_mappings(mappings)
    controls = source_mappings.select(
        *MEASURAND_KEY, "qc_name", "range_lower", "range_upper"
    ).distinct()
    valid_lots = qc.filter_large_lots(
        qc.replace_nan_with_null(qc_report), min_count
    ).filter(qc.lot_cv().isNotNull())
    qc_counts = _collapse_rows_per_file(
        valid_lots.withColumn("names", qc.control_names()), "names", "mean"
    )
    qc_lineage = (
        skew_join(
            qc_counts.withColumn("qc_name", explode("names")), controls, ["qc_name"]
        )
        .filter(qc.in_reportable_range())
        .select(*MEASURAND_KEY, *qc_counts.columns)
        .distinct()
    )
    series = source_mappings.select(*MEASURAND_KEY, *SERIES_KEY).distinct()
    lineage_by_metric = {
        "cv": qc_lineage,
        "bias": skew_join(
            _collapse_rows_per_file(clean, *SERIES_KEY), series, SERIES_KEY
        ),
    }
    return (
        union_by_name(
            df.withColumn("metric", lit(metric))
            for metric, df in lineage_by_metric.items()
        )
        .groupBy(*MEASURAND_KEY, "metric", "source_file")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.max("last_received").alias("last_received"),
        )
    )
