"""Data points for bias-versus-target plots, used to check visually whether a bias is constant."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, xxhash64

from assaylens.operators.joins import hash_join, keep_matching, skew_join
from assaylens.operators.ordered import with_row_number
from assaylens.operators.rows import top_n_per_key, where_equal
from assaylens.plans.catalog import (
    get_distinct_measurands,
    number_measurands,
    build_series_links,
)
from assaylens.plans.eqa import filter_series_results
from assaylens.schemas import MEASURAND_KEY, SERIES_KEY
from assaylens.storage import materialize


def assay_bias_points(
    clean_results: DataFrame, mappings: DataFrame, assay: str | None = None
) -> DataFrame:
    """Return one point per result and mapping row, with one panel per measurand that has points."""
    mappings = where_equal(mappings, assay=assay)
    links = materialize(
        keep_matching(build_series_links(mappings), clean_results, SERIES_KEY)
    )
    plotted_measurands = keep_matching(
        get_distinct_measurands(mappings), links, MEASURAND_KEY
    )
    panels = materialize(
        skew_join(
            links, number_measurands(plotted_measurands, "panel_no"), MEASURAND_KEY
        )
    )
    return hash_join(clean_results, panels, SERIES_KEY).select(
        *MEASURAND_KEY, "mapping_id", "result_id", "panel_no", "target", "bias_pct"
    )


def scheme_bias_points(
    clean_results: DataFrame, scheme: str | None = None
) -> DataFrame:
    """Return one point per result, with one panel per analyte and a shared bias axis per scheme."""
    points = filter_series_results(where_equal(clean_results, scheme=scheme))
    series_ranges = materialize(
        points.groupBy(*SERIES_KEY).agg(
            F.min("target").alias("x_min"),
            F.max("target").alias("x_max"),
            F.min("bias_pct").alias("lowest"),
            F.max("bias_pct").alias("highest"),
        )
    )
    bias_axes = series_ranges.groupBy("scheme").agg(
        F.min("lowest").alias("y_min"), F.max("highest").alias("y_max")
    )
    numbered_series = with_row_number(
        series_ranges, ["scheme"], ["eqa_analyte"], "panel_no"
    )
    panels = materialize(skew_join(numbered_series, bias_axes, ["scheme"]))
    return hash_join(points, panels, SERIES_KEY).select(
        "result_id",
        *SERIES_KEY,
        col("panel_no").cast("int"),
        "target",
        "bias_pct",
        "x_min",
        "x_max",
        "y_min",
        "y_max",
    )


def sample_bias_points(
    clean_results: DataFrame, n_points: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a reproducible uniform sample of each series, weighted to represent all its results."""
    results = filter_series_results(clean_results)
    series_counts = results.groupBy(*SERIES_KEY).agg(count("*").alias("n_results"))
    hash_order = [xxhash64("result_id", lit(seed)), "result_id"]
    weight = col("n_results") / least("n_results", lit(n_points))
    return (
        top_n_per_key(results, SERIES_KEY, hash_order, n_points, "draw_no")
        .join(series_counts.withColumn("point_weight", weight), SERIES_KEY)
        .select(
            "result_id", *SERIES_KEY, "target", "bias_pct", "n_results", "point_weight"
        )
    )
