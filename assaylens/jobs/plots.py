"""Render bias-versus-target scatter plots as SVG files on the executors.

Points are snapped to pixels and deduplicated, so a panel's size is bounded regardless of how many
results it shows. Each panel has its own target axis; all panels of a plot share the bias axis.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    flatten,
    floor,
    format_string,
    greatest,
    least,
    lit,
    pmod,
    rint,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from assaylens.functions.text import unique_file_name, escape_xml
from assaylens.operators.joins import hash_join, skew_join
from assaylens.operators.rows import ROWS_PER_TASK, repartition_by_row_count
from assaylens.sinks.text_files import write_text_files
from assaylens.storage import materialize

PANELS_PER_ROW = 5
# Side length of a panel and the label margin before each panel, in pixels.
_PANEL_SIZE = 200
_GUTTER = 60

_SVG_HEADER_TEMPLATE = (
    '<svg xmlns="http://www.w3.org/2000/svg" width="%d" height="%d" font-family="sans-serif"'
    ' font-size="11"><text x="10" y="22" font-size="15" font-weight="bold">%s</text>'
    '<text x="10" y="37">Bias in percent against target value</text>'
)
_SVG_PANEL_TEMPLATE = (
    f'<g transform="translate(%d %d)"><rect width="{_PANEL_SIZE}" height="{_PANEL_SIZE}" fill="none"'
    ' stroke="gray"/><text y="-6">%s</text>'
    f'<text y="{_PANEL_SIZE + 14}">%s</text><g text-anchor="end">'
    f'<text x="{_PANEL_SIZE}" y="{_PANEL_SIZE + 14}">%s</text>'
    f'<text x="-6" y="{_PANEL_SIZE}">%s</text><text x="-6" y="9">%s</text></g>'
    f'<path d="M0 %dh{_PANEL_SIZE}" stroke="silver"/>'
    '<path d="%s" stroke="steelblue" stroke-width="5" stroke-linecap="round"/></g>'
)


def _scale_to_pixel(value: Column, start_col: str, end_col: str) -> Column:
    fraction = try_divide(value - col(start_col), col(end_col) - col(start_col))
    return coalesce(rint(fraction * _PANEL_SIZE).try_cast("int"), lit(_PANEL_SIZE // 2))


def _canvas_size(n_panels: Column) -> Column:
    return (_GUTTER + n_panels * (_PANEL_SIZE + _GUTTER)).cast("long")


def _build_scatter_paths(
    points_df: DataFrame, axes_df: DataFrame, panel_key: list[str], panel_col: str
) -> DataFrame:
    """Build each panel's SVG path as `dots`. Large panels are salted across tasks to avoid skew."""

    def format_point(pixel: Column) -> Column:
        return format_string(
            "M%d %dh0", floor(pixel / (_PANEL_SIZE + 1)), pixel % (_PANEL_SIZE + 1)
        )

    x = _scale_to_pixel(col("target"), "x_min", "x_max")
    y = _scale_to_pixel(col("bias_pct"), "y_max", "y_min")
    salt = pmod(xxhash64("target", "bias_pct"), ceil(col("n_points") / ROWS_PER_TASK))
    pixels_df = hash_join(points_df, axes_df, panel_key, "left").select(
        *panel_key,
        panel_col,
        salt.alias("share"),
        (x * (_PANEL_SIZE + 1) + y).alias("pixel"),
    )
    distinct_pixels = array_distinct(flatten(collect_list("pixels")))
    return (
        repartition_by_row_count(pixels_df, points_df.count(), *panel_key, "share")
        .groupBy(*panel_key, panel_col, "share")
        .agg(collect_set("pixel").alias("pixels"))
        .groupBy(*panel_key, panel_col)
        .agg(
            array_join(sort_array(transform(distinct_pixels, format_point)), "").alias(
                "dots"
            )
        )
    )


def render_bias_plots(
    points_df: DataFrame, plot_col: str, panel_col: str, folder: str
) -> DataFrame:
    """Write one SVG per `plot_col` value, with a panel per `panel_col` value. Return the manifest.

    `points_df` must also have `panel_no`, `target` and `bias_pct`, as from `plans.bias_points`.
    """
    panel_key = [plot_col, "panel_no"]
    zero = lit(0.0)
    points_df = materialize(
        points_df.select(*panel_key, panel_col, "target", "bias_pct")
    )
    plot_stats_df = points_df.groupBy(plot_col).agg(
        least(F.min("bias_pct"), zero).alias("y_min"),
        greatest(F.max("bias_pct"), zero).alias("y_max"),
        F.max("panel_no").alias("n_panels"),
    )
    panel_stats_df = points_df.groupBy(*panel_key).agg(
        F.min("target").alias("x_min"),
        F.max("target").alias("x_max"),
        count("*").alias("n_points"),
    )
    axes_df = materialize(skew_join(panel_stats_df, plot_stats_df, [plot_col]))
    panels_df = hash_join(
        _build_scatter_paths(points_df, axes_df, panel_key, panel_col),
        axes_df,
        panel_key,
        "left",
    )

    panel_index = col("panel_no") - 1
    n_panels = col("n_panels")
    panel_svg = format_string(
        _SVG_PANEL_TEMPLATE,
        _canvas_size(panel_index % PANELS_PER_ROW),
        _canvas_size(floor(panel_index / PANELS_PER_ROW)),
        escape_xml(col(panel_col)),
        *("x_min", "x_max", "y_min", "y_max"),
        _scale_to_pixel(zero, "y_max", "y_min"),
        "dots",
    )
    width = _canvas_size(least(n_panels, lit(PANELS_PER_ROW)))
    height = _canvas_size(ceil(n_panels / PANELS_PER_ROW))
    return write_text_files(
        panels_df,
        folder,
        key=plot_col,
        order=["panel_no"],
        file_name=unique_file_name(col(plot_col), ".svg"),
        header=format_string(
            _SVG_HEADER_TEMPLATE, width, height, escape_xml(col(plot_col))
        ),
        line=concat_ws("", panel_svg, when(col("panel_no") == n_panels, "</svg>")),
    )
