"""Backtest each year's results against the bias estimate available at the start of that year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, rint, zeroifnull

from assaylens.functions import aggregates, metrics
from assaylens.functions.dates import utc_year
from assaylens.functions.numbers import round_scaled
from assaylens.operators.joins import keep_matching, skew_join
from assaylens.operators.rows import union_by_name
from assaylens.plans.bias_series import filter_dated_results
from assaylens.plans.catalog import get_distinct_measurands, build_series_links
from assaylens.schemas import MEASURAND_KEY, SERIES_KEY
from assaylens.storage import materialize

_TOTAL_COLUMNS = [*aggregates.BIAS_TOTALS, "target_unc_sum"]
_MEASURAND_YEAR_KEYS = [*MEASURAND_KEY, "test_year"]


def _prior_estimates(bins: DataFrame, links: DataFrame) -> DataFrame:
    """Compute each measurand's bias and expanded uncertainty as of the start of each year.

    Window partitions stay small because they hold one row per year.
    """
    by_known_year = bins.groupBy(*SERIES_KEY, col("known_from").alias("test_year"))
    test_years = bins.select(*SERIES_KEY, "test_year").distinct()
    cumulative_window = Window.partitionBy(*MEASURAND_KEY).orderBy("test_year")
    combined_unc = metrics.combined_uncertainty(
        aggregates.bias_sd(), aggregates.target_unc_mean()
    )
    return (
        skew_join(
            union_by_name(
                [
                    by_known_year.agg(*aggregates.sum_columns(*_TOTAL_COLUMNS)),
                    test_years,
                ]
            ),
            links,
            SERIES_KEY,
        )
        .groupBy(*_MEASURAND_YEAR_KEYS)
        .agg(*aggregates.sum_columns(*_TOTAL_COLUMNS))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in _TOTAL_COLUMNS}
        )
        .select(
            *_MEASURAND_YEAR_KEYS,
            zeroifnull("n_results").alias("n_prior"),
            round_scaled(aggregates.bias_mean(), 2).alias("prior_bias"),
            round_scaled(metrics.expanded_uncertainty(combined_unc), 2).alias(
                "prior_expanded"
            ),
        )
    )


def backtest_uncertainty(clean_results: DataFrame, mappings: DataFrame) -> DataFrame:
    """Compute the fraction of results within the prior estimate, per non-ratio measurand and year.

    The prior estimate uses results that were both tested and received before the year, and
    should cover about 95 percent. Results are scanned once, into a histogram per series and year.
    """
    known_from = greatest(utc_year("tested_at"), utc_year("received_at")) + 1
    year_cols = utc_year("tested_at").alias("test_year"), known_from.alias("known_from")
    by_bias = filter_dated_results(clean_results).groupBy(
        *SERIES_KEY, *year_cols, "bias_pct"
    )
    bins = materialize(
        by_bias.agg(*aggregates.bias_totals(), aggregates.target_unc_total())
    )
    non_ratios = get_distinct_measurands(mappings).filter(~col("is_ratio"))
    links = keep_matching(build_series_links(mappings), non_ratios, MEASURAND_KEY)

    # Scale to whole hundredths so that the comparison is exact.
    comparison_cols = "bias_pct", "prior_bias", "prior_expanded"
    bias, prior_bias, half_width = (rint(col(name) * 100) for name in comparison_cols)
    is_covered = (F.abs(bias - prior_bias) <= half_width).cast("int")
    return (
        skew_join(bins, links, SERIES_KEY)
        .join(_prior_estimates(bins, links), _MEASURAND_YEAR_KEYS)
        .groupBy(*_MEASURAND_YEAR_KEYS)
        .agg(
            F.sum("n_results").alias("n_results"),
            *(
                F.max(name).alias(name)
                for name in ("n_prior", "prior_bias", "prior_expanded")
            ),
            F.sum(col("n_results") * is_covered).alias("n_inside"),
        )
        .withColumn("coverage", col("n_inside") / col("n_results"))
    )
