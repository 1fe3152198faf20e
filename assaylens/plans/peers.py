"""Compare each assay's metrics with those of all other assays that report the same measurand.

Avoids a pairwise self-join. Leaving one value out shifts the median by at most one position, so
every comparison can be computed from the ranks and the three middle values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, floor, get, lit, try_divide, when

from assaylens.functions.numbers import is_finite
from assaylens.operators.joins import skew_join
from assaylens.operators.ordered import with_running_total
from assaylens.plans.catalog import get_distinct_measurands
from assaylens.plans.performance import (
    METRIC_TO_COLUMN,
    ReviewInputs,
    compute_review_metrics,
    aggregate_review_totals,
)
from assaylens.plans.qc import MIN_COUNT
from assaylens.schemas import MEASURAND_KEY
from assaylens.storage import materialize

_PEER_GROUP_KEYS = ["measurand", "metric"]


def _rank_within_peer_group(values: DataFrame) -> DataFrame:
    """Compute `n_peers`, `n_better` and leave-one-out `peer_median` per distinct value in a group."""
    value_counts = values.groupBy(*_PEER_GROUP_KEYS, "value").agg(
        count("*").alias("n_equal")
    )
    running_counts = with_running_total(
        value_counts, _PEER_GROUP_KEYS, ["value"], col("n_equal"), "n_reached", "n_all"
    )
    ranked = materialize(
        running_counts.withColumn("n_better", col("n_reached") - col("n_equal"))
    )

    group_size = col("n_all")
    n_better = col("n_better")
    lower_median_rank = floor(col("n_all") / 2)
    rank_conditions = [
        (lower_median_rank + offset).between(n_better + 1, col("n_reached"))
        for offset in range(3)
    ]
    middle_array = array(
        *(F.max(when(condition, col("value"))) for condition in rank_conditions)
    )
    middle_values = ranked.groupBy(*_PEER_GROUP_KEYS).agg(middle_array.alias("middle"))

    def get_peer_value(offset: Column) -> Column:
        """Return the value at rank `lower_median_rank + offset`, excluding the assay's own value."""
        return get(
            "middle",
            offset.cast("int") + (lower_median_rank + offset > n_better).cast("int"),
        )

    median = when(
        group_size > 1, (get_peer_value(lit(0)) + get_peer_value(group_size % 2)) / 2
    )
    return skew_join(ranked, middle_values, _PEER_GROUP_KEYS).select(
        *_PEER_GROUP_KEYS,
        "value",
        (group_size - 1).alias("n_peers"),
        n_better,
        median.alias("peer_median"),
    )


def compare_with_peers(inputs: ReviewInputs, min_count: int = MIN_COUNT) -> DataFrame:
    """Rank the absolute value of each finite CV, bias and total error within its peer group.

    A high `peer_ratio` suggests a weak method; a high `peer_median` suggests a measurand that is
    difficult for all assays. Ratio measurands are excluded because their metrics are derived.
    """
    non_ratio_measurands = get_distinct_measurands(inputs.mappings).filter(
        ~col("is_ratio")
    )
    abs_metrics = [
        F.abs(value_col).alias(metric) for metric, value_col in METRIC_TO_COLUMN.items()
    ]
    values = materialize(
        compute_review_metrics(
            non_ratio_measurands, aggregate_review_totals(inputs, min_count)
        )
        .unpivot(MEASURAND_KEY, abs_metrics, "metric", "value")
        .filter(is_finite("value"))
    )
    return skew_join(
        values, _rank_within_peer_group(values), [*_PEER_GROUP_KEYS, "value"]
    ).select(
        *values.columns,
        "n_peers",
        "n_better",
        "peer_median",
        try_divide("value", "peer_median").alias("peer_ratio"),
    )
