"""Predict the uncertainty of a target value when the scheme does not report it.

Uncertainty is proportional to the target, at a rate specific to the series. The model learns the
logarithm of that rate. Each series is shrunk towards a prior built from the network mean and the
scheme and analyte effects. A series with no history falls back to the prior.
"""

import sys
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    ln,
    rint,
    try_divide,
    when,
    zeroifnull,
)

from assaylens.functions.numbers import is_finite, nan_to_null
from assaylens.operators.joins import join_nulls_alike
from assaylens.plans.eqa import eqa_bias
from assaylens.schemas import SERIES_KEY
from assaylens.storage import materialize

HOLDOUT_FROM = datetime(2024, 1, 1, tzinfo=UTC)

# Prior weights as pseudo-counts: results per series, and series per scheme or analyte.
_PRIOR_RESULTS = 0.25
_PRIOR_SERIES = 2
# Used only if no result reports an uncertainty.
_FALLBACK_RATE = 0.02


def _fixed_point_sum(log_value: Column) -> Column:
    """Sum in fixed point with six decimals, so the result does not depend on row order."""
    return (
        zeroifnull(F.sum(rint(log_value * 1e6).cast("decimal(18, 0)"))).cast("double")
        / 1e6
    )


def _predict_series_rates(results: DataFrame) -> DataFrame:
    """Predict the `log_rate` of every series in `results` from the training rows."""
    observed = when(col("row_set") == "training", ln("std_uncertainty") - ln("target"))
    series = materialize(
        results.groupBy(*SERIES_KEY).agg(
            count(observed).alias("n"), _fixed_point_sum(observed).alias("total")
        )
    )
    series_mean = try_divide("total", "n")
    prior = col("expected")
    network_mean = series.agg(
        try_divide(_fixed_point_sum(series_mean), count(series_mean))
    ).first()[0]
    series = series.withColumn(
        "expected", coalesce(lit(network_mean), ln(lit(_FALLBACK_RATE)))
    )
    for key in SERIES_KEY:
        effect = _fixed_point_sum(series_mean - prior) / (
            count(series_mean) + _PRIOR_SERIES
        )
        effects = series.groupBy(key).agg(effect.alias("effect"))
        with_effects = join_nulls_alike(series, effects, [key])
        series = with_effects.withColumn("expected", prior + col("effect")).drop(
            "effect"
        )
    log_rate = (col("total") + _PRIOR_RESULTS * prior) / (col("n") + _PRIOR_RESULTS)
    return series.select(*SERIES_KEY, log_rate.alias("log_rate"))


def predict_target_uncertainty(
    eqa_results: DataFrame, holdout_from: datetime = HOLDOUT_FROM
) -> DataFrame:
    """Predict the uncertainty for results that lack one, and for a holdout set used in evaluation.

    The holdout set is the results with an uncertainty that were tested at or after `holdout_from`.
    """
    reported = nan_to_null("std_uncertainty")
    is_valid = is_finite(reported) & (reported > 0)
    row_set = (
        when(reported.isNull(), "missing")
        .when(is_valid & (col("tested_at") >= holdout_from), "holdout")
        .when(is_valid, "training")
    )
    results = (
        eqa_bias(eqa_results).filter(col("target") > 0).withColumn("row_set", row_set)
    )
    predicted = col("target") * exp("log_rate")
    clamped = least(
        greatest(predicted, lit(sys.float_info.min)), lit(sys.float_info.max)
    )
    to_predict = results.filter(col("row_set") != "training")
    return join_nulls_alike(
        to_predict, _predict_series_rates(results), SERIES_KEY, "left"
    ).select("result_id", "row_set", "target", clamped.alias("predicted_unc"))
