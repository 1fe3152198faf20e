"""Predict which assessment results will miss their target by a wide margin.

For each series, bias is regressed on the log of the target, with recent results weighted more
heavily. The risk of a miss is the predicted probability of a bias beyond the margin, blended with
the series' historical miss rate. Estimates for short and unseen series are shrunk towards a
network-wide prior.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    greatest,
    least,
    lit,
    ln,
    rint,
    sqrt,
    zeroifnull,
)

from assaylens.functions.dates import micros_between, micros_to_days
from assaylens.operators.joins import skew_join
from assaylens.plans.bias_series import filter_dated_results
from assaylens.schemas import SERIES_KEY
from assaylens.storage import materialize

PREDICT_FROM = datetime(2024, 1, 1, tzinfo=UTC)
MISS_PCT = 20

_HALF_LIFE_DAYS = 365
# Weight of the network-wide prior, in undecayed pseudo-observations per series.
_PRIOR_RESULTS = 1.0
# Blend weight of a series' miss rate, which covers gross errors that its variance does not explain.
_GROSS_ERROR_RATE = 0.15
# With this scale factor, the logistic function is within 0.01 of the standard normal CDF.
_LOGISTIC_PROBIT_SCALE = 1.702


def _log_target() -> Column:
    return ln(F.abs("target"))


def _weighted_sums(training_df: DataFrame, as_of: datetime) -> DataFrame:
    """Compute time-decayed sums per series, in fixed point so that row order does not matter."""
    age_days = micros_to_days(micros_between("tested_at", lit(as_of)))
    weight = F.pow(lit(0.5), age_days / _HALF_LIFE_DAYS)
    x = _log_target()
    y = col("bias_pct")
    terms = {"n": 1, "x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    terms["misses"] = col("missed").cast("int")
    scale = 2.0**16
    sums = {
        name: F.sum(rint(weight * term * scale)) / scale for name, term in terms.items()
    }
    return training_df.groupBy(*SERIES_KEY).agg(
        *(total.alias(name) for name, total in sums.items())
    )


def _normal_tail_probability(z_score: Column) -> Column:
    """Approximate the probability that a standard normal variable exceeds `z_score`."""
    return 1 / (1 + exp(_LOGISTIC_PROBIT_SCALE * z_score))


def predict_miss_risk(
    clean_df: DataFrame,
    predict_from: datetime = PREDICT_FROM,
    miss_pct: float = MISS_PCT,
) -> DataFrame:
    """Predict `risk` for results tested on or after `predict_from`, training only on earlier data."""
    results = filter_dated_results(clean_df).withColumn(
        "missed", F.abs("bias_pct") >= miss_pct
    )
    is_training = (col("tested_at") < predict_from) & (
        col("received_at") < predict_from
    )
    n, x, y, xx, xy, yy = map(col, ("n", "x", "y", "xx", "xy", "yy"))
    sxy = xy - x * y / n
    slope = sxy / (greatest(xx - x * x / n, lit(0.0)) + _PRIOR_RESULTS)
    series_fits = materialize(
        _weighted_sums(results.filter(is_training), predict_from)
        .filter(n > 0)
        .select(
            *SERIES_KEY,
            n,
            "misses",
            (x / n).alias("usual_level"),
            (y / (n + _PRIOR_RESULTS)).alias("usual_bias"),
            slope.alias("slope"),
            rint(greatest(yy - y * y / n - slope * sxy, lit(0.0))).alias("residual"),
        )
    )
    # With no history at all, the prior defaults to a 50% miss rate and an SD equal to the margin.
    total_n, total_misses, total_residual = (
        zeroifnull(F.sum(name)) for name in ("n", "misses", "residual")
    )
    network_rate, network_variance = series_fits.agg(
        (total_misses + 0.5) / (total_n + 1),
        (total_residual + miss_pct**2) / (total_n + 1),
    ).first()

    effective_n = n + _PRIOR_RESULTS
    expected_bias = col("usual_bias") + col("slope") * (
        _log_target() - col("usual_level")
    )
    variance = (col("residual") + _PRIOR_RESULTS * network_variance) / effective_n
    predictive_sd = sqrt(variance * (1 + 1 / effective_n))
    tail_prob = sum(
        _normal_tail_probability((miss_pct + sign * expected_bias) / predictive_sd)
        for sign in (-1, 1)
    )
    miss_rate = (col("misses") + _PRIOR_RESULTS * network_rate) / effective_n
    risk = (1 - _GROSS_ERROR_RATE) * tail_prob + _GROSS_ERROR_RATE * miss_rate
    return (
        results.filter(col("tested_at") >= predict_from)
        .transform(skew_join, series_fits, SERIES_KEY, "left")
        .fillna(0.0, series_fits.columns)
        .select("result_id", *SERIES_KEY, "missed", least(risk, lit(1.0)).alias("risk"))
    )
