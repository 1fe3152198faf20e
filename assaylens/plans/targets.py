"""Current and historical performance limits, and checks against biological variation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    stack,
    struct,
    when,
)

from assaylens.functions import metrics
from assaylens.functions.numbers import is_finite, nan_to_null, round_scaled
from assaylens.operators.rows import first_matching_reason, last_per_key
from assaylens.plans.catalog import named
from assaylens.schemas import LIMIT_COLUMNS, MEASURAND_KEY

# Fraction of the biological variation allowed by each tier (Fraser and Petersen, 1999).
_TIER_FACTORS = {"optimal": 0.25, "desirable": 0.5, "minimal": 0.75}
# Limits are usually stated to one decimal place, so rounding differences are not mismatches.
_ROUNDING_TOLERANCE = 0.0501


def _round_limits(targets: DataFrame) -> DataFrame:
    """Round the limits of each target row to one decimal place, the precision used for grading."""
    limits = [round_scaled(nan_to_null(name), 1).alias(name) for name in LIMIT_COLUMNS]
    return named(targets).select(*MEASURAND_KEY, "issued_on", "target_id", *limits)


def get_current_limits(targets: DataFrame) -> DataFrame:
    """Return the latest limits for each measurand. Nulls are not filled from older versions."""
    latest = last_per_key(
        _round_limits(targets), MEASURAND_KEY, ["issued_on", "target_id"]
    )
    return latest.drop("target_id")


def build_limit_history(targets: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per date range of unchanged measurand limits.

    `valid_to` is exclusive, and null for the current version. Rows are first deduplicated to one
    per measurand and issue date, so the number of dates bounds each window partition's size.
    """
    versions = last_per_key(
        _round_limits(targets), [*MEASURAND_KEY, "issued_on"], ["target_id"]
    )
    window = Window.partitionBy(*MEASURAND_KEY).orderBy("issued_on")
    limits = struct(*LIMIT_COLUMNS)
    return (
        versions.withColumn("reissue", lag(limits).over(window).eqNullSafe(limits))
        .filter(~col("reissue"))
        .select(
            *MEASURAND_KEY,
            row_number().over(window).alias("version_no"),
            col("issued_on").alias("valid_from"),
            lead("issued_on").over(window).alias("valid_to"),
            *LIMIT_COLUMNS,
        )
    )


def valid_on(as_of_date: Column) -> Column:
    """Return a predicate matching the `build_limit_history` row in effect on `as_of_date`."""
    return (col("valid_from") <= as_of_date) & (
        isnull("valid_to") | (as_of_date < col("valid_to"))
    )


def check_biological_limits(targets: DataFrame) -> DataFrame:
    """Compare each stated limit with the limit derived from the row's biological variation.

    CV limits require the within-subject variation. Bias and total error limits also require the
    between-subject variation.
    """
    biological_cvs = col("biol_cvi"), col("biol_cvg")
    within_cv, between_cv = (
        when(is_finite(cv) & (cv > 0), cv) for cv in biological_cvs
    )
    derived_limits = {}
    for tier, factor in _TIER_FACTORS.items():
        cv, bias = factor * within_cv, factor / 2 * metrics.combined_uncertainty(
            within_cv, between_cv
        )
        total_error = bias + metrics.TOTAL_ERROR_Z * cv
        derived_limits |= {
            f"cv_{tier}": cv,
            f"bias_{tier}": bias,
            f"te_{tier}": total_error,
        }
    columns = [
        c
        for name in LIMIT_COLUMNS
        for c in (lit(name), nan_to_null(name), derived_limits[name])
    ]
    stacked_limits = stack(lit(len(LIMIT_COLUMNS)), *columns)

    stated = col("stated_limit")
    derived = col("derived_limit")
    status_conditions = {
        "missing": stated.isNull(),
        "agrees": F.abs(stated - derived) <= _ROUNDING_TOLERANCE,
        "stricter": stated < derived,
        "looser": lit(True),
    }
    return (
        targets.select(
            "*", stacked_limits.alias("limit_name", "stated_limit", "derived_limit")
        )
        .filter(derived.isNotNull())
        .withColumn("status", first_matching_reason(status_conditions))
        .select("target_id", "limit_name", *MEASURAND_KEY, stated, derived, "status")
    )
