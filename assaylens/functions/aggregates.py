"""Means and standard deviations that do not depend on row order or partitioning.

Reports average rounded values and round again, so exact ties are common and floating-point
summation error could change the output. Values are therefore summed as whole tenths or hundredths.
These partial aggregates can also be merged across partitions, series and micro-batches.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    rint,
    sqrt,
    try_divide,
    try_sum,
    when,
)

from assaylens.functions.numbers import nan_to_null

BIAS_TOTALS = ["n_results", "bias_sum", "bias_squares"]
CV_TOTALS = ["cv_count", "cv_sum"]


def bias_tenths() -> Column:
    """Convert a finite `bias_pct` to an integer number of tenths."""
    return rint(col("bias_pct") * 10).cast("long")


def bias_totals() -> list[Column]:
    """Return the `BIAS_TOTALS` aggregates: count, sum and sum of squares, in tenths."""
    tenths = bias_tenths()
    return [
        count(tenths).alias("n_results"),
        F.sum(tenths).alias("bias_sum"),
        F.sum(tenths * tenths).alias("bias_squares"),
    ]


def bias_mean() -> Column:
    """Compute the mean bias from `BIAS_TOTALS`."""
    return try_divide("bias_sum", col("n_results") * 10)


def bias_sum_squared_deviations() -> Column:
    """Compute the sum of squared deviations from the mean bias, using `BIAS_TOTALS`."""
    n, total, sum_squares = (col(name).cast("decimal(19, 0)") for name in BIAS_TOTALS)
    return try_divide(
        (n * sum_squares - total * total).cast("double"), col("n_results") * 100
    )


def bias_sd() -> Column:
    """Compute the sample standard deviation of the bias from `BIAS_TOTALS`; null if n < 2."""
    return sqrt(try_divide(bias_sum_squared_deviations(), col("n_results") - 1))


def target_unc_total() -> Column:
    """Return the `target_unc_sum` aggregate in tenths, as a double so infinity propagates."""
    return F.sum(rint(col("target_unc_pct") * 10)).alias("target_unc_sum")


def target_unc_mean() -> Column:
    """Compute the mean target uncertainty from `target_unc_sum` and `n_results`."""
    return nan_to_null(try_divide("target_unc_sum", col("n_results") * 10))


def cv_totals(cv: Column) -> list[Column]:
    """Return the `CV_TOTALS` aggregates, summing hundredths as a double so infinity propagates."""
    return [count(cv).alias("cv_count"), F.sum(rint(cv * 100)).alias("cv_sum")]


def cv_mean() -> Column:
    """Compute the unweighted mean CV from `CV_TOTALS`."""
    return nan_to_null(try_divide("cv_sum", col("cv_count") * 100))


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def decimal_mean(value: Column) -> Column:
    """Average a double column with any number of decimal places, using decimal arithmetic.

    Falls back to the floating-point mean for groups with a value that overflows the decimal type,
    such as infinity.
    """
    as_decimal = value.try_cast("decimal(38, 20)")
    exact_mean = try_divide(try_sum(as_decimal), count(value)).cast("double")
    return coalesce(
        when(count(as_decimal) == count(value), exact_mean), nan_to_null(avg(value))
    )
