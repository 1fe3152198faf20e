"""Formulas for top-down uncertainty estimation. All metrics are percentages.

The order of operations is deliberate: it affects the last floating-point bit, and therefore how
ties are rounded.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sqrt, try_divide, when

from assaylens.functions.numbers import divide, round_binary_to_tenths, round_scaled
from assaylens.schemas import TIERS

# Expands a standard uncertainty to about 95 percent coverage.
COVERAGE_FACTOR = 2
# One-sided 95 percent z-score, used in the total error formula.
TOTAL_ERROR_Z = 1.65

# Grades from best to worst, and the label for a value that cannot be graded.
GRADES = ["Optimal", "Desirable", "Minimal", "Not met"]
NOT_MET = GRADES[-1]
NOT_EVALUATED = "Not evaluated"


def cv_pct(uncertainty: Column, mean: Column) -> Column:
    """Compute the coefficient of variation of a control lot, to two decimal places."""
    return round_scaled(divide(uncertainty, mean) * 100, 2)


def bias_pct(result: Column, target: Column) -> Column:
    """Compute the signed deviation of a result from its target, to one decimal place."""
    return round_scaled(divide(100 * (result - target), target), 1)


def target_unc_pct(std_uncertainty: Column, target: Column) -> Column:
    """Compute the relative uncertainty of a target value, to one decimal place."""
    return round_scaled(divide(100 * std_uncertainty, target), 1)


def combined_uncertainty(first: Column, second: Column) -> Column:
    """Return the root sum of squares of two independent uncertainties, e.g. a ratio's operands."""
    return sqrt(first * first + second * second)


def expanded_uncertainty(
    std_uncertainty: Column, coverage_factor: float = COVERAGE_FACTOR
) -> Column:
    """Widen a standard uncertainty to a coverage interval."""
    return std_uncertainty * coverage_factor


def ratio_bias(numerator: Column, denominator: Column) -> Column:
    """Compute the bias of a ratio from the biases of its numerator and denominator."""
    return (try_divide(100 + numerator, 100 + denominator) - 1) * 100


def total_error(cv: Column, bias: Column) -> Column:
    """Compute the total error (the bound on 95 percent of results), to one decimal place."""
    return round_binary_to_tenths(F.abs(bias) + TOTAL_ERROR_Z * cv)


def grade(value: Column, metric: str) -> Column:
    """Return the best grade whose limit `value` meets, using the `<metric>_<tier>` columns.

    Tiers with a null limit are skipped, so a value can only fail if the minimal limit is set.
    """
    abs_value = F.abs(value)
    tiers_met = [
        when(abs_value <= col(f"{metric}_{tier}"), label)
        for tier, label in zip(TIERS, GRADES)
    ]
    failed = when(abs_value > col(f"{metric}_minimal"), NOT_MET)
    return coalesce(*tiers_met, failed, lit(NOT_EVALUATED))
