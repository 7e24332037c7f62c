"""Score arithmetic.

Means and ratios use integer division to avoid double rounding. Spark's decimal division rounds to a
fixed scale, so with large samples a second rounding can push a mean just below the midpoint upwards.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, greatest, lit, when

from ticketloom import policy

PERCENT_TYPE = "decimal(4,1)"
_WIDE_INTEGER_TYPE = "decimal(19,0)"


def divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide two integers exactly, rounding half away from zero. Return null if the divisor is 0."""
    abs_divisor = when(divisor != 0, F.abs(divisor))
    magnitude = call_function("div", 2 * F.abs(dividend) + abs_divisor, 2 * abs_divisor)
    return magnitude * when((dividend < 0) == (divisor < 0), 1).otherwise(-1)


def to_tenths(pct: Column) -> Column:
    """Convert a percentage with one decimal place to an integer number of tenths."""
    return (pct * 10).cast("smallint")


def weighted_mean(pct: Column, weight: Column) -> Column:
    """Aggregate non-null percentages into a weighted mean, rounded once to one decimal place."""
    effective_weight = when(pct.isNotNull(), weight.cast(_WIDE_INTEGER_TYPE))
    mean_tenths = divide_half_up(
        F.sum(to_tenths(pct) * effective_weight), F.sum(effective_weight)
    )
    return (mean_tenths * lit(Decimal("0.1"))).cast(PERCENT_TYPE)


def ratio(dividend: Column, divisor: Column) -> Column:
    """Return the ratio of two counts, rounded to two decimal places."""
    hundredths = divide_half_up(
        dividend.cast(_WIDE_INTEGER_TYPE) * 100, divisor.cast(_WIDE_INTEGER_TYPE)
    )
    return (hundredths * lit(Decimal("0.01"))).cast("decimal(18,2)")


def band(score: Column) -> Column:
    """Return the colour band for a percentage, or ``muted`` if it is null."""
    return (
        when(score.isNull(), "muted")
        .when(score >= policy.OK_THRESHOLD, "ok")
        .when(score >= policy.WARN_THRESHOLD, "warn")
        .otherwise("bad")
    )


def _offset_accuracy(accuracy: Column, floor: int) -> Column:
    compliance = greatest(lit(floor), accuracy - policy.COMPLIANCE_OFFSET)
    return when(accuracy.isNotNull(), compliance).cast(PERCENT_TYPE)


def cell_compliance(accuracy: Column) -> Column:
    """Derive per-category instruction compliance from the accuracy in that category."""
    return _offset_accuracy(accuracy, policy.COMPLIANCE_CELL_FLOOR)


def overall_compliance(accuracy: Column) -> Column:
    """Derive an agent's overall instruction compliance from the integer part of their accuracy."""
    return _offset_accuracy(F.floor(accuracy), policy.COMPLIANCE_OVERALL_FLOOR)
