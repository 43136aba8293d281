"""Exact sums, ratios and rounding.

Reported figures use decimal arithmetic and are rounded once. Floating-point sums depend on the order of additions,
and therefore on partitioning, which could change the result for a value exactly on a rounding tie.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from careledger.functions.columns import ColumnOrName, as_column


def clip(
    value: ColumnOrName, lower: float | None = None, upper: float | None = None
) -> Column:
    """Clamp a value to the bounds. Nulls are preserved, whereas ``least`` and ``greatest`` would return the bound."""
    clipped = value = as_column(value)
    if lower is not None:
        clipped = F.when(value < lower, lower).otherwise(clipped)
    if upper is not None:
        clipped = F.when(value > upper, upper).otherwise(clipped)
    return clipped


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Perform integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", as_column(value) - F.pmod(value, F.lit(divisor)), F.lit(divisor)
    )


def indicator(predicate: Column) -> Column:
    """Cast a predicate to 1 or 0. Nulls are preserved, so sums and means ignore them."""
    return predicate.cast("int")


def total(value: ColumnOrName) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_money(amount: ColumnOrName) -> Column:
    """Aggregate: return the unrounded sum of monetary amounts, or 0 if there are no non-null values."""
    return total(amount).cast("decimal(18,2)")


def exact_ratio(numerator: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the quotient to 19 decimal places, or null if ``count`` is 0.

    This scale distinguishes ties from near ties for any count below 10^14, so it rounds the same as the exact value.
    """
    return F.try_divide(
        as_column(numerator).cast("decimal(23,4)"),
        as_column(count).cast("decimal(18,0)"),
    )


def exact_mean(value: ColumnOrName) -> Column:
    """Aggregate: return the mean of the non-null values, with enough precision to round correctly."""
    return exact_ratio(F.sum(value), F.count(value))


def exact_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, with enough precision to round correctly."""
    return exact_ratio(as_column(numerator) * 100, denominator)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as an unrounded percentage of ``denominator``, or null if the denominator is 0."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def round_half_even(value: ColumnOrName, digits: int = 0) -> Column:
    """Round half to even, as in the summaries. Returns a bigint if ``digits`` is 0, otherwise a double."""
    return F.bround(value, digits).cast("double" if digits else "bigint")


def round_half_up(value: ColumnOrName, digits: int = 0) -> Column:
    """Round half away from zero, as in the SQL reports. Returns a bigint if ``digits`` is 0, otherwise a double."""
    return F.round(value, digits).cast("double" if digits else "bigint")


def rate_as_percent(rate: ColumnOrName) -> Column:
    """Convert a rate between 0 and 1 to a decimal percentage, rounded half to even to one decimal place."""
    return F.bround(as_column(rate) * 100, 1)


def followup_ratio(completed: ColumnOrName, due: ColumnOrName) -> Column:
    """Divide completed by due follow-ups, rounding half to even to four decimal places. Null if none were due."""
    return F.bround(exact_ratio(completed, due), 4).cast("decimal(14,4)")
