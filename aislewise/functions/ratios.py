"""Integer ratios, rounded without floating-point error."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, when

# Wide enough for the sum of squared basket sizes, even if one order has a trillion lines.
WIDE_INTEGER = "decimal(32,0)"
# Up to this value every intermediate result fits in a long, which is far cheaper to divide than a decimal.
_MAX_NARROW_VALUE = 10**16


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` rounded half-even to two decimals, or null if the denominator is 0.

    Rounding uses the integer remainder. A double would represent 2.675 as 2.67499... and miss the tie.
    """
    wide_numerator = numerator.cast(WIDE_INTEGER)
    divisor = when(denominator != 0, denominator)
    narrow_ratio = _round_half_even(wide_numerator.cast("long") * 100, divisor)
    return when(wide_numerator.between(0, _MAX_NARROW_VALUE), narrow_ratio).otherwise(
        _round_half_even(wide_numerator * 100, divisor)
    )


def _round_half_even(scaled_numerator: Column, divisor: Column) -> Column:
    remainder = pmod(scaled_numerator, divisor)
    quotient = call_function("div", scaled_numerator - remainder, divisor)
    should_round_up = remainder * 2 + pmod(quotient, lit(2)) > divisor
    return (quotient + should_round_up.cast("int")) / 100


def rounded_percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total``, rounded like :func:`rounded_ratio`."""
    return rounded_ratio(part.cast(WIDE_INTEGER) * 100, total)
