"""Monetary arithmetic that is deterministic regardless of partitioning.

Tables store money as doubles, whose sums depend on the order of addition. Amounts are therefore summed and divided
as decimals with scale 6, and only the result is cast back to double. Amounts outside the decimal range, including
infinity and NaN, fall back to floating point so they appear in the output instead of failing the job or being dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from channelbook.functions.columns import ColumnOrName, to_column

_DECIMAL = "decimal(28,6)"
_DECIMAL_LIMIT = 1e22
_MAX_EXACT_INTEGER = 2.0**53


def money_sum(amount: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Return the exact sum over a group or window as a double, ignoring nulls and defaulting to 0."""
    value = to_column(amount)
    overflow = F.when(F.abs(value) >= _DECIMAL_LIMIT, value)
    sums = [F.sum(value.try_cast(_DECIMAL)), F.sum(overflow)]
    exact_sum, overflow_sum = (
        F.zeroifnull(agg if over is None else agg.over(over)).cast("double")
        for agg in sums
    )
    return exact_sum + overflow_sum


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum values without casting to decimal, ignoring nulls and defaulting to 0."""
    return F.coalesce(F.sum(value), F.lit(0))


def to_cents(amount: ColumnOrName) -> Column:
    """Round an amount to two decimal places, with ties rounded away from zero (HALF_UP)."""
    value = to_column(amount)
    return F.coalesce(F.round(value.try_cast(_DECIMAL), 2).cast("double"), value)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int
) -> Column:
    """Return ``numerator / denominator`` rounded to ``places`` decimals, or null unless the denominator is positive.

    Ties round away from zero (HALF_UP). The last digit is computed with integer division, so floating-point error
    cannot round an exact tie in the wrong direction.
    """
    dividend, divisor = (
        to_column(operand).try_cast(_DECIMAL) for operand in (numerator, denominator)
    )
    scale = 10**places
    raw_ratio = F.try_divide(numerator, denominator)
    scaled_ratio = F.call_function(
        "div", F.abs(dividend) * (2 * scale) + divisor, divisor * 2
    )
    can_round = (divisor > 0) & (F.abs(raw_ratio) < _MAX_EXACT_INTEGER / scale)
    rounded = F.when(
        can_round, F.signum(dividend).cast("bigint") * scaled_ratio / scale
    )
    return F.when(to_column(denominator) > 0, F.coalesce(rounded, raw_ratio))
