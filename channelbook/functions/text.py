"""Display formatting for numbers and IDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from channelbook.functions.columns import ColumnOrName, to_column


def dollar_text(amount: ColumnOrName) -> Column:
    """Format an amount like ``$1,234.50``, preserving nulls."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def percent_text(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Format a ratio of counts like ``1.2%``, rounding half to even. A zero denominator gives ``0.0%``."""
    percent = F.try_divide(
        to_column(numerator).cast("decimal(19,0)") * 100, to_column(denominator)
    )
    return F.concat(
        F.coalesce(F.bround(percent, 1).cast("string"), F.lit("0.0")), F.lit("%")
    )


def padded_id(prefix: str, number: ColumnOrName, width: int) -> Column:
    """Build an ID from ``prefix`` and a 64-bit integer, zero-padded to at least ``width`` digits and never truncated.

    The integer is treated as unsigned, so negative values also produce distinct, digit-only suffixes.
    """
    digits = F.conv(F.hex(to_column(number).cast("bigint")), 16, 10)
    return F.concat(
        F.lit(prefix), F.repeat(F.lit("0"), width - F.length(digits)), digits
    )
