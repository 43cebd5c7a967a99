"""Expressions for aggregating and formatting listening time."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    format_string,
    lit,
    pmod,
    shiftright,
)
from pyspark.sql.types import DecimalType

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000

WIDE_INTEGER = DecimalType(38, 0)


def sum_or_zero(column: Column | str) -> Column:
    """Sum ``column``, treating nulls as 0 and returning 0 for empty input."""
    return coalesce(F.sum(column), lit(0))


def wide_sum(column: str) -> Column:
    """Sum like ``sum_or_zero``, but return a decimal to avoid 64-bit overflow.

    The high and low 32 bits are summed separately, which is much faster than summing decimals.
    """
    high_bits = shiftright(column, 32)
    low_bits = col(column).bitwiseAND((1 << 32) - 1)
    return sum_or_zero(high_bits).cast(WIDE_INTEGER) * (1 << 32) + sum_or_zero(low_bits)


def play_totals() -> list[Column]:
    """Return the ``plays`` and ``total_ms`` aggregate expressions for fact rows."""
    return [count("*").alias("plays"), sum_or_zero("duration_ms").alias("total_ms")]


def merge_play_totals() -> list[Column]:
    """Return the expressions that merge partial aggregates from ``play_totals``."""
    return [F.sum("plays").alias("plays"), F.sum("total_ms").alias("total_ms")]


def format_duration(milliseconds: Column) -> Column:
    """Format a duration as whole hours (unbounded) and whole minutes, e.g. ``25h 3m``."""
    remainder = pmod(milliseconds, lit(MS_PER_HOUR))
    hours = floor((milliseconds.cast(WIDE_INTEGER) - remainder) / MS_PER_HOUR)
    return format_string("%sh %sm", hours, floor(remainder / MS_PER_MINUTE))
