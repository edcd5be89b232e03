"""Rounding, aggregation and formatting of monetary amounts stored as doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    format_string,
    greatest,
    length,
    lit,
    overlay,
    regexp_replace,
    repeat,
    rint,
    signum,
    substring_index,
    try_divide,
    when,
)

# Used as the rounding offset because adding 0.5 would incorrectly round this value up to 1.
_LARGEST_DOUBLE_BELOW_HALF = 0.49999999999999994


def round_half_away(value: Column) -> Column:
    """Round to the nearest integer, with ties away from zero, and return a double.

    Plain arithmetic is several times faster than Spark's `round`, which builds a decimal per value.
    """
    magnitude = F.abs(value)
    # `floor` saturates at the max bigint; larger doubles are integral and unchanged by "- 1".
    rounded = greatest(floor(magnitude + _LARGEST_DOUBLE_BELOW_HALF), magnitude - 1.0)
    # Adding zero normalizes -0.0 to 0.0.
    return signum(value) * rounded + 0.0


def round2(value: Column) -> Column:
    """Round the binary value to cents, so 1.005 (stored as slightly less) becomes 1.0."""
    return round_half_away(value * 100.0) / 100.0


def round1(value: Column) -> Column:
    """Round to one decimal place, with the same semantics as `round2`."""
    return round_half_away(value * 10.0) / 10.0


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to cents. Whole cents become exact integers; fractional cents are kept.

    Integers sum exactly in a double (up to R$ 90 trillion) and never overflow, so a sum of
    cents doesn't depend on row order or partitioning.
    """
    amount = col(amount) if isinstance(amount, str) else amount
    scaled = amount * 100.0
    rounded = rint(scaled)
    return when(rounded / 100.0 == amount, rounded).otherwise(scaled)


def to_cents_or_zero(amount: Column | str) -> Column:
    """Convert an amount with `to_cents`, treating null as 0."""
    return coalesce(to_cents(amount), lit(0.0))


def from_cents(cents: Column | str) -> Column:
    """Convert cents back to an amount, rounded to whole cents."""
    return round_half_away(col(cents) if isinstance(cents, str) else cents) / 100.0


def sum_money(amount: Column | str) -> Column:
    """Sum amounts exactly and round to cents. Returns null if every amount is null."""
    return from_cents(F.sum(to_cents(amount)))


def sum_money_or_zero(amount: Column | str) -> Column:
    """Sum amounts exactly and round to cents, treating nulls as 0."""
    return from_cents(F.sum(to_cents_or_zero(amount)))


def percent(part: Column, total: Column) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null if `total` is zero."""
    return try_divide(part * 100.0, total)


def amount_text(amount: Column) -> Column:
    """Format a double as its shortest round-trip decimal, with a fractional digit and no exponent."""
    text = (amount + 0.0).cast("string")
    return when(text.contains("E"), _format_plain_decimal(amount)).otherwise(text)


def _format_plain_decimal(amount: Column) -> Column:
    magnitude = F.abs(amount)
    # The JVM may print more digits than needed; 15 to 17 significant digits always round-trip.
    *candidates, fallback = (
        format_string(f"%.{precision - 1}e", magnitude) for precision in (15, 16, 17)
    )
    scientific = coalesce(
        *(when(s.cast("double") == magnitude, s) for s in candidates), fallback
    )
    digits = regexp_replace(scientific, r"\.|0*e.*", "")
    decimal_position = substring_index(scientific, "e", -1).cast("int") + 1
    zero = lit("0")
    padded = concat(
        repeat(zero, 1 - decimal_position),
        digits,
        repeat(zero, decimal_position + 1 - length(digits)),
    )
    sign = when(amount < 0, "-").otherwise("")
    return concat(
        sign, overlay(padded, lit("."), greatest(decimal_position, lit(1)) + 1, 0)
    )
