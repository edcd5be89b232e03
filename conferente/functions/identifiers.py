"""Expressions for access keys, tax IDs and surrogate keys."""

from itertools import cycle

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    left,
    lit,
    nullif,
    regexp_replace,
    sha2,
    substring,
    xxhash64,
)

from conferente.schemas import INVOICE_KEY

ACCESS_KEY_LENGTH = 44
_DIGITS_PER_CHUNK = 15


def is_digits(text: Column, min_length: int, max_length: int | None = None) -> Column:
    """Check that a string is exactly `min_length` ASCII digits, or up to `max_length` if given."""
    return text.rlike(rf"\A[0-9]{{{min_length},{max_length or min_length}}}\z")


def strip_non_digits(text: Column | str) -> Column:
    """Remove non-digit characters, such as tax ID punctuation. Returns null if no digits remain."""
    return nullif(regexp_replace(text, "[^0-9]+", ""), lit(""))


def extract_key_month(access_key: Column) -> Column:
    """Extract the issue month (yyMM) from an access key."""
    return substring(access_key, 3, 4)


def extract_key_issuer(access_key: Column) -> Column:
    """Extract the issuer's tax ID from an access key."""
    return substring(access_key, 7, 14)


def has_valid_check_digit(column: str, length: int) -> Column:
    """Check that the digit at position `length` is the modulo-11 check digit of those before it.

    Weights cycle from 2 to 9, from right to left.
    """

    def build_digit_sql(position: int) -> str:
        # Parsing a chunk as hexadecimal puts each digit in its own four bits. Extracting them with
        # bit shifts is far cheaper than taking a substring per character.
        start = position - (position - 1) % _DIGITS_PER_CHUNK
        end = min(start + _DIGITS_PER_CHUNK - 1, length)
        chunk_sql = f"try_cast(conv(substring({column}, {start}, {end - start + 1}), 16, 10) AS BIGINT)"
        return f"(shiftright({chunk_sql}, {4 * (end - position)}) & 15)"

    weights = zip(range(length - 1, 0, -1), cycle(range(2, 10)))
    weighted_sum = " + ".join(
        f"{build_digit_sql(position)} * {weight}" for position, weight in weights
    )
    # Remainders 0 and 1 would give check digits 11 and 10; both map to 0.
    return expr(f"pmod(-({weighted_sum}), 11) % 10 = {build_digit_sql(length)}")


def item_surrogate_key() -> Column:
    """Hash the invoice key and item number into a 128-bit surrogate key (32 hex digits)."""
    item_number = coalesce(col("num_item").cast("string"), lit(""))
    return left(sha2(concat(item_number, lit(":"), col(INVOICE_KEY)), 256), lit(32))


def item_id() -> Column:
    """Hash the invoice key and item number into the item table's 64-bit ID. Collisions are possible."""
    return xxhash64(INVOICE_KEY, col("num_item").isNull(), "num_item")
