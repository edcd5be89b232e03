"""Data skipping helpers for reading only the stream history that a micro-batch can affect.

Late rows must never be dropped, so history is retained indefinitely. It is written sorted by an
integer column (a time slot or a hash bucket) and read with range predicates on that column.
Parquet statistics then let the scan skip every file and page outside those ranges.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, unix_micros, xxhash64

SLOT_MICROSECONDS = 30 * 60 * 10**6
NUM_BUCKETS = 2**16
_MAX_RANGES = 64


def time_slot(timestamp_col: str) -> Column:
    """Return the index of the 30-minute slot that contains the timestamp."""
    micros = unix_micros(timestamp_col)
    return ((micros - pmod(micros, SLOT_MICROSECONDS)) / SLOT_MICROSECONDS).cast("long")


def hash_bucket(key_col: str) -> Column:
    """Hash a key into one of `NUM_BUCKETS` buckets, for history lookups regardless of age."""
    return pmod(xxhash64(key_col), NUM_BUCKETS)


def build_range_filter(batch_df: DataFrame, column: str, reach: int = 0) -> Column:
    """Build a predicate matching at least all values within `reach` of the batch's slots or buckets.

    The number of distinct values collected to the driver is bounded by the time span or by
    `NUM_BUCKETS`. They are merged into at most `_MAX_RANGES` ranges, split at the widest gaps.
    """
    values = sorted(
        batch_df.select(column).dropna().distinct().toArrow()[column].to_pylist()
    )
    gaps = [(b - a, a, b) for a, b in zip(values, values[1:]) if b - a > 2 * reach + 1]
    bounds = sorted(
        value
        for _, *endpoints in sorted(gaps)[1 - _MAX_RANGES :]
        for value in endpoints
    )
    bounds = [*values[:1], *bounds, *values[-1:]]
    ranges = zip(bounds[::2], bounds[1::2], strict=True)
    predicates = (
        expr(f"{column} >= {a - reach} AND {column} <= {b + reach}") for a, b in ranges
    )
    return reduce(or_, predicates, lit(False))
