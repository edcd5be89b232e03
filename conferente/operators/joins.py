"""Lookup and skew joins, for which Spark's default plan performs poorly on large tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from conferente.runtime.scratch import materialize_measured

# A group with more rows than this is split across several tasks.
ROWS_PER_TASK = 250_000
# A group is only salted if it also holds more than 1 / MAX_SALTED_GROUPS of all rows. This caps
# the number of salted groups, and therefore the size of the broadcast.
MAX_SALTED_GROUPS = 10_000


def look_up(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join `df`, whose keys must be unique, to a lookup table that may be much larger.

    Spark never broadcasts the left side of a left join, so even a few rows would shuffle the whole
    lookup table. Pre-filtering with a semi join lets Spark broadcast the keys if they are small
    enough, in which case the lookup table is only scanned.
    """
    return df.join(lookup_df.join(df.select(key), key, "left_semi"), key, "left")


def join_skewed_groups(
    df: DataFrame,
    groups: DataFrame,
    on: Sequence[str],
    size: str,
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Inner or left join `df` to `groups`, whose `size` column holds each group's row count.

    Adaptive query execution can't split a hot key when one side of the join comes directly from an
    aggregation. Group sizes are known here, so large groups are salted in proportion to their
    size: each row of `df` is hashed to one salt, and the row in `groups` is replicated per salt.
    """
    on = list(on)
    groups, metrics = materialize_measured(
        groups, largest=F.max(size), rows=F.sum(size)
    )
    skew_threshold = max(rows_per_task, (metrics["rows"] or 0) / MAX_SALTED_GROUPS)
    if (metrics["largest"] or 0) <= skew_threshold:
        return df.join(groups, on, how)
    required_salts = ceil(col(size) / rows_per_task).alias("_salts")
    hot_keys = broadcast(
        groups.filter(col(size) > skew_threshold).select(*on, required_salts)
    )
    num_salts = coalesce("_salts", lit(1))
    row_salt = pmod(xxhash64(*df.columns), num_salts)
    exploded_salt = explode(sequence(lit(0), num_salts - 1))
    salted_df = df.join(hot_keys, on, "left").select(
        *df.columns, row_salt.alias("_salt")
    )
    salted_groups = groups.join(hot_keys, on, "left").select(
        *groups.columns, exploded_salt.alias("_salt")
    )
    return salted_df.join(salted_groups, [*on, "_salt"], how).drop("_salt")
