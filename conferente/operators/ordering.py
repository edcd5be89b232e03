"""Window functions that scale to groups of any size, including the whole table.

Spark processes each window partition in a single task. These operators range-partition the rows
into blocks of similar size regardless of group, compute results within each block, and then adjust
them with values carried over from other blocks. Range boundaries are sampled, so the blocks are
materialized to guarantee that a retry sees the same boundaries as the first attempt.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    expr,
    first,
    inline,
    last,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from conferente.runtime.scratch import materialize_measured

# `monotonically_increasing_id` stores the row index in this many low bits, below the partition ID.
_ROW_BITS = 33


def with_global_row_number(
    df: DataFrame, order: Sequence[Column], name: str
) -> DataFrame:
    """Add a 1-based row number over all rows in the given order, with a single shuffle."""
    row_id = col("_serial")
    block_id = shiftright(row_id, _ROW_BITS)
    sorted_df, metrics = materialize_measured(
        df.orderBy(*order).withColumn("_serial", monotonically_increasing_id()),
        last_block=F.max(block_id),
    )
    last_block = metrics["last_block"] or 0
    # Collects only one row per shuffle partition.
    block_sizes = (
        dict(sorted_df.groupBy(block_id).count().collect()) if last_block else {}
    )
    offsets = accumulate((block_sizes.get(i, 0) for i in range(last_block)), initial=1)
    offset = expr(f"array({', '.join(map(str, offsets))})")[block_id]
    return sorted_df.withColumn(name, offset + row_id % 2**_ROW_BITS).drop("_serial")


@dataclass(frozen=True)
class BlockWindowFunction:
    """A window function split into a per-block computation and a cross-block adjustment."""

    local: Callable[[WindowSpec], Column]
    summary: Callable[[WindowSpec], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> BlockWindowFunction:
    """Sum a non-null value from the group's first row through the current row."""
    return BlockWindowFunction(
        local=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda window: F.sum(value).over(_unbounded_window(window)),
        carry=lambda block_sum, window: F.sum(block_sum).over(window) - block_sum,
        combine=_add_carry,
    )


def group_sum(value: Column | str) -> BlockWindowFunction:
    """Sum a non-null value over the whole group."""
    return BlockWindowFunction(
        local=lambda window: F.sum(value).over(_unbounded_window(window)),
        summary=lambda window: F.sum(value).over(_unbounded_window(window)),
        carry=lambda block_sum, window: F.sum(block_sum).over(_unbounded_window(window))
        - block_sum,
        combine=_add_carry,
    )


def row_number() -> BlockWindowFunction:
    """Number the rows within each group, starting at 1."""
    return running_sum(lit(1))


def group_size() -> BlockWindowFunction:
    """Count the rows in each group."""
    return group_sum(lit(1))


def lag(value: Column | str) -> BlockWindowFunction:
    """Get the previous row's `value`, which must be non-null; null for the group's first row."""
    return BlockWindowFunction(
        local=lambda window: F.lag(value).over(window),
        summary=lambda window: last(value).over(_unbounded_window(window)),
        carry=lambda last_value, window: F.lag(last_value).over(window),
        combine=coalesce,
    )


def lead(value: Column | str) -> BlockWindowFunction:
    """Get the next row's `value`, which must be non-null; null for the group's last row."""
    return BlockWindowFunction(
        local=lambda window: F.lead(value).over(window),
        summary=lambda window: first(value).over(_unbounded_window(window)),
        carry=lambda first_value, window: F.lead(first_value).over(window),
        combine=coalesce,
    )


def with_window_columns(
    df: DataFrame,
    group_by: Sequence[str],
    order: Sequence[Column | str],
    **functions: BlockWindowFunction,
) -> DataFrame:
    """Add one column per function, as if over `Window.partitionBy(group_by).orderBy(order)`."""
    block_window = Window.partitionBy("_block", *group_by).orderBy(*order)
    summaries = (
        function.summary(block_window).alias(name)
        for name, function in functions.items()
    )
    windowed_df, metrics = materialize_measured(
        df.repartitionByRange(*group_by, *order)
        .withColumn("_block", spark_partition_id())
        .select(
            "*",
            *(
                function.local(block_window).alias(name)
                for name, function in functions.items()
            ),
            struct(*summaries).alias("_summary"),
        ),
        last_block=F.max("_block"),
    )
    if metrics["last_block"]:
        windowed_df = _carry_between_blocks(windowed_df, group_by, functions)
    return windowed_df.select(*df.columns, *functions)


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with their row number in `position`.

    Up to `windowGroupLimitThreshold`, Spark applies the limit before the shuffle, so a plain window
    receives at most `limit` rows per group from each task. Larger limits use range partitioning.
    """
    pushdown_threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if limit <= int(pushdown_threshold):
        position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order))
        return df.withColumn("position", position).filter(col("position") <= limit)
    ranked = with_window_columns(df, group_by, order, position=row_number())
    top_rows = ranked.filter(ranked.position <= limit)
    return top_rows.withColumn("position", top_rows.position.cast("int"))


def _carry_between_blocks(
    local: DataFrame, group_by: Sequence[str], functions: dict[str, BlockWindowFunction]
) -> DataFrame:
    # Struct comparison and ordering match the range partitioning, including for null fields.
    local = local.withColumn("_group", struct(*group_by or [col("_block").isNull()]))
    # Only a block's first and last groups can span other blocks, so two rows per block suffice.
    group_summary = struct("_group", "_summary")
    boundaries = local.groupBy("_block").agg(
        array(F.min(group_summary), F.max(group_summary)).alias("_ends")
    )
    cross_block_window = Window.partitionBy("_group").orderBy("_block")
    carry_columns = (
        function.carry(col("_summary")[name], cross_block_window).alias(name)
        for name, function in functions.items()
    )
    carry_df = boundaries.select("_block", inline(array_distinct("_ends"))).select(
        "_block", "_group", struct(*carry_columns).alias("_carry")
    )
    adjusted_columns = {
        name: function.combine(col(name), col("_carry")[name])
        for name, function in functions.items()
    }
    return local.join(broadcast(carry_df), ["_block", "_group"], "left").withColumns(
        adjusted_columns
    )


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _add_carry(local: Column, carry: Column) -> Column:
    return coalesce(local + carry, local)
