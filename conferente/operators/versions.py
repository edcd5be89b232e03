"""Deduplication and upsert helpers for versioned rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, max_by, struct

from conferente.runtime.frames import union_all


class Batch(NamedTuple):
    """New rows, and the keys whose earlier rows they replace (None for an append-only batch)."""

    rows: DataFrame
    replaced_keys: DataFrame | None

    def matching(self, filter_df: DataFrame) -> "Batch":
        """Filter the batch with a semi join on all columns of `filter_df`."""
        rows, keys = self
        if keys is not None and set(filter_df.columns) <= set(keys.columns):
            keys = keys.join(filter_df, filter_df.columns, "left_semi")
        return Batch(
            rows.join(filter_df, filter_df.columns, "left_semi").select(*rows.columns),
            keys,
        )


def get_latest_per_key(
    df: DataFrame, key: str, version_columns: Sequence[str], **measures: Column
) -> DataFrame:
    """Return each key's highest-version row, plus `measures` aggregated over all its rows.

    Uses an aggregation rather than a window, so each task shuffles one row per key regardless of
    how many versions the key has.
    """
    row_struct = struct(*(name for name in df.columns if name != key))
    agg_columns = (measure.alias(name) for name, measure in measures.items())
    latest = df.groupBy(key).agg(
        max_by(row_struct, struct(*version_columns)).alias("_row"), *agg_columns
    )
    return latest.select(key, "_row.*", *measures)


def with_stored_version(
    candidates: DataFrame, stored: DataFrame, key: str, version_columns: Sequence[str]
) -> DataFrame:
    """Add each key's stored row as the struct `stored`, and flag new or newer rows in `is_newer`."""
    stored_structs = stored.select(
        key, struct(*stored.drop(key).columns).alias("stored")
    )
    stored_version = struct(
        *(col("stored")[name].alias(name) for name in version_columns)
    )
    is_newer = col("stored").isNull() | (struct(*version_columns) > stored_version)
    return candidates.join(stored_structs, key, "left").withColumn("is_newer", is_newer)


def merge_batches(
    batches: Sequence[Batch], key: Sequence[str], nullable_key: bool
) -> Batch:
    """Merge batches, given oldest first, dropping rows whose key is replaced by a later batch."""
    if len(batches) == 1:
        return batches[0]
    rows = union_all(
        batch.rows.withColumn("_batch", lit(i)) for i, batch in enumerate(batches)
    )
    keys_by_batch = {
        i: batch.replaced_keys.withColumn("_batch", lit(i))
        for i, batch in enumerate(batches)
        if batch.replaced_keys is not None
    }
    if later_keys := [keys for i, keys in keys_by_batch.items() if i > 0]:
        equality_op = "<=>" if nullable_key else "="
        join_conditions = [
            expr(f"earlier.{name} {equality_op} later.{name}") for name in key
        ]
        join_conditions.append(col("earlier._batch") < col("later._batch"))
        rows = rows.alias("earlier").join(
            union_all(later_keys).alias("later"), join_conditions, "left_anti"
        )
    keys = union_all(keys_by_batch.values()).drop("_batch") if keys_by_batch else None
    return Batch(rows.drop("_batch"), keys)
