"""Publish the gold tables to the dashboard's store."""

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from conferente.models.catalog import GOLD_MODELS
from conferente.models.layers import derive_models
from conferente.runtime.concurrency import run_in_parallel
from conferente.runtime.frames import empty_frame, union_all
from conferente.schemas import HEADERS, ITEMS
from conferente.sources.store import TableStore
from conferente.sources.tables import read_tables
from conferente.sources.targets import ExportTarget, FolderTarget, sql_type

_DESCRIPTION_SCHEMA = "model string, column_name string, sql_type string, row_count bigint, null_count bigint"


def export_gold(
    models: Mapping[str, DataFrame], target: ExportTarget
) -> dict[str, int]:
    """Overwrite the four gold tables in the target, one commit each, and return their row counts.

    Empty tables are skipped, so the dashboard keeps showing the previously exported rows.
    """

    def export_table(name: str) -> int:
        row_count = models[name].count()
        if row_count:
            target.replace(name, models[name], row_count)
        return row_count

    names = [model.name for model in GOLD_MODELS]
    row_counts = run_in_parallel(
        models[names[0]].sparkSession, *(partial(export_table, n) for n in names)
    )
    return dict(zip(names, row_counts, strict=True))


def describe_table(name: str, target: ExportTarget) -> DataFrame:
    """Return one row per column with its SQL type, the table's row count and its null count."""
    schema = target.read(name).schema
    stack_args = ", ".join(
        f"'{c.name}', '{sql_type(c.dataType)}', {c.name}" for c in schema
    )
    counts = target.count_values(name, schema.names).selectExpr(
        "row_count",
        f"stack({len(schema)}, {stack_args}) AS (column_name, sql_type, filled)",
    )
    null_count = (counts.row_count - counts.filled).alias("null_count")
    return counts.select(
        lit(name).alias("model"), "column_name", "sql_type", "row_count", null_count
    )


def gold_export(
    spark: SparkSession, data_dir: str, target: ExportTarget | None = None
) -> DataFrame:
    """Build and export the gold tables without quality checks, and describe the exported tables."""
    target = target or FolderTarget(TableStore.temporary(spark))
    models = derive_models(*read_tables(spark, data_dir, ITEMS, HEADERS))
    built_at = datetime.now(UTC)
    gold_dfs = {
        model.name: model.stamped(models[model.name], built_at) for model in GOLD_MODELS
    }
    row_counts = export_gold(gold_dfs, target)
    descriptions = (
        describe_table(name, target) for name in row_counts if row_counts[name]
    )
    return union_all([empty_frame(spark, _DESCRIPTION_SCHEMA), *descriptions])
