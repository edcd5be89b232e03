"""Measure a warehouse's storage usage across repeated rebuilds under a given retention period."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from conferente.models.catalog import MODELS
from conferente.plans.build import build_models, compute_control_totals
from conferente.plans.merge import merge_deliveries
from conferente.runtime.filesystem import HadoopPath
from conferente.runtime.frames import literal_frame, union_all
from conferente.runtime.scratch import scratch_scope
from conferente.schemas import DELIVERIES
from conferente.sources.store import TableStore
from conferente.sources.tables import read_table
from conferente.sources.warehouse import clone_warehouse

_RETENTION_SCHEMA = (
    "cycle int, model string, row_count bigint, control_total double, "
    "stored_rows bigint, stored_files bigint, stored_bytes bigint"
)


def count_stored_model_rows(warehouse: TableStore) -> dict[str, int]:
    """Count each model's rows across all versions still in storage."""
    reader = warehouse.spark.read
    df = union_all(
        reader.schema(f"{model.subject} string")
        .parquet(f"{warehouse.uri}/{model.name}/*-rows-*")
        .select(lit(model.name).alias("model"))
        for model in MODELS
    )
    return {model.name: 0 for model in MODELS} | dict(
        df.groupBy("model").count().collect()
    )


def warehouse_retention(
    spark: SparkSession,
    data_dir: str,
    retention: timedelta = timedelta(0),
    cycles: int = 4,
) -> DataFrame:
    """Rebuild a warehouse clone `cycles` times, merging the deliveries before the second build.

    Return one row per model and cycle, with the total files and bytes still in storage by then.
    """
    report_rows = []
    with scratch_scope(spark) as scratch_dir:
        scratch_path = HadoopPath(spark, scratch_dir)
        warehouse = clone_warehouse(
            spark, data_dir, TableStore.temporary(spark, retention)
        )
        for cycle in range(1, cycles + 1):
            if cycle == 2:
                with scratch_scope(spark):
                    merge_deliveries(warehouse, read_table(spark, data_dir, DELIVERIES))
            totals = compute_control_totals(spark, build_models(warehouse)).collect()
            row_counts, storage_usage = count_stored_model_rows(warehouse), (
                scratch_path.file_count(),
                scratch_path.size(),
            )
            report_rows += [
                (cycle, *total, row_counts[total.model], *storage_usage)
                for total in totals
            ]
    return literal_frame(spark, report_rows, _RETENTION_SCHEMA)
