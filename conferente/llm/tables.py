"""Read input tables from a data directory and materialize intermediate text tables."""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, zeroifnull

from conferente.runtime.filesystem import HadoopPath
from conferente.runtime.scratch import materialize_measured
from conferente.runtime.session import changed_settings

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, toxic int"
BENCHMARK_SCHEMA = "item_id long, text string"

# Spark can't split a Parquet row group across tasks, and a row group may be this large.
_ROW_GROUP_BYTES = 64 * 2**20

_COMPACT_WRITE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `documents`, repartitioning it if it is a single file too small to split."""
    path = f"{data_dir}/documents.parquet"
    documents = spark.read.schema(DOCUMENTS_SCHEMA).parquet(path)
    if (
        len(documents.inputFiles()) == 1
        and HadoopPath(spark, path).size() < _ROW_GROUP_BYTES
    ):
        return documents.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return documents


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `toxic` labels (0 or 1), which cover a subset of the documents."""
    return spark.read.schema(LABELS_SCHEMA).parquet(f"{data_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training data."""
    return spark.read.schema(BENCHMARK_SCHEMA).parquet(f"{data_dir}/benchmark.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings to search, preserving their stored precision (float or double)."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", "embedding"
    )


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` as a compressed table in the shared directory and return it with metrics.

    The metrics always include the row count as `rows`. Aggregates over no rows are zero.
    """
    metrics = {name: zeroifnull(metric) for name, metric in metrics.items()}
    with changed_settings(df.sparkSession, _COMPACT_WRITE_CONF):
        return materialize_measured(df, rows=count("*"), **metrics)


def compute_num_chunks(total: int, chunk_size: int) -> int:
    """Return `total / chunk_size` rounded up, with a minimum of one."""
    return max(1, -(-total // chunk_size))


def compute_num_tasks(df: DataFrame, total: int, task_size: int) -> int:
    """Like `compute_num_chunks`, but at least two per core, as work isn't proportional to bytes."""
    return max(
        2 * df.sparkSession.sparkContext.defaultParallelism,
        compute_num_chunks(total, task_size),
    )
