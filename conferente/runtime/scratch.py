"""Intermediate tables in the cluster's shared folder, `spark.checkpoint.dir`.

A written table outlives any executor, cuts the lineage, can be read column by column, and tells
the optimizer its true size before a join strategy is chosen.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from conferente.runtime.filesystem import UniqueFolder

_run_folders: dict[str, str] = {}
_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write a DataFrame to Parquet and read it back, by default in its own session."""
    spark = spark or frame.sparkSession
    path = scratch_path(spark, "table")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_measured(
    frame: DataFrame, only: Column | None = None, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute the `measures` aggregates in the same pass.

    `only` filters the rows that are written; the aggregates always cover all input rows.
    """
    observation = Observation()
    observed_df = frame.observe(
        observation, *(expr.alias(name) for name, expr in measures.items())
    )
    return (
        materialize(observed_df if only is None else observed_df.filter(only)),
        observation.get,
    )


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, deleted when the enclosing `scratch_scope` or the application ends."""
    return f"{_get_scratch_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[str]:
    """Yield the directory for intermediate tables created in the block, and delete it on exit."""
    folder = UniqueFolder(spark, _get_scratch_folder(spark), "scope")
    token = _current_scope.set(folder.uri)
    try:
        yield folder.uri
    finally:
        _current_scope.reset(token)
        folder.remove()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    If none is configured, local mode falls back to the temp directory; other modes raise an error.
    """
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder
    if sc.master.split("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def _get_scratch_folder(spark: SparkSession) -> str:
    if scope_folder := _current_scope.get():
        return scope_folder
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _run_folders:
        folder = UniqueFolder(spark, shared_folder, "conferente")
        folder.remove_at_exit()
        _run_folders[shared_folder] = folder.uri
    return _run_folders[shared_folder]
