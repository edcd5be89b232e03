"""SparkSession configuration tuned for these jobs. None of the settings affects results."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions aggressively, even if that adds a shuffle downstream.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A run compiles several hundred generated classes; cache them so the next run can reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of each expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the session. Master, memory and `spark.checkpoint.dir` are the cluster's."""
    builder = SparkSession.builder.appName("conferente")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SharedSettings:
    """Thread-safe, reference-counted `changed_settings`, restored when the last block exits."""

    def __init__(self, settings: Mapping[str, str]):
        self._settings = settings
        self._lock = Lock()
        self._blocks: Counter[SparkSession] = Counter()
        self._changes: dict[SparkSession, ExitStack] = {}

    @contextmanager
    def applied_to(self, spark: SparkSession) -> Iterator[None]:
        with self._lock:
            if not self._blocks[spark]:
                self._changes[spark] = ExitStack()
                self._changes[spark].enter_context(
                    changed_settings(spark, self._settings)
                )
            self._blocks[spark] += 1
        try:
            yield
        finally:
            with self._lock:
                self._blocks[spark] -= 1
                if not self._blocks[spark]:
                    del self._blocks[spark]
                    self._changes.pop(spark).close()
