"""Run streaming queries that write to a table store with exactly-once semantics."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from conferente.runtime.filesystem import HadoopPath
from conferente.runtime.scratch import materialize, scratch_scope
from conferente.runtime.session import changed_settings
from conferente.schemas import Table
from conferente.sources.store import Snapshot, TableStore
from conferente.sources.tables import stream_table, table_path

# There is no watermark, since late rows must not be dropped, so state is unbounded. These defaults
# keep it off-heap and make checkpoints incremental. Existing session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost a read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_start_lock = Lock()


def start_stream(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    apply_batch: Callable[[Snapshot, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Apply each micro-batch of new or updated rows to the store in one transaction.

    The commit records the batch id, so a batch that Spark replays after a crash is skipped.
    The checkpoint lives in the store's directory, which keeps the two in sync. With an `interval`
    such as '1 minute' the query runs until stopped; otherwise it processes the available data
    and terminates.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark), store.transaction() as txn:
            # Even a skipped batch is computed, since that is what advances the stream's state.
            batch_df = materialize(batch_df, store.spark)
            if batch_id > txn.progress.get(name, -1):
                apply_batch(txn, batch_df)
                txn.progress[name] = batch_id

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .option("checkpointLocation", f"{store.root}/_checkpoints/{name}")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    spark = stream_df.sparkSession
    # A query copies the session's settings at startup, so they can be restored right after.
    with _start_lock:
        missing_settings = {
            k: value
            for k, value in STATE_SETTINGS.items()
            if not spark.conf.get(k, None)
        }
        with changed_settings(spark, missing_settings):
            return writer.start()


def process_available_data(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None,
    start_query: Callable[..., StreamingQuery],
    *source_tables: Table,
) -> Snapshot:
    """Process all data currently in the source tables and return the resulting snapshot.

    Resumes from the checkpoint in `store`, or uses a temporary store if none is given.
    """
    for path in (table_path(data_dir, table) for table in source_tables):
        if not HadoopPath(spark, path).exists():
            raise FileNotFoundError(path)
    store = store or TableStore.temporary(spark)
    start_query(
        *(stream_table(spark, data_dir, table) for table in source_tables), store
    ).awaitTermination()
    return store.snapshot()
