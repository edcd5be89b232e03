"""Detect files that repeatedly fail to load, using the feed of load attempts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when
from pyspark.sql.streaming import StreamingQuery

from conferente.operators.ordering import with_window_columns, running_sum
from conferente.plans.merge import ATTEMPT_ORDER
from conferente.runtime.concurrency import run_in_parallel
from conferente.runtime.scratch import materialize
from conferente.schemas import ATTEMPTS, ERROR, Table
from conferente.sources.store import Snapshot, TableStore
from conferente.streaming.history import hash_bucket, build_range_filter
from conferente.streaming.runner import process_available_data, start_stream

# The initial attempt plus two retries.
MIN_FAILURES = 3

ATTEMPT_HISTORY = Table(
    "load_attempts", {**ATTEMPTS.columns, "bucket": "bigint"}, sorted_by="bucket"
)
MIN_STREAK_FAILURES = Table(
    "failure_streaks",
    {
        "arquivo": "string",
        "first_attempt": "bigint",
        "failures": "bigint",
        "started_at": "timestamp",
        "last_failed_at": "timestamp",
        "last_details": "string",
        "recovered_at": "timestamp",
    },
    key=("arquivo",),
)


def find_failure_streaks(attempts: DataFrame) -> DataFrame:
    """Find each file's runs of at least `MIN_FAILURES` consecutive errors.

    `attempts` must already be deduplicated.
    """
    is_failure = col("status") == ERROR
    ends_streak = (~is_failure).cast("int")
    windowed_df = with_window_columns(
        attempts, ["arquivo"], ATTEMPT_ORDER, ended=running_sum(ends_streak)
    )
    # Gaps and islands: a run of errors and the attempt that ends it share the same count of
    # preceding non-errors.
    streak_id = (windowed_df.ended - ends_streak).alias("streak")
    failure = when(is_failure, struct(*ATTEMPT_ORDER, "detalhes"))
    first_failure = F.min(failure)
    last_failure = F.max(failure)
    return (
        windowed_df.groupBy("arquivo", streak_id)
        .agg(
            first_failure["registro_id"].alias("first_attempt"),
            count_if(is_failure).alias("failures"),
            first_failure["processado_em"].alias("started_at"),
            last_failure["processado_em"].alias("last_failed_at"),
            last_failure["detalhes"].alias("last_details"),
            F.max(when(~is_failure, col("processado_em"))).alias("recovered_at"),
        )
        .filter(col("failures") >= MIN_FAILURES)
        .drop("streak")
    )


def start_failure_watch(
    attempts: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains the failure streak table, `MIN_STREAK_FAILURES`.

    A late-arriving success can split any earlier streak, so attempts are stored in a table rather
    than in a single state value. Each micro-batch recomputes streaks only for the affected files.
    """

    def upsert_batch(txn: Snapshot, batch_df: DataFrame) -> None:
        affected_files = materialize(batch_df.select("arquivo").distinct())
        history_df = txn.read(ATTEMPT_HISTORY, matching=affected_files).filter(
            build_range_filter(batch_df, "bucket")
        )
        run_in_parallel(
            txn.spark,
            lambda: txn.upsert(
                MIN_STREAK_FAILURES,
                find_failure_streaks(history_df.unionByName(batch_df)),
                affected_files,
            ),
            lambda: txn.append(ATTEMPT_HISTORY, batch_df),
        )

    deduplicated_df = attempts.dropDuplicates(["registro_id"]).withColumn(
        "bucket", hash_bucket("arquivo")
    )
    return start_stream(
        deduplicated_df, store, MIN_STREAK_FAILURES.name, upsert_batch, interval
    )


def stream_failing_files(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Return the failure streaks that exhausted the retries, with their recovery time if any."""
    return process_available_data(
        spark, data_dir, store, start_failure_watch, ATTEMPTS
    ).read(MIN_STREAK_FAILURES)
