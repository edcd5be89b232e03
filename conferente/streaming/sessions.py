"""Sessionize each issuer's deliveries using a 30-minute inactivity gap.

Spark's `session_window` needs a watermark, can't count distinct invoices, and sorts all of an
issuer's deliveries in one task. Instead, time is bucketed into slots as long as the gap. Deliveries
in the same slot always share a session, so sessions are built by merging slots (at most 48 per
issuer per day). Only the sessions affected by a micro-batch are re-aggregated.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from conferente.operators.joins import join_skewed_groups
from conferente.runtime.concurrency import run_in_parallel
from conferente.runtime.scratch import materialize
from conferente.schemas import DELIVERIES, INVOICE_KEY, Table
from conferente.sources.deliveries import is_loadable
from conferente.sources.store import Snapshot, TableStore
from conferente.streaming.history import (
    SLOT_MICROSECONDS,
    build_range_filter,
    time_slot,
)
from conferente.streaming.runner import process_available_data, start_stream

SESSIONS = Table(
    "upload_sessions",
    {
        "emit_cnpj": "string",
        "session_start": "timestamp",
        "session_end": "timestamp",
        "deliveries": "bigint",
        "invoices": "bigint",
        "rejected": "bigint",
    },
    key=("emit_cnpj", "session_start"),
)
UPLOADS = Table(
    "uploads",
    {
        "emit_cnpj": "string",
        "recebido_em": "timestamp",
        INVOICE_KEY: "string",
        "loadable": "boolean",
    }
    | {"slot": "bigint"},
    sorted_by="slot",
)


def start_sessions(
    deliveries: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain `SESSIONS`. A late delivery can extend a session or merge two sessions."""
    uploads = (
        deliveries.filter(col("emit_cnpj").isNotNull())
        .withColumns({"loadable": is_loadable(), "slot": time_slot("recebido_em")})
        .select("entrega_id", *UPLOADS.columns)
        .dropDuplicates(["entrega_id"])
        .drop("entrega_id")
    )
    return start_stream(uploads, store, SESSIONS.name, _apply_uploads, interval)


def _apply_uploads(draft: Snapshot, arrived: DataFrame) -> None:
    issuers = arrived.select("emit_cnpj").distinct()
    spans = materialize(
        _find_affected_spans(arrived, draft.read(SESSIONS, matching=issuers))
    )
    covered_slots = sequence(time_slot("session_start"), time_slot("session_end"))
    slots = (
        spans.withColumn("slot", explode(covered_slots))
        .groupBy("emit_cnpj", "slot", "session")
        .agg(F.sum("deliveries").alias("at_most"))
    )
    history_df = draft.read(UPLOADS, matching=slots.select("emit_cnpj", "slot"))
    uploads = history_df.filter(build_range_filter(slots, "slot")).unionByName(arrived)
    run_in_parallel(
        draft.spark,
        lambda: draft.upsert(SESSIONS, _aggregate_sessions(uploads, slots), keys=spans),
        lambda: draft.append(UPLOADS, arrived),
    )


def _find_affected_spans(arrived: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the new slots and the stored sessions they merge with, with the merged `session` start."""
    new_spans = arrived.groupBy("emit_cnpj", "slot").agg(
        F.min("recebido_em").alias("session_start"),
        F.max("recebido_em").alias("session_end"),
        count("*").alias("deliveries"),
    )
    span_cols = ["emit_cnpj", "session_start", "session_end", "deliveries"]
    existing_spans = sessions.select(*span_cols, lit(False))
    spans = new_spans.select(*span_cols, lit(True).alias("is_new")).union(
        existing_spans
    )

    issuer_window = Window.partitionBy("emit_cnpj").orderBy("session_start", "is_new")
    max_previous_end = F.max("session_end").over(
        issuer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = (
        unix_micros("session_start") - unix_micros(max_previous_end)
        <= SLOT_MICROSECONDS
    )
    new_session_start = when(is_within_gap, None).otherwise(col("session_start"))
    return (
        spans.withColumn("opened_at", new_session_start)
        .withColumn("session", F.max("opened_at").over(issuer_window))
        .withColumn(
            "touched", F.max("is_new").over(Window.partitionBy("emit_cnpj", "session"))
        )
        .filter("touched")
        .select(*span_cols, "session")
    )


def _aggregate_sessions(uploads: DataFrame, slots: DataFrame) -> DataFrame:
    return (
        join_skewed_groups(uploads, slots, ["emit_cnpj", "slot"], size="at_most")
        .groupBy("emit_cnpj", col("session").alias("session_start"))
        .agg(
            F.max("recebido_em").alias("session_end"),
            count("*").alias("deliveries"),
            count_distinct(INVOICE_KEY).alias("invoices"),
            count_if(~col("loadable")).alias("rejected"),
        )
    )


def stream_upload_sessions(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Process the feed and return each issuer's upload sessions, with invoice and reject counts."""
    return process_available_data(
        spark, data_dir, store, start_sessions, DELIVERIES
    ).read(SESSIONS)
