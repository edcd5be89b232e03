"""Stream-stream join of invoice items with their headers.

Spark's outer stream-stream join needs a watermark, which drops late rows and delays the last
unmatched items until newer data arrives. This join keeps its state in tables instead. An item stays
pending, and is reported as unmatched, until a header arrives that was loaded within 30 minutes of
it. Each micro-batch therefore only reads history from its own and adjacent 30-minute time slots.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from conferente.runtime.concurrency import run_in_parallel
from conferente.runtime.frames import union_all
from conferente.runtime.scratch import materialize
from conferente.schemas import HEADERS, ITEMS, INVOICE_KEY, LOADED_AT, Table
from conferente.sources.store import Snapshot, TableStore
from conferente.streaming.history import (
    SLOT_MICROSECONDS,
    build_range_filter,
    time_slot,
)
from conferente.streaming.runner import process_available_data, start_stream

_ITEM_COLUMNS = {
    "id": "bigint",
    INVOICE_KEY: "string",
    "num_item": "int",
    "valor_produto": "double",
}
_HEADER_COLUMNS = {
    "emit_cnpj": "string",
    "data_emissao": "string",
    "ambiente": "string",
}
_TIME_COLUMNS = {LOADED_AT: "timestamp", "slot": "bigint"}
FINALIZED_ITEMS = Table(
    "enriched_items", {**_ITEM_COLUMNS, "matched": "boolean", **_HEADER_COLUMNS}
)
PENDING_ITEMS = Table(
    "items_awaiting_header",
    {**_ITEM_COLUMNS, **_TIME_COLUMNS},
    ("id",),
    sorted_by="slot",
)
SEEN_HEADERS = Table(
    "headers_seen",
    {INVOICE_KEY: "string", **_HEADER_COLUMNS, **_TIME_COLUMNS},
    sorted_by="slot",
)


def start_enrichment(
    items: DataFrame, headers: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that joins each item to its header if loaded within 30 minutes of it."""
    combined_df = union_all(
        [
            items.select(*_ITEM_COLUMNS, LOADED_AT),
            headers.select(INVOICE_KEY, *_HEADER_COLUMNS, LOADED_AT),
        ]
    )
    combined_df = combined_df.withColumn("slot", time_slot(LOADED_AT))
    return start_stream(
        combined_df, store, FINALIZED_ITEMS.name, _apply_enrichment_batch, interval
    )


def _apply_enrichment_batch(draft: Snapshot, arrived: DataFrame) -> None:
    new_headers = arrived.filter(arrived.id.isNull()).select(*SEEN_HEADERS.columns)
    new_items = arrived.filter(arrived.id.isNotNull()).select(*PENDING_ITEMS.columns)

    def read_join_candidates(table: Table, probe_df: DataFrame) -> DataFrame:
        state_df = draft.read(table, matching=probe_df.select(INVOICE_KEY).distinct())
        return state_df.filter(build_range_filter(probe_df, "slot", reach=1))

    headers = read_join_candidates(SEEN_HEADERS, new_items).union(new_headers)
    headers = headers.drop("slot").withColumnRenamed(LOADED_AT, "header_time")
    time_diff_micros = F.abs(unix_micros(LOADED_AT) - unix_micros("header_time"))
    pending_items = read_join_candidates(PENDING_ITEMS, new_headers).withColumn(
        "waited", lit(True)
    )
    items = union_all([pending_items, new_items])
    matched_df = materialize(
        items.join(headers, INVOICE_KEY).filter(time_diff_micros <= SLOT_MICROSECONDS)
    )
    unmatched_df = new_items.join(matched_df, "id", "left_anti")
    run_in_parallel(
        draft.spark,
        lambda: draft.append(
            FINALIZED_ITEMS, matched_df.withColumn("matched", lit(True))
        ),
        lambda: draft.upsert(
            PENDING_ITEMS, unmatched_df, keys=matched_df.filter("waited")
        ),
        lambda: draft.append(SEEN_HEADERS, new_headers),
    )


def read_enriched_items(snapshot: Snapshot) -> DataFrame:
    """Return one row per item, matched or pending, as of the snapshot."""
    pending_items = snapshot.read(PENDING_ITEMS).select(
        *_ITEM_COLUMNS, lit(False).alias("matched")
    )
    return union_all([snapshot.read(FINALIZED_ITEMS), pending_items])


def stream_item_header_join(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Process the available data and return each item with its header, or flagged as unmatched."""
    snapshot = process_available_data(
        spark, data_dir, store, start_enrichment, ITEMS, HEADERS
    )
    return read_enriched_items(snapshot)
