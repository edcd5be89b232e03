"""Live alerts and windowed metrics from the delivery feed.

Spark's state store deduplicates resent deliveries and holds the running aggregates. Each
micro-batch writes only new or updated rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    size,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from conferente.functions.classification import is_production
from conferente.functions.dates import issue_day, utc_date
from conferente.functions.money import from_cents
from conferente.functions.taxes import with_tax_checks
from conferente.models.gold import find_alerts
from conferente.schemas import DELIVERIES, INVOICE_KEY, Table
from conferente.sources.deliveries import is_loadable
from conferente.sources.invoices import (
    explode_items,
    count_inconsistent_items,
    sum_item_cents,
)
from conferente.sources.store import Snapshot, TableStore
from conferente.streaming.runner import process_available_data, start_stream

LIVE_ALERTS = Table(
    "live_alerts",
    {
        "entrega_id": "bigint",
        "num_item": "int",
        INVOICE_KEY: "string",
        "emit_cnpj": "string",
        "recebido_em": "timestamp",
        "severidade": "string",
        "divergencia_total_abs": "double",
        "descricao_problema": "string",
    },
)
INTAKE_METRICS = Table(
    "half_hour_intake",
    {
        "window_start": "timestamp",
        "deliveries": "bigint",
        "rejected": "bigint",
        "late_invoices": "bigint",
        "qtd_itens": "bigint",
        "valor_total": "double",
    },
    key=("window_start",),
)
SPIKES = Table(
    "inconsistency_spikes",
    {
        "emit_cnpj": "string",
        "window_start": "timestamp",
        "deliveries": "bigint",
        "inconsistent": "bigint",
    },
    key=("emit_cnpj", "window_start"),
)

# An invoice is late when it is received more than this many days after it was issued.
LATE_AFTER_DAYS = 7
# A window is a spike when its inconsistent deliveries reach both this count and this share.
SPIKE_MIN_DELIVERIES = 2
SPIKE_MIN_SHARE = 0.5


def start_alerts(
    deliveries: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Append an alert to `LIVE_ALERTS` for every inconsistent item of a production delivery."""
    # Filter before deduplicating, so the state only holds the ids of deliveries with alerts.
    inconsistent_df = deliveries.filter(
        is_loadable() & is_production() & (count_inconsistent_items() > 0)
    )
    items = explode_items(
        inconsistent_df.dropDuplicates(["entrega_id"]),
        "entrega_id",
        INVOICE_KEY,
        "emit_cnpj",
        "recebido_em",
    )
    alerts = find_alerts(with_tax_checks(items)).select(*LIVE_ALERTS.columns)

    def append_batch(txn: Snapshot, new_alerts: DataFrame) -> None:
        txn.append(LIVE_ALERTS, new_alerts)

    return start_stream(alerts, store, LIVE_ALERTS.name, append_batch, interval)


def start_intake(
    deliveries: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain `INTAKE_METRICS`: received and loadable volume per 30-minute tumbling window."""
    is_late = datediff(utc_date("recebido_em"), issue_day()) > LATE_AFTER_DAYS
    delivery_metrics = deliveries.withColumn("loadable", is_loadable())
    delivery_metrics = delivery_metrics.select(
        "entrega_id",
        "recebido_em",
        "loadable",
        (delivery_metrics.loadable & is_late).alias("late"),
        when(delivery_metrics.loadable, size("itens")).otherwise(0).alias("lines"),
        when(delivery_metrics.loadable, sum_item_cents("valor_produto"))
        .otherwise(0)
        .alias("cents"),
    )
    window_metrics = (
        delivery_metrics.dropDuplicates(["entrega_id"])
        .groupBy(window("recebido_em", "30 minutes"))
        .agg(
            count("*").alias("deliveries"),
            count_if(~delivery_metrics.loadable).alias("rejected"),
            count_if("late").alias("late_invoices"),
            F.sum("lines").alias("qtd_itens"),
            from_cents(F.sum("cents")).alias("valor_total"),
        )
        .withColumn("window_start", col("window.start"))
    )

    def upsert_batch(txn: Snapshot, batch_df: DataFrame) -> None:
        txn.upsert(INTAKE_METRICS, batch_df)

    return start_stream(
        window_metrics, store, INTAKE_METRICS.name, upsert_batch, interval
    )


def start_spike_watch(
    deliveries: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain `SPIKES`: inconsistency spikes per supplier, in 24-hour windows sliding by 6 hours."""
    window_metrics = (
        deliveries.filter(
            is_loadable() & is_production() & col("emit_cnpj").isNotNull()
        )
        .select(
            "entrega_id",
            "emit_cnpj",
            "recebido_em",
            count_inconsistent_items().alias("flagged"),
        )
        .dropDuplicates(["entrega_id"])
        .groupBy("emit_cnpj", window("recebido_em", "24 hours", "6 hours"))
        .agg(
            count("*").alias("deliveries"),
            count_if(col("flagged") > 0).alias("inconsistent"),
        )
        .withColumn("window_start", col("window.start"))
    )
    spike_threshold = greatest(
        lit(SPIKE_MIN_DELIVERIES), col("deliveries") * SPIKE_MIN_SHARE
    )

    def upsert_batch(txn: Snapshot, batch_df: DataFrame) -> None:
        # Late-arriving consistent deliveries can put a window below the threshold, deleting its row.
        txn.upsert(
            SPIKES,
            batch_df.filter(batch_df.inconsistent >= spike_threshold),
            keys=batch_df,
        )

    return start_stream(window_metrics, store, SPIKES.name, upsert_batch, interval)


def stream_alerts(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Process the feed and return its deduplicated alerts, for every version of an invoice."""
    return process_available_data(
        spark, data_dir, store, start_alerts, DELIVERIES
    ).read(LIVE_ALERTS)


def stream_half_hour_intake(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Return deliveries, rejects, late invoices, items and value per 30-minute window."""
    return process_available_data(
        spark, data_dir, store, start_intake, DELIVERIES
    ).read(INTAKE_METRICS)


def stream_inconsistency_spikes(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Return the windows where a supplier's inconsistencies spiked, e.g. after a bad release."""
    return process_available_data(
        spark, data_dir, store, start_spike_watch, DELIVERIES
    ).read(SPIKES)
