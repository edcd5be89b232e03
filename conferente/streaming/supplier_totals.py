"""Incremental supplier totals: a new invoice version retracts the previous one's contribution."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, size, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from conferente.functions.classification import is_production
from conferente.functions.money import from_cents
from conferente.functions.taxes import TAXES
from conferente.operators.versions import get_latest_per_key, with_stored_version
from conferente.runtime.frames import union_all
from conferente.runtime.scratch import materialize
from conferente.schemas import DELIVERIES, INVOICE_KEY, Table
from conferente.sources.deliveries import DELIVERY_ORDER, is_loadable
from conferente.sources.invoices import count_inconsistent_items, sum_item_cents
from conferente.sources.store import Snapshot, TableStore
from conferente.streaming.runner import process_available_data, start_stream

# Decimal, so that retractions leave no rounding error, whatever the magnitude or precision.
_CENTS_TYPE = "decimal(38, 6)"
# Amounts of this many cents or more could overflow a decimal sum. They are stored as doubles
# instead, and their sum per supplier is recomputed rather than adjusted by retraction.
_OVERFLOW_THRESHOLD = 1e20
_OVERFLOW_COLUMNS = {
    "goods_cents": "outsized_goods_cents",
    "tax_cents": "outsized_tax_cents",
}
_MEASURES = {
    "qtd_notas": "bigint",
    "qtd_itens": "bigint",
    "goods_cents": _CENTS_TYPE,
    "tax_cents": _CENTS_TYPE,
    "itens_inconsistentes": "bigint",
}
SUPPLIER_TOTALS = Table(
    "live_supplier_totals",
    {
        "emit_cnpj": "string",
        **_MEASURES,
        **dict.fromkeys(_OVERFLOW_COLUMNS.values(), "double"),
    },
    key=("emit_cnpj",),
    nullable_key=True,
)
# The contribution of each invoice's current version to its supplier's totals; zeros if ineligible.
CONTRIBUTIONS = Table(
    "live_supplier_contributions",
    {
        INVOICE_KEY: "string",
        "recebido_em": "timestamp",
        "entrega_id": "bigint",
        **SUPPLIER_TOTALS.columns,
    },
    key=(INVOICE_KEY,),
)


def start_supplier_totals(
    deliveries: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain `SUPPLIER_TOTALS`, aggregated over the current production invoices with items."""
    is_eligible = is_production() & (size("itens") > 0)
    measures = {
        "qtd_notas": lit(1),
        "qtd_itens": size("itens"),
        "goods_cents": sum_item_cents("valor_produto"),
        "tax_cents": sum_item_cents(*(f"{tax}_valor_declarado" for tax in TAXES)),
        "itens_inconsistentes": count_inconsistent_items(),
    }
    eligible_measures = {
        name: zeroifnull(when(is_eligible, value)) for name, value in measures.items()
    }
    contributions = deliveries.filter(is_loadable()).withColumns(eligible_measures)
    for amount_col, overflow_col in _OVERFLOW_COLUMNS.items():
        amount = col(amount_col)
        is_in_range = F.abs(amount_col) < _OVERFLOW_THRESHOLD
        split_cols = {
            amount_col: when(is_in_range, amount).otherwise(0),
            overflow_col: when(~is_in_range, amount),
        }
        contributions = contributions.withColumns(split_cols)
    contributions = contributions.select(
        *(col(c).cast(dtype) for c, dtype in CONTRIBUTIONS.columns.items())
    )
    return start_stream(
        contributions, store, SUPPLIER_TOTALS.name, _apply_contributions, interval
    )


def _apply_contributions(draft: Snapshot, offered: DataFrame) -> None:
    latest_df = get_latest_per_key(offered, INVOICE_KEY, DELIVERY_ORDER)
    existing_df = draft.read(
        CONTRIBUTIONS, matching=offered.select(INVOICE_KEY).distinct()
    )
    compared_df = with_stored_version(
        latest_df, existing_df, INVOICE_KEY, DELIVERY_ORDER
    )
    updates_df = materialize(compared_df.filter("is_newer"))
    retractions = updates_df.filter(updates_df.stored.isNotNull()).select(
        "stored.emit_cnpj",
        *((-updates_df.stored[name]).alias(name) for name in _MEASURES),
    )
    deltas = updates_df.select("emit_cnpj", *_MEASURES).unionByName(retractions)
    affected_suppliers = deltas.select("emit_cnpj").distinct()
    draft.upsert(CONTRIBUTIONS, updates_df)
    # Parquet null counts let this scan skip every file without an overflow amount.
    has_overflow = " OR ".join(
        f"{name} IS NOT NULL" for name in _OVERFLOW_COLUMNS.values()
    )
    overflow_df = (
        draft.read(CONTRIBUTIONS)
        .filter(has_overflow)
        .select("emit_cnpj", *_OVERFLOW_COLUMNS.values())
    )
    base_totals = union_all(
        [draft.read(SUPPLIER_TOTALS).drop(*_OVERFLOW_COLUMNS.values()), overflow_df]
    )
    base_totals = base_totals.join(
        affected_suppliers.toDF("touched"), expr("emit_cnpj <=> touched"), "left_semi"
    )
    totals = (
        union_all([base_totals, deltas])
        .groupBy("emit_cnpj")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (*_MEASURES, *_OVERFLOW_COLUMNS.values())
            )
        )
    )
    draft.upsert(
        SUPPLIER_TOTALS, totals.filter("qtd_notas > 0"), keys=affected_suppliers
    )


def read_live_supplier_totals(snapshot: Snapshot) -> DataFrame:
    """Return the supplier totals as of the snapshot, with amounts in reais."""

    def to_reais(cents_col: str) -> Column:
        return from_cents(
            col(cents_col).cast("double") + zeroifnull(_OVERFLOW_COLUMNS[cents_col])
        )

    return snapshot.read(SUPPLIER_TOTALS).select(
        "emit_cnpj",
        "qtd_notas",
        "qtd_itens",
        to_reais("goods_cents").alias("total_mercadorias"),
        to_reais("tax_cents").alias("total_impostos"),
        "itens_inconsistentes",
    )


def stream_supplier_totals(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Process the feed and return each supplier's invoice, goods and tax totals."""
    snapshot = process_available_data(
        spark, data_dir, store, start_supplier_totals, DELIVERIES
    )
    return read_live_supplier_totals(snapshot)
