"""Definitions of the six derived tables and how each is written and read back."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, desc_nulls_last, lit

from conferente.functions.taxes import severity_rank
from conferente.schemas import INVOICE_KEY, Table
from conferente.sources.store import Snapshot, TableStore


@dataclass(frozen=True)
class Model:
    """A derived table.

    `subject` is the key column identifying the entity a row describes, `control` is the amount
    column summed as a control total during a build, `stamp` is the build timestamp column, and
    `order` is the sort order of the returned rows and of the rows within each file.
    """

    name: str
    subject: str
    control: str
    stamp: str | None
    order: Callable[[], list[Column]] | None = None

    @property
    def table(self) -> Table:
        return Table(self.name, key=(self.subject,))

    def write(
        self,
        snapshot: Snapshot,
        df: DataFrame,
        built_at: datetime,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Overwrite the table, or upsert only the given `keys`, and return the full table."""
        if self.order:
            df = df.sortWithinPartitions(*self.order())
        if keys is None:
            snapshot.replace(self.table, self.stamped(df, built_at))
        else:
            snapshot.upsert(self.table, self.stamped(df, built_at), keys=keys)
        return snapshot.read(self.table)

    def publish(self, df: DataFrame, store: TableStore | None = None) -> DataFrame:
        """Write this table in its own transaction and return it without the build timestamp.

        Uses a temporary store by default.
        """
        with (store or TableStore.temporary(df.sparkSession)).transaction() as snapshot:
            written_df = self.write(snapshot, df, datetime.now(UTC))
        return self.in_order(written_df.select(*df.columns))

    def stamped(self, df: DataFrame, built_at: datetime) -> DataFrame:
        """Add the build timestamp column, if this model defines one."""
        return df.withColumn(self.stamp, lit(built_at)) if self.stamp else df

    def in_order(self, df: DataFrame) -> DataFrame:
        """Apply the model's sort order, since Parquet reads don't preserve order across files."""
        return df.orderBy(*self.order()) if self.order else df


SILVER_ITEMS = Model("silver_items", INVOICE_KEY, "valor_produto", "processado_em")
SILVER_INVOICES = Model(
    "silver_invoices", INVOICE_KEY, "total_produtos", "processado_em"
)
GOLD_SUPPLIER_TAXES = Model(
    "gold_supplier_taxes",
    subject="emit_cnpj",
    control="total_mercadorias",
    stamp="atualizado_em",
    order=lambda: [asc("ranking_volume")],
)
GOLD_ALERTS = Model(
    "gold_alerts",
    subject=INVOICE_KEY,
    control="valor_produto",
    stamp="atualizado_em",
    order=lambda: [severity_rank(), asc("prioridade")],
)
GOLD_MONTHLY_TREND = Model(
    "gold_monthly_trend",
    subject="ano_mes",
    control="total_mercadorias",
    stamp=None,
    order=lambda: [asc_nulls_last("ano_mes")],
)
GOLD_CFOP_PROFILE = Model(
    "gold_cfop_profile",
    subject="cfop",
    control="valor_total",
    stamp="atualizado_em",
    order=lambda: [desc_nulls_last("valor_total"), asc_nulls_last("cfop")],
)

GOLD_MODELS = (GOLD_SUPPLIER_TAXES, GOLD_ALERTS, GOLD_MONTHLY_TREND, GOLD_CFOP_PROFILE)
MODELS = (SILVER_ITEMS, SILVER_INVOICES, *GOLD_MODELS)
