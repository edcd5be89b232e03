"""Expose the warehouse tables and built models as temporary views for Spark SQL."""

from pyspark.sql import DataFrame, SparkSession

from conferente.models.catalog import MODELS
from conferente.plans.build import build_models
from conferente.schemas import QUARANTINE, WAREHOUSE_TABLES
from conferente.sources.store import Snapshot, TableStore
from conferente.sources.warehouse import clone_warehouse

SUPPLIER_REVIEW_SQL = """
WITH reviews AS (
    SELECT
        header.emit_cnpj,
        header.emit_nome,
        count(*) AS alerts,
        count_if(severidade = 'ALTA') AS severe,
        min(struct(prioridade, chave_acesso, arquivo_origem)) AS first
    FROM gold_alerts JOIN nfe_cabecalho AS header USING (chave_acesso)
    GROUP BY ALL
)
SELECT
    ranking_volume, supplier.emit_cnpj, supplier.emit_nome, total_mercadorias,
    zeroifnull(alerts) AS qtd_alertas,
    zeroifnull(severe) AS qtd_alta,
    first.prioridade AS first_prioridade, first.chave_acesso, first.arquivo_origem
FROM gold_supplier_taxes AS supplier
LEFT JOIN reviews
    ON supplier.emit_cnpj <=> reviews.emit_cnpj AND supplier.emit_nome <=> reviews.emit_nome
"""


def register_views(snapshot: Snapshot) -> None:
    """Register a temporary view for each table in the snapshot and drop views of missing tables."""
    for table in (*WAREHOUSE_TABLES, QUARANTINE, *(model.table for model in MODELS)):
        if snapshot.has(table):
            snapshot.read(table).createOrReplaceTempView(table.name)
        else:
            snapshot.spark.catalog.dropTempView(table.name)


def query_warehouse(spark: SparkSession, warehouse: str, query: str) -> DataFrame:
    """Run a SQL query against the warehouse's latest commit. Models reflect their last build."""
    register_views(TableStore(spark, warehouse).snapshot())
    return spark.sql(query)


def sql_on_built_tables(
    spark: SparkSession, data_dir: str, query: str = SUPPLIER_REVIEW_SQL
) -> DataFrame:
    """Build and query a warehouse clone; by default, list each supplier's top-priority alert."""
    warehouse = clone_warehouse(spark, data_dir)
    build_models(warehouse)
    return query_warehouse(spark, warehouse.root, query)
