"""Approximate analytics using sketches and sampling, where exact results are too expensive."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    substring,
    when,
    xxhash64,
)

from conferente.functions.dates import issue_month
from conferente.functions.taxes import HIGH, LOW, MEDIUM, with_tax_checks
from conferente.models.gold import ALERT_TIEBREAKERS, find_alerts, with_priority
from conferente.models.silver import join_production_headers, with_labels
from conferente.operators.ordering import group_size, with_window_columns, row_number
from conferente.schemas import HEADERS, ITEMS, INVOICE_KEY, Table
from conferente.sources.store import TableStore
from conferente.sources.tables import read_tables

MONTHLY_SKETCHES = Table("monthly_activity_sketches")
# Maps each counted entity to its identifier column.
ACTIVE_ENTITY_COLUMNS = {
    "suppliers": "emit_cnpj",
    "recipients": "dest_cnpj",
    "products": "codigo_produto",
}
# 2^14 HyperLogLog registers: at most 16 KiB per sketch, and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# For each severity, one in N alerts is sampled for manual review.
SAMPLING_INTERVALS = {HIGH: 1, MEDIUM: 5, LOW: 20}


def build_monthly_sketches(items: DataFrame, headers: DataFrame) -> DataFrame:
    """Build monthly item counts and mergeable sketches of suppliers, recipients and products."""
    # Hash the ids: sketches ignore empty strings but count their hashes, and hashes shrink the join.
    supplier_hash, recipient_hash, product_hash = (
        when(isnotnull(column), xxhash64(column)).alias(name)
        for name, column in ACTIVE_ENTITY_COLUMNS.items()
    )
    month = issue_month().alias("ano_mes")
    hashed_items = join_production_headers(
        items.select(INVOICE_KEY, product_hash),
        headers,
        supplier_hash,
        recipient_hash,
        month,
    )
    return (
        hashed_items.filter(hashed_items.ano_mes.isNotNull())
        .groupBy("ano_mes")
        .agg(
            count("*").alias("qtd_itens"),
            *(
                hll_sketch_agg(name, HLL_LG_CONFIG_K).alias(name)
                for name in ACTIVE_ENTITY_COLUMNS
            ),
        )
    )


def estimate_active_counts(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into distinct count estimates for each month, each year and 'all'."""
    periods = array("ano_mes", substring("ano_mes", 1, 4), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("qtd_itens").alias("qtd_itens"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ACTIVE_ENTITY_COLUMNS
            ),
        )
    )


def approx_active_counts(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Write the monthly sketches, then estimate active entities per period from the stored table."""
    sketches = build_monthly_sketches(*read_tables(spark, data_dir, ITEMS, HEADERS))
    with (store or TableStore.temporary(spark)).transaction() as txn:
        txn.replace(MONTHLY_SKETCHES, sketches)
    return estimate_active_counts(txn.read(MONTHLY_SKETCHES))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, min, max and approximate quantiles of item values per goods category."""
    items, headers = read_tables(spark, data_dir, ITEMS, HEADERS)
    value = col("valor_produto")
    quantiles = percentile_approx(value, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        with_labels(join_production_headers(items.filter(value.isNotNull()), headers))
        .groupBy("ncm_categoria")
        .agg(
            count("*").alias("qtd_itens"),
            F.min(value).alias("min_value"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
            F.max(value).alias("max_value"),
        )
    )


def approx_frequent_products(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Return every product on at least `min_share` of line items, and none below half that share.

    A frequent-items sketch with m counters has an error below 3.5 / m of the row count. It is sized
    for an error below a quarter of `min_share`, and the threshold is midway between the two bounds.
    """
    items, headers = read_tables(spark, data_dir, ITEMS, HEADERS)
    share_threshold = 0.75 * min_share
    num_candidates = math.ceil(2 / min_share)
    num_counters = math.ceil(16 / min_share)
    top_k = call_function(
        "approx_top_k", items.codigo_produto, lit(num_candidates), lit(num_counters)
    )
    return (
        join_production_headers(items.filter(items.codigo_produto.isNotNull()), headers)
        .agg(top_k.alias("top"), count("*").alias("total_items"))
        .select(inline("top").alias("codigo_produto", "estimated_items"), "total_items")
        .filter(col("estimated_items") >= share_threshold * col("total_items"))
    )


def sample_alerts(
    alerts: DataFrame, intervals: Mapping[str, int], seed: int
) -> DataFrame:
    """Sample exactly ceil(count / interval) alerts per severity, selected by a seeded hash."""
    ranked = with_window_columns(
        alerts.withColumn(
            "ticket", xxhash64(lit(seed), INVOICE_KEY, "num_item", "prioridade")
        ),
        group_by=["severidade"],
        order=["ticket", "prioridade"],
        place=row_number(),
        population=group_size(),
    )
    interval = coalesce(
        *(when(ranked.severidade == severity, n) for severity, n in intervals.items())
    )
    sample_size = ceil(ranked.population / interval)
    weight = (ranked.population / sample_size).alias("weight")
    return ranked.filter(ranked.place <= sample_size).select(*alerts.columns, weight)


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Return a reproducible stratified sample of alerts; `weight` is the inverse sampling rate."""
    items, headers = read_tables(spark, data_dir, ITEMS, HEADERS)
    alerts = join_production_headers(
        find_alerts(with_tax_checks(items)), headers
    ).select("severidade", "divergencia_total_abs", *ALERT_TIEBREAKERS)
    prioritised_alerts = with_priority(alerts).select(
        INVOICE_KEY, "num_item", "prioridade", "severidade"
    )
    return sample_alerts(prioritised_alerts, SAMPLING_INTERVALS, seed)
