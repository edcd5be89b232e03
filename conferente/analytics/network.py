"""Graph analytics on the trading network, with companies as nodes and production invoices as edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    col,
    count,
    count_if,
    sort_array,
)

from conferente.functions.classification import is_outbound, is_production
from conferente.functions.dates import issue_month
from conferente.functions.money import sum_money_or_zero
from conferente.functions.taxes import HIGH, classify_severity, with_tax_checks
from conferente.models.silver import join_production_headers
from conferente.operators import graph
from conferente.operators.joins import join_skewed_groups
from conferente.runtime.scratch import materialize
from conferente.schemas import HEADERS, ITEMS, INVOICE_KEY, TOTALS
from conferente.sources.tables import read_table, read_tables


def filter_intercompany_invoices(headers: DataFrame) -> DataFrame:
    """Return production headers with distinct, non-null parties: seller `src` and buyer `dst`."""
    intercompany = headers.filter(
        is_production() & (headers.emit_cnpj != headers.dest_cnpj)
    )
    return intercompany.withColumnsRenamed({"emit_cnpj": "src", "dest_cnpj": "dst"})


def trading_pairs(headers: DataFrame) -> DataFrame:
    """Build one edge per seller-buyer pair, with its invoice count in `invoices`."""
    return materialize(
        filter_intercompany_invoices(headers)
        .groupBy("src", "dst")
        .agg(count("*").alias("invoices"))
    )


def trading_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's connected component. Small, isolated components are suspicious."""
    edges = trading_pairs(read_table(spark, data_dir, HEADERS))
    components = graph.connected_components(edges).toDF("cnpj", "group_id")
    issued_counts = edges.groupBy(edges.src.alias("cnpj")).agg(
        F.sum("invoices").alias("invoices")
    )
    component_stats = (
        components.join(issued_counts, "cnpj", "left")
        .groupBy("group_id")
        .agg(count("*").alias("group_size"), F.sum("invoices").alias("group_invoices"))
    )
    return join_skewed_groups(
        components, component_stats, ["group_id"], size="group_size"
    ).select("cnpj", "group_id", "group_size", "group_invoices")


def supplier_importance(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score companies with PageRank over buyer-to-seller edges, weighted by invoice count."""
    edges = trading_pairs(read_table(spark, data_dir, HEADERS))
    reversed_edges = edges.select("dst", "src", "invoices").toDF("src", "dst", "weight")
    scores = graph.page_rank(reversed_edges, iterations, damping).toDF("cnpj", "score")
    customer_counts = edges.groupBy(edges.src.alias("cnpj")).agg(
        count("*").alias("customers")
    )
    return scores.join(customer_counts, "cnpj", "left").fillna({"customers": 0})


def alert_exposure(
    spark: SparkSession, data_dir: str, severe_percent: int = 10
) -> DataFrame:
    """Return each company's hop count from the nearest supplier with frequent high-severity alerts.

    Tax credits claimed on such a supplier's invoices can be disallowed for all downstream buyers.
    """
    items, headers = read_tables(spark, data_dir, ITEMS, HEADERS)
    invoice_stats = (
        with_tax_checks(items)
        .groupBy(INVOICE_KEY)
        .agg(
            count("*").alias("items"),
            count_if(classify_severity() == HIGH).alias("severe"),
        )
    )
    source_nodes = (
        join_production_headers(invoice_stats, headers, headers.emit_cnpj.alias("node"))
        .groupBy("node")
        .agg(
            (F.sum("severe") * 100 >= F.sum("items") * severe_percent).alias(
                "is_source"
            )
        )
        .filter("is_source AND node IS NOT NULL")
    )
    return graph.find_nearest_sources(
        filter_intercompany_invoices(headers), source_nodes
    ).toDF("cnpj", "hops", "nearest_source")


def circular_trading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three-company sales cycles within a month, and the amount circulated in each.

    Such cycles generate tax credits without any goods leaving the group.
    """
    headers, totals = read_tables(spark, data_dir, HEADERS, TOTALS)
    monthly_edges = (
        filter_intercompany_invoices(headers.filter(is_outbound()))
        .select(INVOICE_KEY, "src", "dst", issue_month().alias("ano_mes"))
        .dropna()
        .join(totals, INVOICE_KEY, "left")
        .groupBy("ano_mes", "src", "dst")
        .agg(
            count("*").alias("invoices"), sum_money_or_zero("vnf_total").alias("value")
        )
    )
    # Sort the edges by seller so that each cycle starts at its lowest CNPJ.
    cycles = graph.find_directed_triangles(monthly_edges, "ano_mes").withColumn(
        "legs", sort_array("edges")
    )
    first_edge = cycles.legs[0]
    third_company = array_except(
        "legs.src", array(first_edge["src"], first_edge["dst"])
    )[0]
    invoice_counts = col("legs.invoices")
    return cycles.select(
        "ano_mes",
        first_edge["src"].alias("cnpj_a"),
        first_edge["dst"].alias("cnpj_b"),
        third_company.alias("cnpj_c"),
        (invoice_counts[0] + invoice_counts[1] + invoice_counts[2]).alias("qtd_notas"),
        array_min("legs.value").alias("circulated"),
    )
