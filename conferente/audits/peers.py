"""Audits that compare an item with similar items on other invoices.

Each audit aggregates statistics per peer group and then joins them back to the items, so it
tolerates data that is heavily skewed toward one product or issuer.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    datediff,
    isnull,
    last,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from conferente.functions.classification import (
    RETURN_CFOPS,
    SALE_CFOPS,
    extract_ncm_chapter,
)
from conferente.functions.dates import issue_day
from conferente.functions.identifiers import is_digits
from conferente.functions.money import sum_money_or_zero
from conferente.functions.taxes import compute_tax_due
from conferente.models.silver import join_production_headers
from conferente.operators.joins import join_skewed_groups
from conferente.operators.ordering import group_sum, with_window_columns, running_sum
from conferente.runtime.frames import union_all
from conferente.runtime.scratch import materialize
from conferente.schemas import HEADERS, ITEMS, INVOICE_KEY
from conferente.sources.tables import read_tables


def icms_rate_outliers(
    spark: SparkSession, data_dir: str, min_peers: int = 5, usual_percent: int = 80
) -> DataFrame:
    """Return items whose ICMS rate differs from the most common one for their issuer, NCM and CFOP.

    A wrong rate that is applied correctly passes the tax recomputation, so it can only be detected
    by comparison with similar items.
    """
    items, headers = read_tables(spark, data_dir, ITEMS, HEADERS)
    group_keys = ["emit_cnpj", "ncm", "cfop"]
    rated_items = materialize(
        join_production_headers(items, headers, "emit_cnpj")
        .select(INVOICE_KEY, "num_item", *group_keys, "icms_aliquota", "valor_produto")
        .filter(items.icms_aliquota.isNotNull())
        .dropna(subset=group_keys)
    )
    rate_counts = rated_items.groupBy(*group_keys, "icms_aliquota").agg(
        count("*").alias("items")
    )
    group_stats = rate_counts.groupBy(*group_keys).agg(
        max_by("icms_aliquota", struct("items", "icms_aliquota")).alias("usual_rate"),
        F.max("items").alias("at_usual_rate"),
        F.sum("items").alias("peers"),
    )
    groups_with_outliers = group_stats.filter(
        (group_stats.peers >= min_peers)
        & (group_stats.at_usual_rate * 100 >= group_stats.peers * usual_percent)
        & (group_stats.at_usual_rate < group_stats.peers)
    )
    rate = col("icms_aliquota")
    usual_rate = col("usual_rate")
    tax_effect = compute_tax_due(col("valor_produto"), rate - usual_rate)
    return (
        join_skewed_groups(rated_items, groups_with_outliers, group_keys, size="peers")
        .filter(rate != usual_rate)
        .select(
            INVOICE_KEY,
            "num_item",
            *group_keys,
            rate,
            usual_rate,
            "peers",
            tax_effect.alias("tax_effect")
        )
    )


def unit_price_outliers(
    spark: SparkSession, data_dir: str, min_peers: int = 10, factor: float = 3.0
) -> DataFrame:
    """Return items priced more than `factor` times above or below their product's exact median."""
    items, headers = read_tables(spark, data_dir, ITEMS, HEADERS)
    product_keys = ["codigo_produto", "unidade"]
    price = col("valor_unitario")
    priced_items = (
        items.select(INVOICE_KEY, "num_item", *product_keys, price)
        .dropna(subset=product_keys)
        .filter(price > 0)
    )
    priced_items = materialize(join_production_headers(priced_items, headers))
    histogram = with_window_columns(
        priced_items.groupBy(*product_keys, price).agg(count("*").alias("items")),
        group_by=product_keys,
        order=[price],
        so_far=running_sum("items"),
        peers=group_sum("items"),
    )
    median_rank = ceil(histogram.peers / 2)
    contains_median = (histogram.so_far - col("items") < median_rank) & (
        median_rank <= histogram.so_far
    )
    medians = histogram.filter(contains_median & (histogram.peers >= min_peers)).select(
        *product_keys, price.alias("median_price"), "peers"
    )
    median = col("median_price")
    direction = when(price > factor * median, "high").when(
        factor * price < median, "low"
    )
    return (
        join_skewed_groups(priced_items, medians, product_keys, size="peers")
        .select(*priced_items.columns, median, "peers", direction.alias("direction"))
        .filter(col("direction").isNotNull())
    )


def ncm_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for issuers that declare a product under an NCM other than its most common one."""
    items, headers = read_tables(spark, data_dir, ITEMS, HEADERS)
    valid_items = items.filter(
        items.codigo_produto.isNotNull() & is_digits(items.ncm, 8)
    )
    issuer_totals = materialize(
        join_production_headers(valid_items, headers, "emit_cnpj")
        .groupBy("codigo_produto", "emit_cnpj", "ncm")
        .agg(
            count("*").alias("qtd_itens"),
            sum_money_or_zero("valor_produto").alias("valor_total"),
        )
    )
    ncm_counts = issuer_totals.groupBy("codigo_produto", "ncm").agg(
        F.sum("qtd_itens").alias("items"), count("*").alias("issuers")
    )
    conflicting_products = (
        ncm_counts.groupBy("codigo_produto")
        .agg(
            min_by("ncm", struct(-col("items"), "ncm")).alias("usual_ncm"),
            count("*").alias("codes"),
            F.sum("issuers").alias("filings"),
        )
        .filter(col("codes") > 1)
    )
    return (
        join_skewed_groups(
            issuer_totals, conflicting_products, ["codigo_produto"], size="filings"
        )
        .filter(col("ncm") != col("usual_ncm"))
        .select(
            "codigo_produto",
            "emit_cnpj",
            "ncm",
            "usual_ncm",
            "qtd_itens",
            "valor_total",
        )
        .withColumn(
            "other_chapter",
            extract_ncm_chapter("ncm") != extract_ncm_chapter("usual_ncm"),
        )
    )


def returns_matched_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each returned item to the latest sale of that product in the opposite direction.

    A return should reverse the tax at the rate of the sale. To avoid a many-to-many join, this
    aggregates each route (product, seller, buyer) to one row per day and forward-fills the latest
    sale, so the window size is bounded by the date range.
    """
    items, headers = read_tables(spark, data_dir, ITEMS, HEADERS)

    def select_items(cfops: list[str], seller: str, buyer: str) -> DataFrame:
        party_columns = (headers[seller].alias("seller"), headers[buyer].alias("buyer"))
        filtered_items = items.filter(items.cfop.isin(cfops))
        filtered_items = filtered_items.select(
            INVOICE_KEY, "num_item", "codigo_produto", "icms_aliquota"
        )
        return join_production_headers(
            filtered_items, headers, *party_columns, issue_day().alias("day")
        )

    route_keys = ["codigo_produto", "seller", "buyer"]
    returns = materialize(
        select_items(RETURN_CFOPS, seller="dest_cnpj", buyer="emit_cnpj")
    )
    # Few routes have returns, so prefilter the sales with a semi join on the route hash.
    route_hashes = materialize(
        returns.select(xxhash64(*route_keys).alias("route")).distinct()
    )
    sales = select_items(SALE_CFOPS, seller="emit_cnpj", buyer="dest_cnpj")
    sales = sales.join(
        route_hashes, xxhash64(*route_keys) == route_hashes.route, "left_semi"
    )
    # The max of this struct picks the highest invoice key, then the lowest non-null item number.
    item_tiebreaker = (-col("num_item").cast("long")).alias("first_line")
    sale = struct(INVOICE_KEY, item_tiebreaker, "num_item", "icms_aliquota", "day")
    daily_activity = (
        union_all([sales.withColumn("sale", sale), returns])
        .dropna(subset=[*route_keys, "day"])
        .groupBy(*route_keys, "day")
        .agg(F.max("sale").alias("sale"), count_if(isnull("sale")).alias("returns"))
    )
    last_sale = last("sale", ignorenulls=True).over(
        Window.partitionBy(*route_keys).orderBy("day")
    )
    matches = daily_activity.withColumn("sale", last_sale).filter(
        "returns > 0 AND sale IS NOT NULL"
    )
    return join_skewed_groups(
        returns, matches, [*route_keys, "day"], size="returns", how="left"
    ).select(
        INVOICE_KEY,
        "num_item",
        "codigo_produto",
        "icms_aliquota",
        col("sale")[INVOICE_KEY].alias("sale_key"),
        col("sale.num_item").alias("sale_item"),
        col("sale.icms_aliquota").alias("sale_icms_aliquota"),
        datediff("day", "sale.day").alias("days_since_sale"),
    )
