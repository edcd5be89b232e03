"""Trade flows between states, and items whose operation code (CFOP) does not match their route."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lead,
    lit,
    sort_array,
    startswith,
    substring,
    when,
)

from conferente.functions.classification import is_outbound, is_production
from conferente.functions.dates import issue_month
from conferente.functions.money import from_cents, sum_money_or_zero, to_cents
from conferente.runtime.scratch import materialize
from conferente.schemas import DESTINATIONS, HEADERS, ITEMS, INVOICE_KEY, Table
from conferente.sources.store import TableStore
from conferente.sources.tables import read_table_if_present, read_tables

# The official codes of the 26 states and the Federal District, by region.
STATE_CODES = (
    *("11", "12", "13", "14", "15", "16", "17"),
    *("21", "22", "23", "24", "25", "26", "27", "28", "29"),
    *("31", "32", "33", "35"),
    *("41", "42", "43"),
    *("50", "51", "52", "53"),
)
FOREIGN_STATE_CODE = "EX"
MISCODED_ITEMS = Table("miscoded_items")
_ROUTE_COLUMNS = ("ano_mes", "origin_uf", "dest_uf")


def get_invoice_routes(headers: DataFrame, destinations: DataFrame) -> DataFrame:
    """Return each outbound production invoice's month, origin and destination (null if unknown)."""
    origin = substring(INVOICE_KEY, 1, 2)
    destination = col("dest_uf")
    sales = headers.filter(is_production() & is_outbound())
    return sales.join(destinations, INVOICE_KEY, "left").select(
        INVOICE_KEY,
        issue_month().alias("ano_mes"),
        when(origin.isin(*STATE_CODES), origin).alias("origin_uf"),
        when(destination.isin(*STATE_CODES, FOREIGN_STATE_CODE), destination).alias(
            "dest_uf"
        ),
    )


def state_trade_flows(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Return monthly goods and ICMS totals per route, with the balance against the reverse route.

    Also writes the miscoded items it counts to the store's `MISCODED_ITEMS` table.
    """
    items, headers = read_tables(spark, data_dir, ITEMS, HEADERS)
    routes = get_invoice_routes(
        headers, read_table_if_present(spark, data_dir, DESTINATIONS)
    )
    line_items = items.select(
        INVOICE_KEY, "num_item", "cfop", "valor_produto", "icms_valor_declarado"
    )
    routed_items = materialize(
        line_items.join(materialize(routes), INVOICE_KEY).withColumn(
            "due_digit", _expected_cfop_first_digit()
        )
    )
    is_miscoded = ~startswith("cfop", "due_digit")
    with (store or TableStore.temporary(spark)).transaction() as txn:
        txn.replace(MISCODED_ITEMS, routed_items.filter(is_miscoded))

    flows = routed_items.groupBy(*_ROUTE_COLUMNS).agg(
        count_distinct(INVOICE_KEY).alias("qtd_notas"),
        count("*").alias("qtd_itens"),
        sum_money_or_zero("valor_produto").alias("valor_total"),
        sum_money_or_zero("icms_valor_declarado").alias("icms_total"),
        when(_expected_cfop_first_digit().isNotNull(), count_if(is_miscoded)).alias(
            "miscoded_items"
        ),
    )
    pair_window = Window.partitionBy(
        "ano_mes", sort_array(array("origin_uf", "dest_uf"))
    )
    pair_window = pair_window.orderBy("origin_uf")
    cents = to_cents("valor_total")
    reverse_cents = coalesce(
        lag(cents).over(pair_window), lead(cents).over(pair_window), lit(0.0)
    )
    has_balance = flows.ano_mes.isNotNull() & (_expected_cfop_first_digit() == "6")
    balance = when(has_balance, from_cents(cents - reverse_cents)).alias("balance")
    return flows.select(
        *flows.drop("miscoded_items").columns, balance, "miscoded_items"
    )


def _expected_cfop_first_digit() -> Column:
    """Return the expected first CFOP digit of a sale; null if origin or destination is unknown."""
    origin = col("origin_uf")
    destination = col("dest_uf")
    out_of_state_digit = when(destination == FOREIGN_STATE_CODE, "7").otherwise("6")
    return when(origin == destination, "5").when(
        origin != destination, out_of_state_digit
    )
