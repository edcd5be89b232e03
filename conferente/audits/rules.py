"""Audits of compliance with statutory tax rules.

The tax recomputation takes an item's rate and operation code as given. These audits check that
those values are legally valid.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, substring, when

from conferente.functions.classification import INBOUND, OUTBOUND
from conferente.functions.money import sum_money_or_zero
from conferente.models.silver import join_production_headers
from conferente.operators.checks import explode_problems
from conferente.schemas import HEADERS, ITEMS, INVOICE_KEY
from conferente.sources.tables import read_tables

# Interstate ICMS rates set by the Senate; exempt goods declare 0.
INTERSTATE_ICMS_RATES = (0.0, 4.0, 7.0, 12.0)
# No state taxes any goods above this rate, surcharges included.
MAX_ICMS_RATE = 40.0
# Expected COFINS rate for each PIS rate: zero-rated, cumulative and non-cumulative regimes.
COFINS_RATE_BY_PIS_RATE = {0.0: 0.0, 0.65: 3.0, 1.65: 7.6}

# First digits of a CFOP, each ordered by scope: in-state, interstate, international.
INBOUND_DIGITS, OUTBOUND_DIGITS = "123", "567"


def statutory_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items with a non-statutory rate, or with mismatched PIS and COFINS regimes."""
    items, headers = read_tables(spark, data_dir, ITEMS, HEADERS)
    icms = items.icms_aliquota
    pis = items.pis_aliquota
    cofins = items.cofins_aliquota
    expected_cofins = coalesce(
        *(when(pis == p, c) for p, c in COFINS_RATE_BY_PIS_RATE.items())
    )
    is_interstate = substring("cfop", 1, 1).isin(INBOUND_DIGITS[1], OUTBOUND_DIGITS[1])
    problems = {
        "interstate_rate": is_interstate & ~icms.isin(*INTERSTATE_ICMS_RATES),
        "icms_out_of_range": ~icms.between(0, MAX_ICMS_RATE),
        "unlisted_pis_rate": ~pis.isin(*COFINS_RATE_BY_PIS_RATE),
        "unlisted_cofins_rate": ~cofins.isin(*COFINS_RATE_BY_PIS_RATE.values()),
        "mixed_regimes": cofins != expected_cofins,
        "lone_contribution": pis.isNull() != cofins.isNull(),
    }
    violations = explode_problems(items, problems)
    return join_production_headers(violations, headers, "emit_cnpj").select(
        INVOICE_KEY,
        "num_item",
        "problem",
        "emit_cnpj",
        "cfop",
        icms,
        pis,
        cofins,
        "valor_produto",
    )


def operation_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices whose operation codes conflict with their header or with each other.

    An invoice covers one movement of goods, so all its codes must match the header's direction
    and share the same scope (in-state, interstate or international).
    """
    items, headers = read_tables(spark, data_dir, ITEMS, HEADERS)
    first_digit = substring("cfop", 1, 1)

    def has_cfop_prefix(*digits: str) -> Column:
        return count_if(first_digit.isin(*digits)) > 0

    scope_flags = (
        has_cfop_prefix(*digits).cast("int")
        for digits in zip(INBOUND_DIGITS, OUTBOUND_DIGITS)
    )
    invoices = items.groupBy(INVOICE_KEY).agg(
        count("*").alias("qtd_itens"),
        sum_money_or_zero("valor_produto").alias("total_produtos"),
        has_cfop_prefix(*INBOUND_DIGITS).alias("inbound"),
        has_cfop_prefix(*OUTBOUND_DIGITS).alias("outbound"),
        sum(scope_flags).alias("reaches"),
    )
    direction = col("tipo_nf")
    problems = {
        "wrong_direction": (invoices.inbound & (direction == OUTBOUND))
        | (invoices.outbound & (direction == INBOUND)),
        "mixed_reach": invoices.reaches > 1,
    }
    violations = explode_problems(
        join_production_headers(invoices, headers, "emit_cnpj", direction), problems
    )
    return violations.select(
        INVOICE_KEY, "problem", "emit_cnpj", direction, "qtd_itens", "total_produtos"
    )
