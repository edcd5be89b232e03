"""Readable labels for operation codes (CFOP), goods codes (NCM) and invoice environments."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    lit,
    substring,
    try_element_at,
)

# Direction and geographic scope of an operation, keyed by the first digit of its CFOP.
OPERATION_CATEGORIES = {
    "1": "Entrada Estadual",
    "2": "Entrada Interestadual",
    "3": "Entrada Exterior",
    "5": "Saída Estadual",
    "6": "Saída Interestadual",
    "7": "Saída Exterior",
}
UNKNOWN_OPERATION = "CFOP Desconhecido"

# Description of a domestic outbound operation (CFOP 5xxx or 6xxx), keyed by the last three digits.
OPERATION_DESCRIPTIONS = {
    "101": "Venda de Produção Própria",
    "102": "Venda de Mercadoria Adquirida",
    "201": "Devolução de Compra",
    "202": "Devolução de Venda",
    "411": "Devolução c/ Substituição Tributária",
    "910": "Remessa para Demonstração",
    "949": "Outras Saídas",
}

# Goods category, keyed by NCM chapter (the first two digits).
GOODS_CATEGORIES = {
    "39": "Plásticos",
    "48": "Papel e Papelão",
    "73": "Obras de Ferro ou Aço",
    "84": "Máquinas e Equipamentos",
    "85": "Equipamentos Elétricos/Eletrônicos",
    "90": "Instrumentos de Precisão",
    "94": "Móveis e Mobiliário",
}

# Header codes: the `ambiente` of the tax authority's test system, and the two values of `tipo_nf`.
TEST_ENVIRONMENT = "2"
INBOUND, OUTBOUND = "0", "1"


def build_domestic_outbound_cfops(*suffixes: str) -> list[str]:
    """Return the in-state and interstate outbound CFOPs with the given three-digit suffixes."""
    return [prefix + suffix for suffix in suffixes for prefix in "56"]


SALE_CFOPS = build_domestic_outbound_cfops("101", "102")
RETURN_CFOPS = build_domestic_outbound_cfops("201", "202", "411")


def operation_category(cfop: Column) -> Column:
    """Map a CFOP to its direction and scope label. Never returns null."""
    return _lookup_label(
        substring(cfop, 1, 1), OPERATION_CATEGORIES, lit(UNKNOWN_OPERATION)
    )


def operation_description(cfop: Column) -> Column:
    """Map a CFOP to its description, or to a fallback label with the code. Null stays null."""
    descriptions_by_code = {
        code: description
        for suffix, description in OPERATION_DESCRIPTIONS.items()
        for code in build_domestic_outbound_cfops(suffix)
    }
    return _lookup_label(
        cfop, descriptions_by_code, concat(lit("Operação não mapeada: "), cfop)
    )


def goods_category(ncm: Column) -> Column:
    """Map an NCM to its category, or to a fallback label with the chapter. Null stays null."""
    chapter = extract_ncm_chapter(ncm)
    return _lookup_label(
        chapter, GOODS_CATEGORIES, concat(lit("Outros (NCM "), chapter, lit(")"))
    )


def extract_ncm_chapter(ncm: Column | str) -> Column:
    """Return the first two characters of an NCM code."""
    return substring(ncm, 1, 2)


def is_test_invoice() -> Column:
    """Check whether `ambiente` is the test environment. Returns null if `ambiente` is null."""
    return col("ambiente") == TEST_ENVIRONMENT


def is_production() -> Column:
    """Return a predicate for invoices with a non-null, non-test environment."""
    return ~is_test_invoice()


def is_outbound() -> Column:
    """Return a predicate for outbound invoices, where goods leave the issuer."""
    return col("tipo_nf") == OUTBOUND


def _lookup_label(code: Column, labels: Mapping[str, str], default: Column) -> Column:
    label_map = create_map(*(lit(text) for entry in labels.items() for text in entry))
    return coalesce(try_element_at(label_map, code), default)
