"""Recomputation of ICMS, PIS and COFINS per item, and severity classification of divergences."""

from functools import cache, reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    element_at,
    format_string,
    lit,
    struct,
    transform,
    when,
)

from conferente.functions.money import amount_text, to_cents_or_zero, round2

TAXES = ("icms", "pis", "cofins")

# Differences up to this many cents are treated as rounding error.
TOLERANCE_CENTS = 2

# Severity levels, highest first, and the divergence in reais that any one tax must exceed for each.
HIGH, MEDIUM, LOW = SEVERITIES = ("ALTA", "MÉDIA", "BAIXA")
SEVERITY_THRESHOLDS = {
    HIGH: {"icms": 50, "pis": 20, "cofins": 20},
    MEDIUM: {"icms": 10, "pis": 5, "cofins": 5},
}

# Message template shown to accountants: tax name, declared amount, recomputed amount, difference.
PROBLEM_FORMAT = "%s: declarado R$%s vs calculado R$%s (dif: R$%s)"
PROBLEM_SEPARATOR = " | "


def compute_tax_due(base: Column, rate: Column) -> Column:
    """Compute the tax on a base amount at a percentage rate, rounded to cents."""
    return round2(base * rate / 100.0)


def exceeds_tolerance(difference: Column | str) -> Column:
    """Check whether a difference, rounded to cents, exceeds the tolerance. Null stays null.

    Comparing against the rounding boundary is equivalent to rounding first, and keeps a
    pushed-down filter small enough for the JVM to compile.
    """
    return F.abs(difference) * 100.0 >= TOLERANCE_CENTS + 0.5


def with_tax_checks(items: DataFrame) -> DataFrame:
    """Add each tax's recomputed amount, divergence and flag, and the item's overall flag.

    Flags use three-valued logic: a tax with a missing rate or amount gets a null flag.
    """
    amount_columns, check_columns = _build_tax_check_columns()
    return items.withColumns(amount_columns).withColumns(check_columns)


@cache
def _build_tax_check_columns() -> tuple[dict[str, Column], dict[str, Column]]:
    amounts, divergences, flags = {}, {}, {}
    base = col("valor_produto")
    for tax in TAXES:
        amounts[f"{tax}_valor_calculado"] = compute_tax_due(
            base, col(f"{tax}_aliquota")
        )
        difference = col(f"{tax}_valor_declarado") - col(f"{tax}_valor_calculado")
        divergences[f"{tax}_divergencia"] = round2(difference)
        flags[f"flag_{tax}_inconsistente"] = exceeds_tolerance(difference)
    return amounts, {
        **divergences,
        **flags,
        "flag_item_inconsistente": reduce(or_, flags.values()),
    }


def is_inconsistent(item: Column) -> Column:
    """Compute the overall flag of `with_tax_checks` for an item struct nested in its invoice."""

    def is_tax_inconsistent(tax: str) -> Column:
        tax_due = compute_tax_due(item["valor_produto"], item[f"{tax}_aliquota"])
        return exceeds_tolerance(item[f"{tax}_valor_declarado"] - tax_due)

    return reduce(or_, map(is_tax_inconsistent, TAXES))


def declared_tax_cents() -> Column:
    """Sum the three declared taxes of an invoice summary in cents, treating nulls as 0."""
    return reduce(add, (to_cents_or_zero(f"{tax}_declarado") for tax in TAXES))


def total_divergence() -> Column:
    """Sum the three absolute divergences. Returns null if any of them is null."""
    return round2(reduce(add, (F.abs(f"{tax}_divergencia") for tax in TAXES)))


def classify_severity() -> Column:
    """Return the highest severity across an item's taxes."""
    severity_cases = (
        when(
            reduce(
                or_, (F.abs(f"{tax}_divergencia") > thresholds[tax] for tax in TAXES)
            ),
            severity,
        )
        for severity, thresholds in SEVERITY_THRESHOLDS.items()
    )
    return coalesce(*severity_cases, lit(LOW))


def severity_rank() -> Column:
    """Return the rank of `severidade`, where 1 is the most severe."""
    return array_position(lit(list(SEVERITIES)), col("severidade")).cast("int")


def severity_from_rank(rank: Column) -> Column:
    """Return the severity label for a rank; the inverse of `severity_rank`."""
    return element_at(lit(list(SEVERITIES)), rank)


@cache
def problem_description() -> Column:
    """Concatenate one message per flagged tax of an item, showing the mismatched amounts."""
    findings = array(*map(_build_tax_finding, TAXES))

    def format_finding(finding: Column) -> Column:
        amounts = (
            amount_text(finding[name])
            for name in ("declared", "recomputed", "divergence")
        )
        return format_string(PROBLEM_FORMAT, finding["label"], *amounts)

    flagged = F.filter(findings, lambda finding: finding["flagged"])
    return array_join(transform(flagged, format_finding), PROBLEM_SEPARATOR)


def _build_tax_finding(tax: str) -> Column:
    return struct(
        lit(tax.upper()).alias("label"),
        col(f"flag_{tax}_inconsistente").alias("flagged"),
        col(f"{tax}_valor_declarado").alias("declared"),
        col(f"{tax}_valor_calculado").alias("recomputed"),
        col(f"{tax}_divergencia").alias("divergence"),
    )
