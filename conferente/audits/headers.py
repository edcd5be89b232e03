"""Invoice header audits: access keys, numbering and duplicate billing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    datediff,
    inline,
    lit,
    struct,
    substring,
    when,
)

from conferente.functions.classification import is_production
from conferente.functions.dates import issue_day, issue_month
from conferente.functions.identifiers import (
    ACCESS_KEY_LENGTH,
    has_valid_check_digit,
    is_digits,
    extract_key_issuer,
    extract_key_month,
)
from conferente.operators.checks import explode_problems
from conferente.operators.ordering import with_window_columns, lag
from conferente.schemas import HEADERS, INVOICE_KEY, TOTALS
from conferente.sources.tables import read_table, read_tables


def access_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return access keys with a bad format or check digit, or a mismatched issuer or month."""
    access_key = col(INVOICE_KEY)
    headers = read_table(spark, data_dir, HEADERS).withColumns(
        {
            "well_formed": is_digits(access_key, ACCESS_KEY_LENGTH),
            "checks_out": has_valid_check_digit(INVOICE_KEY, ACCESS_KEY_LENGTH),
            "month": issue_month(),
        }
    )
    header_month = concat(substring("month", 3, 2), substring("month", 6, 2))
    problems = {
        "format": ~headers.well_formed,
        "check_digit": headers.well_formed & ~headers.checks_out,
        "issuer": headers.well_formed
        & (extract_key_issuer(access_key) != headers.emit_cnpj),
        "month": headers.well_formed & (extract_key_month(access_key) != header_month),
    }
    return explode_problems(headers, problems).select(
        INVOICE_KEY, "problem", "arquivo_origem"
    )


def numbering_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and duplicates in the invoice numbers of each issuer's series.

    Numbers must be consecutive, so a gap may indicate a withheld invoice.
    """
    series_keys = ["emit_cnpj", "serie"]
    number_counts = (
        read_table(spark, data_dir, HEADERS)
        .dropna(subset=series_keys)
        .filter(is_production() & is_digits(col("numero_nf"), 1, 9))
        .groupBy(*series_keys, col("numero_nf").try_cast("bigint").alias("number"))
        .agg(count("*").alias("uses"))
    )
    number = col("number")
    prev_number = col("before")
    checks = {
        "gap": (
            number - prev_number > 1,
            prev_number + 1,
            number - 1,
            number - prev_number - 1,
        ),
        "reused": (col("uses") > 1, number, number, col("uses")),
    }
    findings = (
        when(condition, struct(lit(kind), *values)).cast(
            "struct<kind string, first_number bigint, last_number bigint, qtd bigint>"
        )
        for kind, (condition, *values) in checks.items()
    )
    return (
        with_window_columns(
            number_counts, series_keys, ["number"], before=lag("number")
        )
        .select(*series_keys, inline(array(*findings)))
        .filter(col("kind").isNotNull())
    )


def double_billing(
    spark: SparkSession, data_dir: str, within_days: int = 3
) -> DataFrame:
    """Find invoices issued at most `within_days` after another with the same parties and amount."""
    headers, totals = read_tables(spark, data_dir, HEADERS, TOTALS)
    match_keys = ["emit_cnpj", "dest_cnpj", "vnf_total"]
    billed_invoices = (
        headers.filter(is_production())
        .select(INVOICE_KEY, "emit_cnpj", "dest_cnpj", issue_day().alias("day"))
        .dropna()
        .join(
            totals.filter(totals.vnf_total > 0).select(INVOICE_KEY, "vnf_total"),
            INVOICE_KEY,
        )
    )
    return (
        with_window_columns(
            billed_invoices,
            match_keys,
            ["day", INVOICE_KEY],
            before=lag(struct(INVOICE_KEY, "day")),
        )
        .select(
            INVOICE_KEY,
            col("before")[INVOICE_KEY].alias("previous_key"),
            *match_keys,
            datediff("day", "before.day").alias("days_apart"),
        )
        .filter(col("days_apart") <= within_days)
    )
