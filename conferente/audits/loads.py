"""Audits of the load process: source files, completeness and latency."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    length,
    lit,
    max_by,
    min_by,
    nullif,
    regexp_extract,
    regexp_replace,
    sha2,
    struct,
    trim,
    unhex,
    when,
)

from conferente.functions.classification import is_production
from conferente.functions.dates import (
    issue_day,
    format_month_index,
    to_month_index,
    utc_date,
)
from conferente.operators.checks import explode_problems
from conferente.operators.joins import join_skewed_groups, look_up
from conferente.runtime.frames import union_all
from conferente.runtime.scratch import materialize
from conferente.schemas import (
    ERROR,
    FILES,
    HEADER_FIELDS,
    HEADERS,
    ITEM_FIELDS,
    INVOICE_KEY,
    LEDGER,
    LOADED_AT,
    SUCCESS,
    TOTAL_FIELDS,
    WAREHOUSE_TABLES,
)
from conferente.sources.inbox import Inbox, TableInbox
from conferente.sources.invoice_xml import (
    EXAMPLE_NAMESPACE,
    SMALL_BATCH_SETTINGS,
    is_accepted,
    parse_files,
)
from conferente.sources.invoices import explode_items
from conferente.sources.tables import read_table, read_tables


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files that have byte-identical duplicates, each with the oldest file in its group.

    The ledger tracks files by name, so every duplicate gets loaded. Only digests are shuffled,
    never file contents.
    """
    files = materialize(
        read_table(spark, data_dir, FILES).select(
            "caminho",
            "modificado_em",
            unhex(sha2("conteudo", 256)).alias("digest"),
            length("conteudo").cast("bigint").alias("size_bytes"),
        )
    )
    groups = files.groupBy("digest").agg(
        min_by("caminho", struct("modificado_em", "caminho")).alias("original"),
        count("*").alias("group_size"),
    )
    duplicates = join_skewed_groups(
        files, groups.filter("group_size > 1"), ["digest"], "group_size"
    )
    return duplicates.select("caminho", "original", "group_size", "size_bytes")


def changed_loaded_files(
    spark: SparkSession,
    data_dir: str,
    inbox: Inbox | None = None,
    namespace: str = EXAMPLE_NAMESPACE,
) -> DataFrame:
    """Compare each file marked as loaded in the ledger with the current warehouse data.

    Later loads skip these files, so an overwritten file would otherwise go undetected.
    """
    headers, items, totals, ledger = read_tables(spark, data_dir, *WAREHOUSE_TABLES)
    inbox = inbox or TableInbox.read(spark, data_dir)
    loaded_names = ledger.filter(ledger.status == SUCCESS).select("arquivo")
    skipped_names = materialize(
        loaded_names.join(inbox.names(), "arquivo", "left_semi")
    )
    header = struct(*HEADER_FIELDS)
    stored_headers = headers.select(
        INVOICE_KEY,
        col("arquivo_origem").alias("stored_file"),
        header.alias("stored_header"),
    )
    verdict = (
        when(~is_accepted(), "unreadable")
        .when(col("stored_file").isNull(), "not_stored")
        .when(col("stored_file") != col("arquivo"), "other_file")
        .when(header != col("stored_header"), "changed")
    )
    with SMALL_BATCH_SETTINGS.applied_to(inbox.spark):
        files = materialize(
            parse_files(inbox.files(skipped_names), namespace)
            .withColumn(INVOICE_KEY, when(is_accepted(), col(INVOICE_KEY)))
            .join(stored_headers, INVOICE_KEY, "left")
            .select("arquivo", INVOICE_KEY, "itens", "totais", verdict.alias("verdict"))
        )
    # At most one file per key still has a null verdict: the stored header's source file.
    changed = _find_mismatched_files(
        files.filter(files.verdict.isNull()), items, totals
    )
    return files.join(
        changed.withColumn("inside", lit("changed")), "arquivo", "left"
    ).select(
        "arquivo",
        INVOICE_KEY,
        coalesce("verdict", "inside", lit("same")).alias("verdict"),
    )


def _find_mismatched_files(
    files: DataFrame, items: DataFrame, totals: DataFrame
) -> DataFrame:
    """Return the names of files whose items or totals differ from those stored for their key."""
    file_items = explode_items(files, "arquivo", lit(1).alias("side"))
    stored_items = items.join(
        files.select(INVOICE_KEY, "arquivo", lit(-1).alias("side")), INVOICE_KEY
    )
    item_mismatches = (
        file_items.unionByName(stored_items.select(*file_items.columns))
        .groupBy("arquivo", *ITEM_FIELDS)
        .agg(F.sum("side").alias("surplus"))
        .filter("surplus != 0")
    )
    stored_totals = totals.select(INVOICE_KEY, struct(*TOTAL_FIELDS).alias("stored"))
    totals_mismatches = look_up(files, stored_totals, INVOICE_KEY).filter(
        "NOT totais <=> stored"
    )
    return (
        item_mismatches.select("arquivo")
        .union(totals_mismatches.select("arquivo"))
        .distinct()
    )


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices with missing records in any of the four tables, or with misnumbered items."""
    headers, items, totals, ledger = read_tables(spark, data_dir, *WAREHOUSE_TABLES)
    file_statuses = ledger.select(col("arquivo").alias("arquivo_origem"), "status")
    # Union and aggregate once to avoid a chain of full outer joins.
    invoice_parts = [
        headers.select(INVOICE_KEY, "arquivo_origem").join(
            file_statuses, "arquivo_origem", "left"
        ),
        items.groupBy(INVOICE_KEY, "num_item").agg(count("*").alias("lines")),
        totals.select(INVOICE_KEY, lit(True).alias("has_totals")),
    ]
    invoices = (
        union_all(invoice_parts)
        .groupBy(INVOICE_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("arquivo_origem", "status", "has_totals")
            ),
            coalesce(F.sum("lines"), lit(0)).alias("qtd_itens"),
            count_if(col("num_item") >= 1).alias("positive_numbers"),
            F.max("num_item").alias("last_number"),
        )
    )
    item_count = invoices.qtd_itens
    has_header = col("arquivo_origem").isNotNull()
    problems = {
        "no_header": ~has_header,
        "no_items": has_header & (item_count == 0),
        "no_totals": has_header & col("has_totals").isNull(),
        "file_not_in_ledger": has_header & col("status").isNull(),
        "file_failed": col("status") != SUCCESS,
        "item_numbers": (invoices.positive_numbers != item_count)
        | (invoices.last_number != item_count),
    }
    violations = explode_problems(invoices, problems)
    return violations.select(INVOICE_KEY, "problem", "arquivo_origem", "qtd_itens")


def load_error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ledger's failed files by cause, so that the most common one can be fixed first.

    The cause is the error message up to the first colon or line break, with numbers masked.
    """
    error_prefix = regexp_extract("detalhes", r"^[^:\n]*", 0)
    cause = nullif(trim(regexp_replace(error_prefix, "[0-9]+", "#")), lit(""))
    return (
        read_table(spark, data_dir, LEDGER)
        .filter(col("status") == ERROR)
        .groupBy(cause.alias("cause"))
        .agg(
            count("*").alias("files"),
            F.min("processado_em").alias("oldest_attempt"),
            F.max("processado_em").alias("latest_attempt"),
            max_by("arquivo", struct("processado_em", "arquivo")).alias("latest_file"),
        )
    )


def load_delay_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days from issue to load per issue month, to help decide when to close a month.

    The percentiles are exact. They are computed from counts per month and delay instead of by
    sorting invoices, so the window size is bounded by the date range.
    """
    daily_counts = (
        read_table(spark, data_dir, HEADERS)
        .filter(is_production())
        .groupBy(issue_day().alias("issued"), utc_date(LOADED_AT).alias("loaded"))
        .agg(count("*").alias("invoices"))
        .filter(col("issued").isNotNull())
    )
    month_index = to_month_index(daily_counts.issued)
    delays = daily_counts.select(
        format_month_index(month_index).alias("ano_mes"),
        datediff("loaded", "issued").alias("days"),
        "invoices",
        when(to_month_index(daily_counts.loaded) > month_index, daily_counts.invoices)
        .otherwise(0)
        .alias("late"),
    )
    month_window = Window.partitionBy("ano_mes")
    cumulative = delays.withColumns(
        {
            "so_far": F.sum("invoices").over(month_window.orderBy("days")),
            "total": F.sum("invoices").over(month_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(cumulative.so_far * 100 >= cumulative.total * percent, cumulative.days)
        )

    return cumulative.groupBy("ano_mes").agg(
        F.sum("invoices").alias("qtd_notas"),
        F.sum("late").alias("loaded_after_month"),
        percentile(50).alias("median_days"),
        percentile(95).alias("p95_days"),
        F.max("days").alias("max_days"),
    )
