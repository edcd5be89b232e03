"""Tests that the physical plans of the core jobs avoid unnecessary scans and shuffles."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, lag, when

from conferente.analytics.recipients import recipient_review_queue
from conferente.analytics.suppliers import supplier_master
from conferente.jobs import JOBS
from conferente.models import gold, silver
from conferente.operators.joins import look_up
from conferente.plans.extract import xml_items
from conferente.plans.load import pending_files
from conferente.schemas import HEADERS, ITEMS, LEDGER
from conferente.sources.tables import read_tables
from tests.support.plans import assert_scalable, get_physical_plan

# The JVM does not JIT-compile methods above this bytecode size, so they run several times slower.
JIT_METHOD_SIZE_LIMIT = 8_000


@pytest.fixture(autouse=True)
def full_plans(like_a_cluster, settings):
    settings({"spark.sql.maxMetadataStringLength": 1_000})


def get_scanned_columns(df):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return [re.findall(r"(\w+):", schema) for schema in schemas]


def test_assert_scalable_rejects_cross_joins_and_unpartitioned_windows(spark):
    df = spark.range(10)
    for unscalable_df in (
        df.crossJoin(df),
        df.select(lag("id").over(Window.orderBy(-df.id))),
    ):
        with pytest.raises(AssertionError):
            assert_scalable(unscalable_df)


def test_pending_files_does_not_scan_file_content(spark, tiny_dir):
    scans = get_scanned_columns(pending_files(spark, tiny_dir))
    assert scans == [["caminho"], ["arquivo", "status"], ["caminho"]]


def test_small_lookup_prefilters_large_table_with_broadcast_semi_join(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    large_df = spark.range(10**9).withColumn("twice", col("id") * 2)
    plan = get_physical_plan(look_up(spark.range(10), large_df, "id"))
    assert re.search(
        r"BroadcastHashJoin.*LeftSemi.*\n.*Project.*\n.*Range \(0, 1000000000", plan
    )


@pytest.mark.parametrize(
    "job",
    ["quality_checks", "quality_failures", "gold_export", "final_report"]
    + [
        "unit_price_outliers",
        "icms_rate_outliers",
        "state_trade_flows",
        "warehouse_profile",
    ],
)
def test_items_table_is_scanned_once(spark, tiny_dir, job):
    with patch("tests.conftest.assert_scalable") as mock_assert_scalable:
        dfs = [JOBS[job](spark, tiny_dir)] + [
            call.args[0] for call in mock_assert_scalable.mock_calls
        ]
    assert sum(get_physical_plan(df).count(f"{ITEMS.name}.parquet") for df in dfs) == 1


def test_each_file_is_parsed_once(spark, tiny_dir):
    assert get_physical_plan(xml_items(spark, tiny_dir)).count("ArrowEvalPython") == 1


def test_invoice_summaries_shuffle_each_table_once(spark, tiny_dir):
    plan = get_physical_plan(silver.read_invoices(spark, tiny_dir))
    assert plan.count("Exchange") == 2
    assert re.search(r"Exchange.*\n.*HashAggregate.*partial_sum", plan)


def test_invoice_report_uses_column_pruning_and_predicate_pushdown(spark, tiny_dir):
    report_df = supplier_master(spark, tiny_dir)
    assert get_scanned_columns(report_df)[0] == ["chave_acesso", "valor_produto"]
    assert "Not(EqualTo(ambiente,2))" in get_physical_plan(report_df)


def test_header_join_splits_skewed_invoice_partition(spark, tiny_dir, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        }
    )
    items_df, headers_df = read_tables(spark, tiny_dir, ITEMS, HEADERS)
    skewed_key = when(items_df.id % 3 == 0, "huge").otherwise(items_df.chave_acesso)
    enriched_df = silver.enrich_items(
        items_df.repartition(8).withColumn("chave_acesso", skewed_key), headers_df
    )
    enriched_df.collect()
    assert "SortMergeJoin(skew=true)" in get_physical_plan(enriched_df)


def test_review_queue_applies_window_group_limit_before_shuffle(spark, tiny_dir):
    plan = get_physical_plan(recipient_review_queue(spark, tiny_dir))
    assert re.search(r"Exchange.*dest_cnpj.*\n.*WindowGroupLimit.*Partial", plan)


def test_alerts_are_filtered_at_scan_and_codegen_fits_jit_limit(
    spark, tiny_dir, settings, capsys
):
    settings({"spark.sql.adaptive.enabled": False})
    alerts_df = gold.find_alerts(
        silver.enrich_items(*read_tables(spark, tiny_dir, ITEMS, HEADERS))
    )
    assert re.search(
        r"Filter.*icms_aliquota.*\n.*ColumnarToRow", get_physical_plan(alerts_df)
    )
    alerts_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT
