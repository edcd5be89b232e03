"""Tests that approximate aggregations and samples stay within their error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from conferente.analytics import estimates
from conferente.plain_sql import render_statement
from conferente.schemas import HEADERS, ITEMS, INVOICE_KEY
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import header, item, read_rows, run_sql, write_tables


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_counts_are_within_five_percent(spark, data_dir):
    items_by_period = defaultdict(list)
    for row in run_sql(data_dir, render_statement("production_items")):
        for period in (
            (row["ano_mes"], row["ano_mes"][:4], "all") if row["ano_mes"] else ()
        ):
            items_by_period[period].append(row)
    result = collect_rows(estimates.approx_active_counts(spark, data_dir))
    assert sorted(row["period"] for row in result) == sorted(items_by_period)
    for row in result:
        items = items_by_period[row["period"]]
        assert row["qtd_itens"] == len(items)
        for name, column in estimates.ACTIVE_ENTITY_COLUMNS.items():
            exact_count = len({item[column] for item in items} - {None})
            assert row[name] == pytest.approx(exact_count, rel=0.05)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir, like_a_cluster):
    values_by_category = defaultdict(list)
    for row in run_sql(data_dir, render_statement("production_items")):
        if row["valor_produto"] is not None:
            values_by_category[row["ncm_categoria"]].append(row["valor_produto"])
    result = collect_rows(estimates.approx_value_quantiles(spark, data_dir))
    assert len(result) == len(values_by_category)
    for row in result:
        values = sorted(values_by_category[row["ncm_categoria"]])
        n = len(values)
        assert (row["qtd_itens"], row["min_value"], row["max_value"]) == (
            n,
            values[0],
            values[-1],
        )
        for name, q in estimates.QUANTILES.items():
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = math.ceil((q + 0.005) * n)
            assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    item_counts = {"hot": 30_000, "": 200, "frequent": 200, "rare": 99}
    item_counts |= dict.fromkeys(
        map(str, range(100_000 - sum(item_counts.values()))), 1
    )
    items = [
        item("1", n, codigo_produto=code)
        for n, code in enumerate(Counter(item_counts).elements())
    ]
    items += [item("1", None), item("test", codigo_produto="rare")]
    headers = [header("1"), header("test", ambiente="2")]
    data_dir = write_tables(tmp_path, items=items, headers=headers)
    result = collect_rows(estimates.approx_frequent_products(spark, data_dir))
    assert sorted(row["codigo_produto"] for row in result) == ["", "frequent", "hot"]
    for row in result:
        assert row["total_items"] == 100_000
        assert row["estimated_items"] == pytest.approx(
            item_counts[row["codigo_produto"]], abs=100
        )


def test_audit_sample_has_exact_stratum_sizes_and_is_unbiased(spark, data_dir):
    alerts = {
        row["prioridade"]: row
        for row in run_sql(data_dir, render_statement("gold_alerts"))
    }
    sample = collect_rows(estimates.audit_sample(spark, data_dir))
    assert all(
        alerts[row["prioridade"]][INVOICE_KEY] == row[INVOICE_KEY] for row in sample
    )
    assert sum(row["weight"] for row in sample) == pytest.approx(len(alerts))
    for severity, interval in {"ALTA": 1, "MÉDIA": 5, "BAIXA": 20}.items():
        population = sorted(
            p for p, alert in alerts.items() if alert["severidade"] == severity
        )
        sampled = [row["prioridade"] for row in sample if row["severidade"] == severity]
        assert len(set(sampled) & set(population)) == len(sampled)
        assert len(sampled) == math.ceil(len(population) / interval)
        share_below_median = sum(
            p < population[len(population) // 2] for p in sampled
        ) / len(sampled)
        assert abs(share_below_median - 0.5) <= 2.5 / math.sqrt(len(sampled))


def test_audit_sample_depends_on_seed_but_not_row_order(spark, awkward_dir, tmp_path):
    items, headers = (read_rows(awkward_dir, table)[::-1] for table in (ITEMS, HEADERS))
    reversed_dir = write_tables(tmp_path, items=items, headers=headers)
    sample_df = estimates.audit_sample(spark, awkward_dir)
    assert_same_rows(estimates.audit_sample(spark, reversed_dir), sample_df)
    reseeded_df = estimates.audit_sample(spark, awkward_dir, seed=2)
    assert set(reseeded_df.collect()) != set(sample_df.collect())
