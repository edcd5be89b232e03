"""Tests for the silver and gold tables against hand-computed expected values."""

import pytest

from conferente.models import catalog, gold, silver
from conferente.plans.build import build_models
from conferente.schemas import DELIVERIES, HEADERS, INVOICE_KEY
from conferente.sources.tables import read_table
from tests.support.compare import collect_rows
from tests.support.tables import header, item, write_tables


def make_taxed_item(key, icms=0.0, pis=0.0):
    """Build a R$ 100 item with the given ICMS and PIS discrepancies; None declares a null tax."""
    return item(
        key,
        valor_produto=100.0,
        icms_aliquota=12.0,
        icms_valor_declarado=None if icms is None else round(12 + icms, 2),
        pis_aliquota=2.0,
        pis_valor_declarado=None if pis is None else round(2 + pis, 2),
        cofins_aliquota=0.0,
        cofins_valor_declarado=0.0,
    )


@pytest.fixture(scope="module")
def cases_dir(tmp_path_factory):
    items = [
        *(
            make_taxed_item(f"icms {diff}", icms=diff)
            for diff in (0.02, 0.03, 10, 10.01, 50, 50.01, -75)
        ),
        *(make_taxed_item(f"pis {diff}", pis=diff) for diff in (5, 5.01, 20, 20.01)),
        make_taxed_item("both", icms=45, pis=4),
        make_taxed_item("no icms", icms=None, pis=6),
        make_taxed_item("unchecked", icms=None),
    ]
    headers = [header(row[INVOICE_KEY], emit_cnpj="1") for row in items]
    headers += [header("test", ambiente="2"), header("unknown", ambiente=None)]
    items += [make_taxed_item(key, icms=99) for key in ("test", "unknown", "orphan")]
    return write_tables(tmp_path_factory.mktemp("cases"), items=items, headers=headers)


def test_alerts_are_sorted_by_severity_and_ranked_by_discrepancy(spark, cases_dir):
    alerts = collect_rows(gold.gold_alerts(spark, cases_dir))
    assert [
        (row["severidade"], row[INVOICE_KEY], row["prioridade"]) for row in alerts
    ] == [
        ("ALTA", "icms -75", 1),
        ("ALTA", "icms 50.01", 2),
        ("ALTA", "pis 20.01", 5),
        ("MÉDIA", "icms 50", 3),
        ("MÉDIA", "both", 4),
        ("MÉDIA", "pis 20", 6),
        ("MÉDIA", "icms 10.01", 7),
        ("MÉDIA", "pis 5.01", 9),
        ("MÉDIA", "no icms", 12),
        ("BAIXA", "icms 10", 8),
        ("BAIXA", "pis 5", 10),
        ("BAIXA", "icms 0.03", 11),
    ]
    assert alerts[4]["descricao_problema"] == (
        "ICMS: declarado R$57.0 vs calculado R$12.0 (dif: R$45.0)"
        " | PIS: declarado R$6.0 vs calculado R$2.0 (dif: R$4.0)"
    )


def test_inconsistency_flag_is_null_when_taxes_cannot_be_validated(spark, cases_dir):
    invoices = {
        row[INVOICE_KEY]: row
        for row in collect_rows(silver.silver_invoices(spark, cases_dir))
    }
    actual = {
        key: (
            invoices[key]["nota_tem_inconsistencia"],
            invoices[key]["pct_itens_inconsistentes"],
        )
        for key in ("icms 0.02", "no icms", "unchecked")
    }
    assert actual == {
        "icms 0.02": (False, 0),
        "no icms": (True, 100),
        "unchecked": (None, None),
    }


def test_excludes_test_invoices_unless_requested(spark, cases_dir):
    def get_invoice_counts(**kwargs):
        suppliers_df = gold.gold_supplier_taxes(spark, cases_dir, **kwargs)
        return suppliers_df.select("emit_cnpj", "qtd_notas").collect()

    assert get_invoice_counts() == [("1", 14)]
    assert get_invoice_counts(keep_test_invoices=True) == [("1", 14), (None, 3)]


def test_monthly_trend_and_cfop_profile_are_sorted(spark, awkward_dir, like_a_cluster):
    *months, last = [
        row["ano_mes"]
        for row in collect_rows(gold.gold_monthly_trend(spark, awkward_dir))
    ]
    assert months == sorted(months) and last is None
    totals = [
        row["valor_total"]
        for row in collect_rows(gold.gold_cfop_profile(spark, awkward_dir))
    ]
    assert totals == sorted(totals, reverse=True)
