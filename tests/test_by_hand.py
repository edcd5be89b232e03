"""Boundary tests for reports and audits, checked against hand-computed results."""

import math
from itertools import count

import pytest

from conferente.analytics.states import state_trade_flows
from conferente.jobs import JOBS
from conferente.schemas import INVOICE_KEY
from tests.support.tables import timestamp_at, make_delivery, header, item, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job and collects all or selected columns as a set of tuples."""

    def run_job(job_name, *columns, **tables):
        rows = (
            JOBS[job_name](spark, write_tables(tmp_path, **tables))
            .select(*columns or "*")
            .collect()
        )
        assert len(set(rows)) == len(rows)
        return set(map(tuple, rows))

    return run_job


def make_sales_tables(*invoices):
    """Build single-item invoices from (seller, buyer, date, item fields) tuples, keyed from 0."""
    return {
        "headers": [
            header(str(n), emit_cnpj=seller, dest_cnpj=buyer, data_emissao=issue_date)
            for n, (seller, buyer, issue_date, _) in enumerate(invoices)
        ],
        "items": [item(str(n), **fields) for n, (*_, fields) in enumerate(invoices)],
    }


def make_single_invoice_tables(*lines):
    items = [item("1", number, **fields) for number, fields in enumerate(lines)]
    return {"headers": [header("1", emit_cnpj="A")], "items": items}


def test_numbering_audit_flags_gaps_and_reused_numbers(run):
    numbers = ["2", "3", "003", "7", "9", "x", "1234567890"]
    headers = [header(n, emit_cnpj="A", serie="1", numero_nf=n) for n in numbers]
    headers += [header("test", emit_cnpj="A", serie="1", numero_nf="8", ambiente="2")]
    headers += [header("other", emit_cnpj="A", serie="2", numero_nf="5")]
    assert run("numbering_audit", headers=headers) == {
        ("A", "1", "reused", 3, 3, 2),
        ("A", "1", "gap", 4, 6, 3),
        ("A", "1", "gap", 8, 8, 1),
    }


def test_double_billing_window_is_three_days_inclusive(run):
    dates = ["2024-02-27", "2024-03-01", "2024-03-05", "2024-03-05", "2024-03-05"]
    totals = [
        {INVOICE_KEY: str(n), "vnf_total": 10.01 if n == 4 else 10.0} for n in range(5)
    ]
    result = run(
        "double_billing",
        **make_sales_tables(*(("A", "B", date, {}) for date in dates)),
        totals=totals,
    )
    assert result == {("1", "0", "A", "B", 10.0, 3), ("3", "2", "A", "B", 10.0, 0)}


def test_tax_cube_counts_distinct_invoices_and_separates_subtotals_from_nulls(run):
    tables = make_single_invoice_tables(
        {"cfop": "5102", "ncm": "84000000", "valor_produto": 0.1},
        {"cfop": "5102", "ncm": None, "valor_produto": 0.2},
    )
    detail_rows = {
        (level, 1, 1, amount) for level in (0, 2, 4, 6) for amount in (0.1, 0.2)
    }
    subtotal_rows = {(level, 2, 1, 0.3) for level in (1, 3, 5, 7)}
    result = run("tax_cube", "level", "qtd_itens", "qtd_notas", "valor_total", **tables)
    assert result == detail_rows | subtotal_rows


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([80.0, 15.0, 5.0, -1.0], {(1, 0.8, "A"), (2, 0.95, "B"), (3, 1.0, "C")}),
        ([79.99, 15.0, 5.01], {(1, 0.7999, "A"), (2, 0.9499, "A"), (3, 1.0, "B")}),
        ([1e22, 100.0, 50.0], {(1, 1.0, "A"), (2, 1.0, "C"), (3, 1.0, "C")}),
        ([1e31, 1e31], {(1, 0.5, "A"), (2, 1.0, "A")}),
    ],
)
def test_supplier_abc_assigns_pareto_classes(run, amounts, expected):
    tables = make_sales_tables(
        *((str(n), "B", None, {"valor_produto": x}) for n, x in enumerate(amounts))
    )
    columns = ("ranking_volume", "cumulative_share", "abc_class")
    assert run("supplier_abc", *columns, **tables) == expected


def test_monthly_growth_handles_year_boundary_and_missing_month(run):
    monthly_amounts = {"2023-12": 100.0, "2024-01": 150.0, "2024-03": 30.0}
    fields_by_month = {
        m: {"valor_produto": x, "pis_valor_declarado": x / 10}
        for m, x in monthly_amounts.items()
    }
    tables = make_sales_tables(
        *(
            ("A", "B", f"{month}-31", fields)
            for month, fields in fields_by_month.items()
        )
    )
    assert run("supplier_month_growth", **tables) == {
        ("A", "2023-12", 1, 100.0, 10.0, None, 100.0, 10.0),
        ("A", "2024-01", 1, 150.0, 15.0, 1.5, 250.0, 15.0),
        ("A", "2024-02", 0, 0.0, 0.0, 0.0, 250.0, 15.0),
        ("A", "2024-03", 1, 30.0, 3.0, None, 180.0, 18.0),
    }


def test_icms_credit_carries_forward_over_three_months(run):
    trades = [(None, "A", 1, 100.0), ("A", None, 2, 30.0), ("A", None, 4, 30.1)]
    trades += [("A", None, 5, 50.0), (None, "A", 6, 5.0)]
    tables = make_sales_tables(
        *((a, b, f"2024-0{m}-01", {"icms_valor_declarado": x}) for a, b, m, x in trades)
    )
    assert run("icms_credit_carry_forward", **tables) == {
        ("A", "2024-01", 0.0, 100.0, 0.0, 100.0),
        ("A", "2024-02", 30.0, 0.0, 0.0, 70.0),
        ("A", "2024-04", 30.1, 0.0, 0.0, 39.9),
        ("A", "2024-05", 50.0, 0.0, 10.1, 0.0),
        ("A", "2024-06", 0.0, 5.0, 0.0, 5.0),
    }


def test_linear_forecast_is_clamped_at_zero_and_requires_six_months(run):
    declining_taxes = zip(count(7), [65.0, 55.0, 45.0, 35.0, 25.0, 15.0])
    trades = [*(("A", month, tax) for month, tax in declining_taxes), ("young", 8, 1.0)]
    tables = make_sales_tables(
        *(
            (a, None, f"2024-{m:02}-01", {"pis_valor_declarado": x})
            for a, m, x in trades
        )
    )
    assert sorted(run("supplier_tax_forecast", **tables)) == [
        ("A", "2025-01", 6, pytest.approx(5.0)),
        ("A", "2025-02", 6, 0.0),
        ("A", "2025-03", 6, 0.0),
    ]


def test_rate_outliers_require_five_items_and_80_percent_modal_share(run):
    rates_by_ncm = {
        "a": [12, 12, 12, 12, 18],
        "b": [12, 12, 12, 18],
        "c": [12] * 7 + [18, 18],
    }
    lines = (
        {"ncm": ncm, "cfop": "5102", "icms_aliquota": rate, "valor_produto": 50.0}
        for ncm, rates in rates_by_ncm.items()
        for rate in rates
    )
    result = run("icms_rate_outliers", **make_single_invoice_tables(*lines))
    assert result == {("1", 4, "A", "a", "5102", 18.0, 12.0, 5, 3.0)}


def test_price_outliers_use_lower_median_for_even_counts(run):
    prices = [2.99, 3.0, 9.0, 9.0, 9.0, 20.0, 20.0, 20.0, 27.0, 27.01, 0.0]
    lines = (
        {"codigo_produto": "P", "unidade": "UN", "valor_unitario": x} for x in prices
    )
    assert run("unit_price_outliers", **make_single_invoice_tables(*lines)) == {
        ("1", 0, "P", "UN", 2.99, 9.0, 10, "low"),
        ("1", 9, "P", "UN", 27.01, 9.0, 10, "high"),
    }


def test_ncm_conflicts_break_mode_ties_by_smallest_code(run):
    codes = ["84000001", "84000001", "85000000", "85000000", "84000002", "8"]
    lines = (
        {"codigo_produto": "P", "ncm": code, "valor_produto": 1.5} for code in codes
    )
    assert run("ncm_conflicts", **make_single_invoice_tables(*lines)) == {
        ("P", "A", "85000000", "84000001", 2, 3.0, True),
        ("P", "A", "84000002", "84000001", 1, 1.5, False),
    }


def test_return_matches_latest_sale_on_or_before_its_date(run):
    sale_item, return_item = (
        {"codigo_produto": "P", "cfop": code} for code in ("5102", "5202")
    )
    trades = [("A", "B", f"2024-01-{day}", sale_item) for day in (10, 12, 12, 20)]
    trades += [("B", "A", f"2024-01-{day:02}", return_item) for day in (9, 19, 20)]
    result = run(
        "returns_matched_to_sales",
        INVOICE_KEY,
        "sale_key",
        "days_since_sale",
        **make_sales_tables(*trades),
    )
    assert result == {("4", None, None), ("5", "2", 7), ("6", "3", 0)}


def test_statutory_rate_audit_flags_invalid_rates(run):
    tables = make_single_invoice_tables(
        {
            "cfop": "5102",
            "icms_aliquota": 18.0,
            "pis_aliquota": 1.65,
            "cofins_aliquota": 7.6,
        },
        {"pis_aliquota": 99.0, "cofins_aliquota": 99.0},
        {"pis_aliquota": 16.5, "cofins_aliquota": 7.6},
        {"cfop": "5102", "icms_aliquota": -5.0},
        {"cfop": "2102", "icms_aliquota": 18.0},
        {"pis_aliquota": 0.65, "cofins_aliquota": 7.6},
        {"cfop": "6102", "icms_aliquota": 12.0, "pis_aliquota": 0.0},
    )
    assert run("statutory_rate_audit", "num_item", "problem", **tables) == {
        (1, "unlisted_pis_rate"),
        (1, "unlisted_cofins_rate"),
        (2, "unlisted_pis_rate"),
        (3, "icms_out_of_range"),
        (4, "interstate_rate"),
        (5, "mixed_regimes"),
        (6, "lone_contribution"),
    }


def test_operation_code_audit_flags_conflicts_with_header_or_other_items(run):
    codes = {
        "fine": ["5102", "5405"],
        "inward": ["5102", "1102"],
        "mixed": ["5102", "6102"],
    }
    items = [
        item(key, n, cfop=code) for key in codes for n, code in enumerate(codes[key])
    ]
    result = run(
        "operation_code_audit",
        INVOICE_KEY,
        "problem",
        headers=map(header, codes),
        items=items,
    )
    assert result == {("inward", "wrong_direction"), ("mixed", "mixed_reach")}


@pytest.fixture
def corrected():
    """Return tables with a March invoice and a correction dated April with new items and ICMS."""

    def make_items(declared_icms):
        base_fields = {"valor_produto": 100.0, "icms_aliquota": 10.0}
        for tax in ("pis", "cofins"):
            base_fields |= {f"{tax}_aliquota": 0.0, f"{tax}_valor_declarado": 0.0}
        return [
            base_fields | {"num_item": n, "icms_valor_declarado": x}
            for n, x in declared_icms.items()
        ]

    before = make_items({None: 11.0, 1: 30.0, 2: 15.0})
    after = make_items({None: 70.0, 2: 15.0, 3: 9.0})
    return {
        "headers": [header("1")],
        "items": [item("1", **fields) for fields in before],
        "deliveries": [make_delivery(7, "1", 0, after, data_emissao="2024-04-01")],
    }


def test_correction_restates_both_months(run, corrected):
    assert run("month_restatement", **corrected) == {
        ("2024-03", 1, 0, 300.0, 0.0, 56.0, 0.0, -56.0),
        ("2024-04", 0, 1, 0.0, 300.0, 0.0, 94.0, 94.0),
    }


def test_alert_and_item_diffs_match_null_item_numbers(run, corrected):
    assert run("alert_changes", **corrected) == {
        ("1", None, "changed", "BAIXA", "ALTA", 1.0, 60.0),
        ("1", 1, "closed", "MÉDIA", None, 20.0, None),
        ("1", 3, "opened", None, "BAIXA", None, 1.0),
    }
    assert run("invoice_correction_diff", **corrected) == {
        ("1", None, 7, "changed", "icms_valor_declarado", 100.0, 100.0),
        ("1", 1, 7, "removed", None, 100.0, None),
        ("1", 3, 7, "added", None, None, 100.0),
    }


def test_profile_handles_special_floats_and_tied_strings(run):
    amounts = [0.0, -0.0, math.nan, math.nan, math.inf, 2.0, 3.0, None]
    units = ["b", "b", "a", "a", "", "😀😀", None, None]
    items = [
        item("1", id=2**60 + n, valor_produto=amount, unidade=unit)
        for n, (amount, unit) in enumerate(zip(amounts, units))
    ]
    profile = {row[:2]: row[2:] for row in run("warehouse_profile", items=items)}
    assert profile["nfe_itens", "valor_produto"] == (
        8,
        1,
        5,
        *[None] * 4,
        0.0,
        0.0,
        3.0,
        None,
        None,
    )
    assert profile["nfe_itens", "unidade"] == (8, 2, 4, 1, 2, "a", 2, *[None] * 5)
    assert profile["nfe_itens", "id"][:3] == (8, 0, 8)
    assert (
        profile["nfe_itens", "carregado_em"][-1].timestamp()
        == timestamp_at().timestamp()
    )
    assert profile["nfe_totais", INVOICE_KEY] == (0, 0, 0, 0, *[None] * 8)
