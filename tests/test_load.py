from dataclasses import replace

import pytest

from conferente.audits.loads import changed_loaded_files
from conferente.functions.identifiers import item_id
from conferente.plans import load
from conferente.schemas import FILES, HEADERS, ITEMS, INVOICE_KEY, LEDGER
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.documents import document, line
from tests.support.sequential import InMemoryWarehouse, parse_inbox, pick
from tests.support.tables import timestamp_at, item, make_file_row, write_rows


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_sequentially(data_dir):
    warehouse = InMemoryWarehouse(data_dir)
    warehouse.load(parse_inbox(data_dir))
    return warehouse


def test_invoices_match_sequential_load(spark, data_dir):
    actual_df = load.inbox_load(spark, data_dir)
    expected = [
        pick(row, *actual_df.columns) for row in load_sequentially(data_dir).invoices()
    ]
    assert_same_rows(actual_df, expected)


def test_ledger_matches_sequential_load(spark, data_dir):
    ledger_before = InMemoryWarehouse(data_dir).ledger
    ledger_after = load_sequentially(data_dir).ledger
    attempted = {
        name for name in parse_inbox(data_dir) if ledger_before.get(name) != "sucesso"
    }
    rows = collect_rows(load.inbox_load_ledger(spark, data_dir))
    assert sorted((row["arquivo"], row["status"]) for row in rows) == sorted(
        ledger_after.items()
    )
    assert {row["arquivo"] for row in rows if row["attempted"]} == attempted
    assert all(
        r["has_details"] == (r["status"] == "erro") for r in rows if r["attempted"]
    )


def test_rejected_files_match_sequential_load_and_are_retried(spark, data_dir):
    def is_rejected(file):
        return any(
            row["valor_produto"] is None or row["valor_produto"] < 0
            for row in file.items
        )

    warehouse = InMemoryWarehouse(data_dir)
    inbox = parse_inbox(data_dir)
    expected = []
    rejected = {
        name: replace(f, reason="storage")
        for name, f in inbox.items()
        if is_rejected(f)
    }
    for run, files in enumerate([inbox | rejected, inbox], start=1):
        attempted = {
            name: f
            for name, f in files.items()
            if warehouse.ledger.get(name) != "sucesso"
        }
        warehouse.load(files)
        expected += [
            {"run": run, "arquivo": name, "status": file.status, INVOICE_KEY: file.key}
            | {"cause": file.reason if file.reason in (None, "storage") else "document"}
            | {"stored_from": warehouse.headers.get(file.key, {}).get("arquivo_origem")}
            | {"qtd_itens": len(warehouse.items[file.key])}
            for name, file in attempted.items()
        ]
    assert_same_rows(load.inbox_load_storage_errors(spark, data_dir), expected)


def test_initial_load_matches_sequential_load(spark, data_dir):
    warehouse = InMemoryWarehouse()
    samples = parse_inbox(data_dir, "samples")
    warehouse.load(samples)
    invoices_by_file = {row["arquivo_origem"]: row for row in warehouse.invoices()}
    expected = [
        {
            "arquivo": name,
            "status": file.status,
            INVOICE_KEY: file.key,
            "is_current": name in invoices_by_file,
        }
        | {
            column: invoices_by_file.get(name, {}).get(column)
            for column in ("qtd_itens", "vnf_total")
        }
        for name, file in samples.items()
    ]
    assert_same_rows(load.manual_first_load(spark, data_dir), expected)


def test_loaded_file_audit_matches_sequential_audit(spark, data_dir):
    warehouse = InMemoryWarehouse(data_dir)

    def get_expected_verdict(name, file):
        if file.reason:
            return "unreadable"
        if file.key not in warehouse.headers:
            return "not_stored"
        if warehouse.headers[file.key]["arquivo_origem"] != name:
            return "other_file"
        is_unchanged = (
            pick(warehouse.headers[file.key], *file.header) == file.header
            and warehouse.totals.get(file.key) == file.totals
            and sorted(warehouse.items[file.key], key=str)
            == sorted(file.items, key=str)
        )
        return "same" if is_unchanged else "changed"

    expected = [
        {
            "arquivo": name,
            INVOICE_KEY: file.key,
            "verdict": get_expected_verdict(name, file),
        }
        for name, file in parse_inbox(data_dir).items()
        if warehouse.ledger.get(name) == "sucesso"
    ]
    assert_same_rows(changed_loaded_files(spark, data_dir), expected)


def test_all_files_are_pending_when_ledger_is_missing(spark, tmp_path):
    write_rows(
        tmp_path / f"{FILES.name}.parquet", FILES, [make_file_row("raw/a.xml", b"")]
    )
    assert load.pending_files(spark, str(tmp_path)).collect() == [("a.xml", None)]


def test_large_files_are_recorded_in_ledger_with_limited_memory(spark, bulky_inbox):
    data_dir, num_files = bulky_inbox
    ledger_df = load.inbox_load_ledger(spark, data_dir)
    assert ledger_df.groupBy("status", "attempted").count().collect() == [
        ("sucesso", True, num_files)
    ]


def test_large_files_are_rejected_and_retried_with_limited_memory(spark, bulky_inbox):
    data_dir, num_files = bulky_inbox
    runs_df = load.inbox_load_storage_errors(
        spark, data_dir, {"free": lambda i: i.valor_produto == 0}
    )
    outcomes = runs_df.groupBy("run", "status", "cause").count().collect()
    assert sorted(outcomes) == [
        (1, "erro", "storage", num_files),
        (2, "sucesso", None, num_files),
    ]


def test_large_loaded_files_are_audited_with_limited_memory(spark, bulky_inbox):
    data_dir, num_files = bulky_inbox
    success_fields = {"status": "sucesso", "processado_em": timestamp_at()}
    ledger_rows = [{"arquivo": f"{n}.xml", **success_fields} for n in range(num_files)]
    write_rows(f"{data_dir}/{LEDGER.name}.parquet", LEDGER, ledger_rows)
    original_conf = spark.conf.getAll
    verdicts = changed_loaded_files(spark, data_dir).collect()
    assert sorted(verdicts) == sorted(
        (f"{n}.xml", str(n), "not_stored") for n in range(num_files)
    )
    assert spark.conf.getAll == original_conf
