from collections import Counter

import pytest

from conferente.plans import extract
from conferente.runtime.frames import literal_frame
from conferente.schemas import INVOICE_KEY
from conferente.sources.inbox import FolderInbox
from conferente.sources.invoice_xml import (
    EXAMPLE_NAMESPACE,
    OFFICIAL_NAMESPACE,
    parse_files,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.documents import (
    CASES,
    document,
    make_invoice_xml,
    wrap_in_envelope,
    write_folder,
)
from tests.support.sequential import parse_inbox


@pytest.fixture(scope="module")
def inbox(spark, tmp_path_factory):
    contents = {name: content for name, (content, _) in CASES.items()}
    contents |= dict.fromkeys(
        ["a.XML", "a.xml.tmp", "k=v/a.xml", "folder.xml/a.xml"], document()
    )
    return FolderInbox(spark, write_folder(tmp_path_factory.mktemp("in box"), contents))


@pytest.fixture(scope="module")
def parsed(inbox):
    return {
        row["arquivo"]: row
        for row in collect_rows(parse_files(inbox.files(), EXAMPLE_NAMESPACE))
    }


def test_each_inbox_file_has_expected_error_reason(parsed):
    assert {name: row["reason"] for name, row in parsed.items()} == {
        name: reason for name, (_, reason) in CASES.items()
    }


@pytest.mark.parametrize(
    "name, issuer",
    [
        ("prefixed.xml", "Fábrica Fictícia"),
        ("latin1 çã.xml", "Fábrica Fictícia"),
        ("utf16.xml", "Fábrica Fictícia"),
        ("utf32.xml", "Fábrica Fictícia"),
        ("cdata.xml", "A&Bç"),
        ("padded.xml", "A  B"),
        ("blank.xml", ""),
        ("repeated.xml", "one"),
        ("foreign.xml", None),
    ],
)
def test_extracts_text_from_first_non_empty_element(parsed, name, issuer):
    assert parsed[name]["emit_nome"] == issuer


def test_strips_all_key_prefixes_and_uses_first_invoice(parsed):
    keys = [
        parsed[name][INVOICE_KEY]
        for name in ("odd_key.xml", "bare_key.xml", "two_invoices.xml")
    ]
    assert keys == ["nfe31", "", "24"]


def test_non_decimal_values_parse_as_null(parsed):
    amounts = [item["valor_produto"] for item in parsed["numbers.xml"]["itens"]]
    assert amounts == [7.0, 0.5, 5.0, 125.0, -3.0] + [None] * 7
    assert [item["num_item"] for item in parsed["item_numbers.xml"]["itens"]] == [
        None,
        1,
        -(2**31),
    ]


def test_missing_fields_are_not_filled_from_later_tax_groups(parsed):
    (item,) = parsed["two_groups.xml"]["itens"]
    assert (item["icms_bc"], item["icms_aliquota"], item["pis_aliquota"]) == (
        1.0,
        None,
        None,
    )


def test_defaults_to_official_namespace(spark, tmp_path):
    files = {
        "real.xml": wrap_in_envelope(make_invoice_xml(), namespace=OFFICIAL_NAMESPACE),
        "b.xml": document("2"),
    }
    headers_df = extract.extract_headers(
        FolderInbox(spark, write_folder(tmp_path, files))
    )
    assert headers_df.select("arquivo_origem", "numero_nf").collect() == [
        ("real.xml", "010")
    ]


def test_missing_file_or_folder_does_not_raise(spark, inbox, tmp_path):
    missing_file_df = inbox.files(
        literal_frame(spark, [["gone.xml"]], "arquivo string")
    )
    assert parse_files(missing_file_df).select("status", "reason").collect() == [
        ("erro", "malformed")
    ]
    assert FolderInbox(spark, tmp_path / "missing").files().isEmpty()


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_extraction_matches_sequential_parser(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    files = parse_inbox(data_dir)
    valid_files = [
        ({"arquivo_origem": n, INVOICE_KEY: f.key}, f)
        for n, f in files.items()
        if not f.reason
    ]
    assert_same_rows(
        extract.xml_file_verdicts(spark, data_dir),
        [
            {"arquivo": name, "status": f.status, "reason": f.reason}
            for name, f in files.items()
        ],
    )
    assert_same_rows(
        extract.xml_headers(spark, data_dir), [ids | f.header for ids, f in valid_files]
    )
    assert_same_rows(
        extract.xml_totals(spark, data_dir), [ids | f.totals for ids, f in valid_files]
    )
    assert_same_rows(
        extract.xml_items(spark, data_dir),
        [ids | item for ids, f in valid_files for item in f.items],
    )
    summary = (
        extract.xml_parse_summary(spark, data_dir).select("reason", "files").collect()
    )
    assert dict(summary) == Counter(file.reason for file in files.values())
