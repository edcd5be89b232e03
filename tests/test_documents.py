"""Tests for the per-file invoice reader, including property-based tests with Hypothesis."""

import tracemalloc
from unittest.mock import patch
from xml.sax.saxutils import escape

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from conferente.sources.documents import InvoiceReader, read_files
from conferente.sources.invoice_xml import EXAMPLE_NAMESPACE
from tests.support.documents import document, make_invoice_xml

READER = InvoiceReader(EXAMPLE_NAMESPACE)
deterministic_settings = settings(
    derandomize=True, database=None, deadline=None, max_examples=300
)


@deterministic_settings
@given(
    name=st.text(st.characters(categories=["L", "N", "P", "S", "Zs"]), min_size=1),
    encoding=st.sampled_from(
        ["UTF-8", "UTF-16", "UTF-32", "ISO-8859-1", "windows-1252", "ASCII"]
    ),
    prefix=st.sampled_from(["", "n"]),
    depth=st.integers(0, 40),
    indent=st.sampled_from(["", "\r\n\t"]),
)
def test_parsing_is_independent_of_xml_serialization(
    name, encoding, prefix, depth, indent
):
    element = f"<xNome>{escape(name)}</xNome>"
    body = make_invoice_xml(name=element).replace("><", f">{indent}<")
    if prefix:
        body = body.replace("<", f"<{prefix}:").replace(f"<{prefix}:/", f"</{prefix}:")
    namespace_attr = f'xmlns{prefix and ":"}{prefix}="{EXAMPLE_NAMESPACE}"'
    nested_body = "<w>" * depth + body + "</w>" * depth
    text = f"<?xml version='1.0' encoding='{encoding}'?><root {namespace_attr}>{nested_body}</root>"

    result = READER.read(text.encode(encoding, "xmlcharrefreplace"))
    assert result == READER.read(document(name=element))
    assert result["fields"]["emit_nome"] == name.strip()


@deterministic_settings
@given(
    start=st.integers(0, len(document())),
    length=st.integers(0, 60),
    replacement=st.binary(max_size=8),
)
def test_corrupt_file_does_not_affect_rest_of_batch(start, length, replacement):
    corrupted = document()[:start] + replacement + document()[start + length :]
    _, valid_record = READER.read_batch(
        pa.array([corrupted, document("2")])
    ).to_pylist()
    assert valid_record["fields"]["id"] == "NFe2"


@pytest.mark.parametrize(
    ("content", "value"),
    [
        ("A<!--x-->B", "A"),
        ("<!--x-->B", "B"),
        ("A<?x y?>B", "A"),
        ("<b>x</b>A<![CDATA[&]]>", "A&"),
    ],
)
def test_field_value_is_first_contiguous_text(content, value):
    xml_with_comment = document(name=f"<xNome>{content}</xNome>").replace(
        b"<ICMS>", b"<ICMS><!--x-->"
    )
    result = READER.read(xml_with_comment)
    assert (result["fields"]["emit_nome"], result["items"][0]["icms_bc"]) == (
        value,
        "100.00",
    )


def test_missing_file_yields_null_and_other_io_errors_propagate(tmp_path):
    def read_file(name):
        return next(
            read_files(f"file:{tmp_path}", [pa.record_batch({"arquivo": [name]})])
        )

    assert read_file("gone.xml")["conteudo"].to_pylist() == [None]
    (tmp_path / "unreadable.xml").mkdir()
    with pytest.raises(OSError):
        read_file("unreadable.xml")


def test_rejects_entity_expansion_attack():
    entities = "".join(
        f'<!ENTITY e{n} "' + f"&e{n - 1};" * 10 + '">' for n in range(1, 10)
    )
    xml_bomb = f'<!DOCTYPE a [<!ENTITY e0 "made up">{entities}]><a>&e9;</a>'
    assert "amplification" in READER.read(xml_bomb.encode())["fault"]


def test_large_batch_is_not_materialized_as_python_objects():
    contents = pa.array([None, *(document(str(n)) for n in range(10_000))])
    tracemalloc.start()
    try:
        result = READER.read_batch(contents)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < contents.nbytes
    assert result[0]["fault"].as_py() == "the file is gone"
    assert result[1:].field("fields").field("id").to_pylist() == [
        f"NFe{n}" for n in range(10_000)
    ]
    assert len(READER.read_batch(contents[:0])) == 0


@pytest.mark.parametrize("pool", ["default_memory_pool", "system_memory_pool"])
@pytest.mark.parametrize(("padding", "releases"), [(0, 0), (8 * 2**20, 1)])
def test_releases_unused_memory_before_large_batch(pool, padding, releases):
    with patch.object(pa, pool) as mock_pool:
        result = READER.read_batch(pa.array([document("1") + b" " * padding]))
    assert mock_pool.return_value.release_unused.call_count == releases
    assert result.field("fields").field("id").to_pylist() == ["NFe1"]
