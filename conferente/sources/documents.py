"""Read files and extract XML fields. This is the only per-row Python code in the invoice jobs.

Spark's built-in XML functions don't resolve namespaces, can't search for an element at arbitrary
depth, and ignore a file's declared encoding. This module handles those cases on Arrow batches in
executor tasks and returns raw strings. Casting and validation are left to column expressions.

The module is pickled by value, so executors don't need the package installed.
"""

import codecs
import os
import re
from collections.abc import Iterator
from itertools import islice
from xml.etree.ElementTree import (
    Element,
    ParseError,
    TreeBuilder,
    XMLParser,
    fromstring,
)

import pyarrow as pa
from pyarrow import fs

from conferente.runtime.task_files import resolve_file_system

# Mappings from NF-e XML element to output column, grouped by enclosing block.
HEADER_ELEMENTS = {
    "ide": {
        "natOp": "natureza_operacao",
        "serie": "serie",
        "nNF": "numero_nf",
        "dhEmi": "data_emissao",
        "tpNF": "tipo_nf",
        "tpAmb": "ambiente",
    },
    "emit": {"CNPJ": "emit_cnpj", "xNome": "emit_nome", "IE": "emit_ie"},
    "dest": {"CNPJ": "dest_cnpj", "xNome": "dest_nome", "IE": "dest_ie"},
}
ITEM_ELEMENTS = {
    "prod": {
        "cProd": "codigo_produto",
        "xProd": "descricao_produto",
        "NCM": "ncm",
        "CFOP": "cfop",
        "uCom": "unidade",
        "qCom": "quantidade",
        "vUnCom": "valor_unitario",
        "vProd": "valor_produto",
    },
    "ICMS": {
        "vBC": "icms_bc",
        "pICMS": "icms_aliquota",
        "vICMS": "icms_valor_declarado",
    },
    "PIS": {"pPIS": "pis_aliquota", "vPIS": "pis_valor_declarado"},
    "COFINS": {"pCOFINS": "cofins_aliquota", "vCOFINS": "cofins_valor_declarado"},
}
TOTAL_ELEMENTS = {
    "ICMSTot": {
        "vBC": "vbc_total",
        "vICMS": "icms_total",
        "vPIS": "pis_total",
        "vCOFINS": "cofins_total",
        "vProd": "vprod_total",
        "vNF": "vnf_total",
    },
}

# Leading bytes that identify a document's encoding: byte-order marks, then '<?' in UTF-16.
_BOM_ENCODINGS = {
    codecs.BOM_UTF32_LE: "utf-32",
    codecs.BOM_UTF32_BE: "utf-32",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
    codecs.BOM_UTF8: "utf-8-sig",
    b"<\0?\0": "utf-16-le",
    b"\0<\0?": "utf-16-be",
}
_DECLARED_ENCODING = re.compile(
    rb"""<\?xml\s[^>]*?\bencoding\s*=\s*["']([\w.-]+)["']"""
)

_BYTES_PER_BATCH = 32 * 2**20
_NAMES_PER_BATCH = 100_000
# Python objects use several times the memory of their source XML, so flush to Arrow frequently.
_PYTHON_OBJECT_BYTES = 2**19
# Allocators retain freed buffers from batches this large, so worker memory would grow per batch.
_LARGE_BATCH_BYTES = 4 * 2**20


def _string_struct_type(
    blocks: dict[str, dict[str, str]], *extra_columns: str
) -> pa.StructType:
    columns = (column for block in blocks.values() for column in block.values())
    return pa.struct(dict.fromkeys((*extra_columns, *columns), pa.string()))


# `items` is null if no invoice was found. If parsing failed, `fault` holds the error message.
DOCUMENT_TYPE = pa.struct(
    {
        "fault": pa.string(),
        "missing_block": pa.string(),
        "fields": _string_struct_type(HEADER_ELEMENTS | TOTAL_ELEMENTS, "id"),
        "items": pa.list_(_string_struct_type(ITEM_ELEMENTS, "num_item")),
    }
)


class InvoiceReader:
    """Extracts the fields of a document's first invoice as strings, within one XML namespace.

    External entities are never fetched; a document that requires one is treated as malformed.
    """

    def __init__(self, namespace: str, with_item_fields: bool = True):
        self._with_item_fields = with_item_fields
        self._prefix = f"{{{namespace}}}"
        self._columns = {
            block: {
                self._prefix + element: column for element, column in columns.items()
            }
            for block, columns in (
                HEADER_ELEMENTS | ITEM_ELEMENTS | TOTAL_ELEMENTS
            ).items()
        }

    def read_batch(self, contents: pa.Array) -> pa.Array:
        """Parse each file's content into a `DOCUMENT_TYPE` struct."""
        if contents.nbytes > _LARGE_BATCH_BYTES:
            pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()
        chunks, documents, buffered_bytes = [], [], 0
        for content in (value.as_py() for value in contents):
            documents.append(self.read(content))
            buffered_bytes += len(content or b"")
            if buffered_bytes >= _PYTHON_OBJECT_BYTES:
                chunks.append(pa.array(documents, DOCUMENT_TYPE))
                documents, buffered_bytes = [], 0
        return pa.concat_arrays([*chunks, pa.array(documents, DOCUMENT_TYPE)])

    def read(self, content: bytes | None) -> dict:
        """Parse one file into a partial `DOCUMENT_TYPE` dict. Never raises on invalid content."""
        if content is None:
            return {"fault": "the file is gone"}
        # Keep comments and processing instructions as nodes so they delimit text like tags do.
        builder = TreeBuilder(insert_comments=True, insert_pis=True)
        try:
            root = fromstring(_decode(content), XMLParser(target=builder))
        except (ParseError, LookupError, ValueError) as error:
            return {"fault": str(error)}
        invoice = next(
            (e for e in root.iter(self._prefix + "infNFe") if e is not root), None
        )
        if invoice is None:
            return {}
        blocks = {name: invoice.find(self._prefix + name) for name in HEADER_ELEMENTS}
        blocks["ICMSTot"] = next(invoice.iter(self._prefix + "ICMSTot"), None)
        line_items = invoice.findall(self._prefix + "det")
        missing_blocks = [name for name, block in blocks.items() if block is None]
        missing_blocks += [
            "prod" for item in line_items if item.find(self._prefix + "prod") is None
        ]
        if missing_blocks:
            return {"missing_block": missing_blocks[0], "items": []}
        fields = {"id": invoice.get("Id")}
        for name, block in blocks.items():
            self._fill(fields, name, block)
        return {"fields": fields, "items": [self._item(item) for item in line_items]}

    def _item(self, line_item: Element) -> dict:
        item_number = line_item.get("nItem")
        item = {"num_item": item_number.strip() if item_number else None}
        if self._with_item_fields:
            self._fill(item, "prod", line_item.find(self._prefix + "prod"))
            if (taxes := line_item.find(self._prefix + "imposto")) is not None:
                for tax_name in ("ICMS", "PIS", "COFINS"):
                    self._fill(item, tax_name, self._first_group(taxes, tax_name))
        return item

    def _first_group(self, taxes: Element, tax_name: str) -> Element | tuple:
        """Return the child holding a tax's values, named after its regime (ICMS00, PISAliq...)."""
        for tax_element in taxes.iter(self._prefix + tax_name):
            for group in tax_element:
                if isinstance(group.tag, str) and group.tag.startswith(self._prefix):
                    return group
        return ()

    def _fill(self, row: dict, name: str, block: Element | tuple) -> None:
        """Set the block's columns in `row`, each to the first text node of its elements, trimmed."""
        columns_by_tag = self._columns[name]
        for element in block:
            column = columns_by_tag.get(element.tag)
            if column is not None and column not in row:
                if text := element.text or next(
                    (child.tail for child in element if child.tail), None
                ):
                    row[column] = text.strip()


def _decode(content: bytes) -> str:
    if encoding_match := _DECLARED_ENCODING.match(content):
        return content.decode(encoding_match[1].decode())
    detected_encodings = (
        encoding for bom, encoding in _BOM_ENCODINGS.items() if content.startswith(bom)
    )
    return content.decode(next(detected_encodings, "utf-8"))


def list_files(folder: str, _: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches of the file names in a directory (non-recursive), or nothing if it's missing."""
    file_system, path = resolve_file_system(folder)
    if isinstance(file_system, fs.LocalFileSystem) and os.path.isdir(path):
        # os.scandir is lazy, whereas Arrow would load the whole directory listing into memory.
        names = (entry.name for entry in os.scandir(path) if entry.is_file())
    else:
        entries = file_system.get_file_info(fs.FileSelector(path, allow_not_found=True))
        names = (entry.base_name for entry in entries if entry.is_file)
    while name_batch := list(islice(names, _NAMES_PER_BATCH)):
        yield pa.record_batch({"arquivo": name_batch})


def read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of file names and contents, with null content for files that no longer exist.

    Other read errors don't mean the file is invalid, so they fail the task and Spark retries it.
    """
    file_system, path = resolve_file_system(folder)
    schema = pa.schema({"arquivo": pa.string(), "conteudo": pa.binary()})
    rows, buffered_bytes = [], 0
    for name in (name for batch in batches for name in batch["arquivo"].to_pylist()):
        try:
            with file_system.open_input_file(f"{path}/{name}") as stream:
                content = stream.read()
        except FileNotFoundError:
            content = None
        rows.append({"arquivo": name, "conteudo": content})
        buffered_bytes += len(name) + len(content or b"")
        if buffered_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
