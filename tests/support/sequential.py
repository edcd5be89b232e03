"""Sequential reference implementation of parsing and loading, using minidom and no Spark."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from itertools import groupby
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from conferente import schemas
from conferente.schemas import INVOICE_KEY
from conferente.sources.invoice_xml import EXAMPLE_NAMESPACE
from tests.support.tables import read_rows

# Source XML tag for each column, in schema order.
_HEADER_TAGS = "nNF serie dhEmi natOp tpNF tpAmb", "CNPJ xNome IE", "CNPJ xNome IE"
_ITEM_TEXT_TAGS = "cProd xProd NCM CFOP uCom"
_ITEM_NUMERIC_TAGS = (
    "qCom vUnCom vProd",
    "vBC pICMS vICMS",
    "pPIS vPIS",
    "pCOFINS vCOFINS",
)
_TOTAL_TAGS = "vBC vICMS vPIS vCOFINS vProd vNF"


@dataclass
class ParsedFile:
    reason: str | None = None
    key: str | None = None
    header: dict = field(default_factory=dict)
    items: list = field(default_factory=list)
    totals: dict = field(default_factory=dict)

    @property
    def status(self):
        return "erro" if self.reason else "sucesso"


def parse(content):
    try:
        if content.startswith(b"\xff\xfe\0\0"):
            content = content.decode("utf-32")
        document = minidom.parseString(content)
    except (ExpatError, LookupError):
        return ParsedFile("malformed")
    entities = document.doctype.entities if document.doctype else ()
    if any(entities.item(n).systemId for n in range(len(entities))):
        return ParsedFile("malformed")
    invoices = _find_descendants(document.documentElement, "infNFe")
    if not invoices:
        return ParsedFile("not_invoice")
    invoice = invoices[0]
    header_blocks = [_find_children(invoice, tag) for tag in ("ide", "emit", "dest")]
    lines = _find_children(invoice, "det")
    totals = _find_descendants(invoice, "ICMSTot")
    if not all(
        [*header_blocks, totals, *(_find_children(line, "prod") for line in lines)]
    ):
        return ParsedFile("missing_block")
    raw_item_numbers = [line.getAttribute("nItem") for line in lines]
    for text in filter(None, raw_item_numbers):
        if (
            not re.fullmatch("[+-]?[0-9]+", text.strip())
            or not -(2**31) <= int(text) < 2**31
        ):
            return ParsedFile("bad_item_number")
    if not invoice.getAttribute("Id"):
        return ParsedFile("missing_key")
    item_numbers = [int(text) if text else None for text in raw_item_numbers]
    if len(set(item_numbers)) < len(item_numbers):
        return ParsedFile("repeated_item_number")
    header_values = [
        text
        for block, tags in zip(header_blocks, _HEADER_TAGS)
        for text in _extract_texts(block, tags)
    ]
    return ParsedFile(
        key=invoice.getAttribute("Id").replace("NFe", ""),
        header=dict(zip(schemas.HEADER_FIELDS, header_values, strict=True)),
        items=[
            _item(line, item_number) for line, item_number in zip(lines, item_numbers)
        ],
        totals=dict(
            zip(
                schemas.TOTAL_FIELDS,
                map(_parse_number, _extract_texts(totals, _TOTAL_TAGS)),
                strict=True,
            )
        ),
    )


def parse_inbox(data_dir, folder="raw"):
    """Parse every invoice file in `folder` and return the results keyed by file name."""
    files = read_rows(data_dir, schemas.FILES)
    path_matches = (
        (re.fullmatch(rf"{folder}/([^/]*\.xml)", f["caminho"]), f["conteudo"])
        for f in files
    )
    return {match[1]: parse(content) for match, content in path_matches if match}


class InMemoryWarehouse:
    """The header, item, totals and ledger tables, stored as dictionaries."""

    def __init__(self, data_dir=None):
        def read_table(table):
            return read_rows(data_dir, table) if data_dir else []

        self.headers = {row[INVOICE_KEY]: row for row in read_table(schemas.HEADERS)}
        self.totals = {
            row[INVOICE_KEY]: pick(row, *schemas.TOTAL_FIELDS)
            for row in read_table(schemas.TOTALS)
        }
        self.ledger = {
            row["arquivo"]: row["status"] for row in read_table(schemas.LEDGER)
        }
        self.items = defaultdict(list)
        for row in read_table(schemas.ITEMS):
            self.items[row[INVOICE_KEY]].append(pick(row, *schemas.ITEM_FIELDS))

    def load(self, parsed_files):
        status_counts = Counter(sucesso=0, ignorado=0, erro=0)
        for name, file in sorted(parsed_files.items()):
            if self.ledger.get(name) == "sucesso":
                status_counts["ignorado"] += 1
                continue
            status_counts[file.status] += 1
            self.ledger[name] = file.status
            if not file.reason:
                self.headers[file.key] = {
                    INVOICE_KEY: file.key,
                    "arquivo_origem": name,
                    **file.header,
                }
                self.items[file.key], self.totals[file.key] = file.items, file.totals
        return dict(status_counts)

    def invoices(self):
        """Yield each header with its item count, total product value and invoice total."""
        for key, header in self.headers.items():
            amounts = [item["valor_produto"] for item in self.items[key]]
            amounts = [amount for amount in amounts if amount is not None]
            yield header | {
                "qtd_itens": len(self.items[key]),
                "total_produtos": round(sum(amounts), 2) if amounts else None,
                "vnf_total": self.totals.get(key, {}).get("vnf_total"),
            }


def pick(row, *columns):
    return {column: row[column] for column in columns}


def _find_descendants(element, tag):
    return list(element.getElementsByTagNameNS(EXAMPLE_NAMESPACE, tag))


def _find_children(element, tag):
    return [
        child
        for child in _find_descendants(element, tag)
        if child.parentNode is element
    ]


def _extract_texts(blocks, tags):
    """Yield the text of each tag in the first block, or None if the block or text is missing."""
    for tag in tags.split():
        elements = _find_children(blocks[0], tag) if blocks else []
        texts = [
            "".join(node.data for node in nodes)
            for element in elements
            for is_text, nodes in groupby(
                element.childNodes, lambda n: isinstance(n, minidom.Text)
            )
            if is_text
        ]
        yield next((text.strip() for text in texts if text), None)


def _parse_number(text):
    try:
        return float(text) if text and set(text) <= set("0123456789+-.eE") else None
    except ValueError:
        return None


def _item(line, item_number):
    product = _find_children(line, "prod")
    tax_groups = [
        [
            group
            for taxes in _find_children(line, "imposto")[:1]
            for tax_element in _find_descendants(taxes, tax)
            for group in _find_children(tax_element, "*")
        ]
        for tax in ("ICMS", "PIS", "COFINS")
    ]
    blocks_with_tags = zip([product, *tax_groups], _ITEM_NUMERIC_TAGS)
    numeric_values = [
        _parse_number(text)
        for block, tags in blocks_with_tags
        for text in _extract_texts(block, tags)
    ]
    values = [item_number, *_extract_texts(product, _ITEM_TEXT_TAGS), *numeric_values]
    return dict(zip(schemas.ITEM_FIELDS, values, strict=True))
