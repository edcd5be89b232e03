"""Synthetic invoice XML for tests. The invalid files are intentionally corrupted."""

import codecs

from conferente.sources.invoice_xml import EXAMPLE_NAMESPACE

TAXES_XML = (
    "<imposto>"
    "<ICMS><ICMS00><vBC>100.00</vBC><pICMS>12.00</pICMS><vICMS>12.00</vICMS></ICMS00></ICMS>"
    "<PIS><PISAliq><vBC>7</vBC><pPIS>1.65</pPIS><vPIS>1.65</vPIS></PISAliq></PIS>"
    "<COFINS><COFINSAliq><pCOFINS>7.6</pCOFINS><vCOFINS>7.60</vCOFINS></COFINSAliq></COFINS>"
    "</imposto>"
)


def line(number="1", amount="100.00", taxes=TAXES_XML):
    attribute = "" if number is None else f' nItem="{number}"'
    return (
        f"<det{attribute}><prod><cProd>007</cProd><xProd>Peça de exemplo</xProd><NCM>84000000</NCM>"
        f"<CFOP>5102</CFOP><uCom>UN</uCom><qCom>1</qCom><vUnCom>100</vUnCom><vProd>{amount}</vProd>"
        f"</prod>{taxes}</det>"
    )


def make_invoice_xml(key="1", lines=None, name="<xNome>Fábrica Fictícia</xNome>"):
    return (
        f'<infNFe Id="NFe{key}"><ide><nNF>010</nNF><serie>1</serie><tpAmb>1</tpAmb><tpNF>1</tpNF>'
        "<dhEmi>2025-01-31T22:30:00-03:00</dhEmi></ide>"
        f"<emit><CNPJ>00000000000100</CNPJ>{name}</emit><dest><CNPJ>00000000000200</CNPJ></dest>"
        f"{''.join([line()] if lines is None else lines)}"
        "<total><ICMSTot><vProd>100.00</vProd><vNF>105.50</vNF></ICMSTot></total></infNFe>"
    )


def wrap_in_envelope(body, encoding="UTF-8", namespace=EXAMPLE_NAMESPACE):
    declaration = f'<?xml version="1.0" encoding="{encoding}"?>'
    return (
        f'{declaration}<nfeProc xmlns="{namespace}"><NFe>{body}</NFe></nfeProc>'.encode(
            encoding
        )
    )


def document(key="1", lines=None, **fields):
    return wrap_in_envelope(make_invoice_xml(key, lines, **fields))


def _rename_element(tag, content):
    return content.replace(f"{tag}>".encode(), b"other>")


def _make_prefixed_document(key):
    body = make_invoice_xml(key).replace("<", "<n:").replace("<n:/", "</n:")
    return f'<n:NFe xmlns:n="{EXAMPLE_NAMESPACE}">{body}</n:NFe>'.encode()


_NUMBER_STRINGS = [
    "+07",
    ".5",
    "5.",
    "1.25E2",
    " -3\n",
    "12,50",
    "2.5d",
    "NaN",
    "0x1p3",
    "1_0",
    "٣",
    "",
]
_TWO_ICMS_GROUPS_XML = (
    '<imposto><ICMS><x:note xmlns:x="urn:x"/><ICMS40><vBC>1</vBC></ICMS40>'
    "<ICMS00><pICMS>18</pICMS></ICMS00></ICMS><PIS/></imposto>"
)
_FOREIGN_NAMESPACE_XML = (
    '<xNome xmlns="urn:x">foreign</xNome><ender><xNome>nested</xNome></ender>'
)

# Maps each file name to (content, expected rejection reason). The reason is None for valid files.
CASES = {
    "plain.xml": (document("10", [line("1"), line("2")]), None),
    "prefixed.xml": (_make_prefixed_document("11"), None),
    "deep.xml": (b"<a><b>" + document("12").split(b"?>")[1] + b"</b></a>", None),
    "latin1 çã.xml": (wrap_in_envelope(make_invoice_xml("13"), "ISO-8859-1"), None),
    "utf16.xml": (wrap_in_envelope(make_invoice_xml("14"), "UTF-16"), None),
    "utf16_unmarked.xml": (wrap_in_envelope(make_invoice_xml("15"), "UTF-16BE"), None),
    "utf32.xml": (wrap_in_envelope(make_invoice_xml("16"), "UTF-32"), None),
    "_marked [1]+%20.xml": (codecs.BOM_UTF8 + document("17"), None),
    ".hidden.xml": (document("18"), None),
    "cdata.xml": (
        document("19", name="<xNome><![CDATA[A&B]]>&#231;<!-- x -->C</xNome>"),
        None,
    ),
    "padded.xml": (document("20", name="<xNome>\u00a0 A  B\u2003\n</xNome>"), None),
    "blank.xml": (document("21", name="<xNome> </xNome><xNome>second</xNome>"), None),
    "repeated.xml": (
        document("22", name="<xNome/><xNome>one</xNome><xNome>two</xNome>"),
        None,
    ),
    "foreign.xml": (document("23", name=_FOREIGN_NAMESPACE_XML), None),
    "two_invoices.xml": (
        wrap_in_envelope(make_invoice_xml("24") + make_invoice_xml("25")),
        None,
    ),
    "two_groups.xml": (document("26", [line(taxes=_TWO_ICMS_GROUPS_XML)]), None),
    "no_taxes.xml": (document("27", [line(taxes="")]), None),
    "no_items.xml": (document("28", []), None),
    "numbers.xml": (
        document("29", [line(n, text) for n, text in enumerate(_NUMBER_STRINGS)]),
        None,
    ),
    "item_numbers.xml": (
        document("30", map(line, [None, " +01 ", "-2147483648"])),
        None,
    ),
    "odd_key.xml": (document("NFenfe31NFe"), None),
    "bare_key.xml": (document(""), None),
    "empty.xml": (b"", "malformed"),
    "cut_off.xml": (document()[:-9], "malformed"),
    "binary.xml": (b"\x00\x01\xfe\xff", "malformed"),
    "miscoded.xml": (document().decode().encode("latin-1"), "malformed"),
    "unknown_encoding.xml": (document().replace(b"UTF-8", b"no-such"), "malformed"),
    "external_entity.xml": (
        b'<!DOCTYPE a [<!ENTITY e SYSTEM "file:///made/up">]><a>&e;</a>',
        "malformed",
    ),
    "other_document.xml": (wrap_in_envelope("<evento/>"), "not_invoice"),
    "other_namespace.xml": (
        wrap_in_envelope(make_invoice_xml(), namespace="urn:x"),
        "not_invoice",
    ),
    "no_namespace.xml": (
        wrap_in_envelope(make_invoice_xml(), namespace=""),
        "not_invoice",
    ),
    "root_only.xml": (
        f'<infNFe xmlns="{EXAMPLE_NAMESPACE}" Id="NFe1"/>'.encode(),
        "not_invoice",
    ),
    "no_dest.xml": (_rename_element("dest", document()), "missing_block"),
    "no_totals.xml": (_rename_element("ICMSTot", document()), "missing_block"),
    "no_prod.xml": (
        _rename_element("prod", document("1", [line("x")])),
        "missing_block",
    ),
    "fraction.xml": (
        document("1", [line("1.0")]).replace(b"Id=", b"x="),
        "bad_item_number",
    ),
    "too_large.xml": (document("1", [line("2147483648")]), "bad_item_number"),
    "blank_number.xml": (document("1", [line(" ")]), "bad_item_number"),
    "no_id.xml": (
        document("1", [line(), line()]).replace(b"Id=", b"x="),
        "missing_key",
    ),
    "empty_id.xml": (document().replace(b'"NFe1"', b'""'), "missing_key"),
    "same_number.xml": (document("1", [line("1"), line("01")]), "repeated_item_number"),
    "no_numbers.xml": (document("1", [line(None), line("")]), "repeated_item_number"),
}


def write_folder(folder, files):
    """Write a mapping of file names to bytes into `folder` and return its path."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)
