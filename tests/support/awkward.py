"""Synthetic tables covering the edge cases that the schemas allow.

Values come from small pools, so ties are common. The pools include nulls, empty strings, boundary
values for every threshold, and text whose code-point order differs from its UTF-16 order. The data
is skewed: one invoice, issuer, product and file each account for about a third of their table.
"""

from itertools import cycle, permutations
from random import Random

from conferente.schemas import ITEM_FIELDS, INVOICE_KEY, TOTAL_FIELDS
from tests.support import documents
from tests.support.tables import timestamp_at, header, make_file_row

_COMPANIES = [f"0000000000{n:02d}00" for n in range(1, 9)]
_EDGE_CASE_IDS = [None, "", "00.000.000/0001-00", "Ａ", "😀"]
_DATES = [
    *(
        f"2024-{month:02d}-{day}T23:30:00-03:00"
        for month in (1, 2, 5, 8)
        for day in (10, 13, 17)
    ),
    *(
        "2023-11-30",
        "2023-12-31T23:59:59-03:00",
        "2024-02-29x",
        "2024-12-310",
        "2025-02-01",
    ),
    *("2024-02-30", "2024-1-5", " 2024-01-10", "10/01/2024", "", None),
]
_AMOUNTS = [100.0] * 6 + [
    0.0,
    -80.5,
    1.1,
    33.33337,
    299.99,
    300.0,
    300.01,
    123456789.12,
    None,
]
_TAX_DEVIATIONS = [0.0] * 30 + [
    0.01,
    0.02,
    -0.02,
    0.03,
    5.0,
    5.01,
    -10.0,
    10.01,
    20.0,
    -20.01,
    50.0,
    50.01,
]


def make_edge_case_tables(seed):
    """Generate rows for all tables, as keyword arguments for `write_tables`."""
    rng = Random(seed)
    choice = rng.choice
    keys = [
        _make_access_key(n, choice(_COMPANIES), valid=n % 4 > 0) for n in range(150)
    ]
    keys += ["", "Ａ", "😀", "1" * 43, "1" * 44 + "\n", "١" * 44]
    hot_key = keys[1]

    def make_header_fields():
        return {
            "numero_nf": choice(
                [*map(str, range(1, 25)), "007", "999999999", "1234567890", "x"]
            ),
            "serie": choice(["1", "1", "2", "", None]),
            "data_emissao": choice(_DATES),
            "tipo_nf": choice(["1"] * 6 + ["0", None]),
            "ambiente": choice(["1"] * 12 + ["2", " 2", "", None]),
            "emit_cnpj": choice(_COMPANIES[:1] * 6 + _COMPANIES + _EDGE_CASE_IDS),
            "emit_nome": choice(["Alfa", "Alfa", "ALFA", "", None]),
            "dest_cnpj": choice(_COMPANIES[:3] * 4 + _EDGE_CASE_IDS),
            "dest_nome": choice(["Beta", "", None]),
        }

    def make_item(item_number):
        amount = choice(_AMOUNTS)
        row = {
            "num_item": item_number,
            "codigo_produto": choice(["P1", "P1", "P1", "P2", "p2", "", None]),
            "descricao_produto": choice(
                ["Peça A-1", "PECA  a-1", "Tubo B-2", " ", "", None]
            ),
            "ncm": choice(
                ["84000001"] * 4 + ["84000002", "22000000", "8", "8400000x", "", None]
            ),
            "cfop": choice(
                ["5102"] * 4 + ["6101", "5202", "6411", "1102", " 5102", "", None]
            ),
            "unidade": choice(["UN", "UN", "un", None]),
            "quantidade": choice([1.0, 1.0, 0.0, 3.0, None]),
            "valor_unitario": choice(_AMOUNTS),
            "valor_produto": amount,
            "icms_bc": choice([amount, amount, 58.33, None]),
        }
        rates_by_tax = {
            "icms": [12.0] * 12 + [18.0, 0.0],
            "pis": [1.65] * 8,
            "cofins": [7.6, 3.0] * 4,
        }
        for tax, rates in rates_by_tax.items():
            rate = row[f"{tax}_aliquota"] = choice([*rates, None])
            declared_tax = round(
                (amount or 0) * (rate or 0) / 100 + choice(_TAX_DEVIATIONS), 2
            )
            row[f"{tax}_valor_declarado"] = choice([declared_tax] * 15 + [None])
        return row

    def make_items():
        item_numbers = choice(
            [[], [1], [1], [None], [1, 2], [1, 2, 3], [1, 3], [0, 2], [1, None, 2]]
        )
        return [make_item(item_number) for item_number in item_numbers]

    def make_totals():
        return {
            name: choice([100.0] * 6 + [100.02, 100.03, 0.0, None])
            for name in TOTAL_FIELDS
        }

    def make_timestamp():
        return timestamp_at(
            choice([0, 7 * 1440]) + 30 * rng.randrange(40) + choice([0, 0, 0.001, 10])
        )

    headers = [
        header(key, **make_header_fields(), carregado_em=timestamp_at(choice([0, 90])))
        for key in keys[4:]
    ]
    headers.append(header(hot_key, emit_cnpj=_COMPANIES[0], dest_cnpj=_COMPANIES[1]))
    for seller, buyer in [*permutations(["", "Ａ", "😀"], 2), ("apart 1", "apart 2")]:
        headers.append(header(f"{seller}>{buyer}", emit_cnpj=seller, dest_cnpj=buyer))
    items_by_key = {key: make_items() for key in keys} | {
        hot_key: [make_item(n) for n in range(1, 140)]
    }
    load_times = [
        timestamp_at(minutes)
        for minutes in (0, 30, 30.001, 60, -30, -400_000, -400_000)
    ]
    items = [
        {"id": n, INVOICE_KEY: key, **row, "carregado_em": choice(load_times)}
        for n, (key, row) in enumerate(
            (key, row) for key in items_by_key for row in items_by_key[key]
        )
    ]

    def make_delivery_row(delivery_id):
        key = choice([keys[5]] * 20 + keys[::4] + ["new 1", "new 2", None])
        overrides = [{}, {}, {choice(list(ITEM_FIELDS)): None}]
        updated_items = [row | choice(overrides) for row in items_by_key.get(key, [])]
        invalid_item_lists = [[None, make_item(None)], [make_item(1), make_item(1)]]
        delivery_items = choice(
            [
                make_items(),
                make_items(),
                updated_items,
                updated_items,
                [None],
                *invalid_item_lists,
            ]
        )
        metadata = {"entrega_id": delivery_id, "recebido_em": make_timestamp()}
        return header(
            key,
            **make_header_fields(),
            **metadata,
            itens=delivery_items,
            totais=make_totals(),
        )

    def make_attempt_row(attempt_id):
        return {
            "registro_id": attempt_id,
            "arquivo": choice(
                ["hot.xml"] * 3 + ["Hot.xml", "a.xml", "", f"{keys[9]}.xml"]
            ),
            "status": choice(["erro"] * 6 + ["sucesso", "ERRO"]),
            "detalhes": choice([f"made-up error {attempt_id}", None]),
            "processado_em": make_timestamp(),
        }

    def shuffle_with_duplicates(rows):
        return rng.sample(rows + rows[::5], len(rows) + len(rows[::5]))

    files = {f"raw/{name}": content for name, (content, _) in documents.CASES.items()}
    files |= {f"raw/copy {n}.xml": documents.document(hot_key) for n in range(25)}
    for folder in ("raw", "samples"):
        for item_count, name in enumerate(
            ["😀.xml", "Ａ.xml", "x.XML", "x.xml.tmp", "old/x.xml"]
        ):
            invoice_xml = documents.document(
                keys[8], map(documents.line, range(item_count))
            )
            files[f"{folder}/{name}"] = invoice_xml
    files["samples/empty.xml"] = b""
    processed_files = [row["arquivo_origem"] for row in headers[3:]] + list(
        documents.CASES
    )[::3]
    return {
        "headers": headers,
        "items": items,
        "totals": [
            {INVOICE_KEY: key, **make_totals(), "carregado_em": timestamp_at()}
            for key in keys[1:-2]
        ],
        "ledger": [
            {
                "arquivo": name,
                "status": choice(["sucesso"] * 3 + ["erro"]),
                "processado_em": timestamp_at(),
            }
            for name in processed_files
        ],
        "files": [make_file_row(path, content) for path, content in files.items()],
        "deliveries": shuffle_with_duplicates(
            [make_delivery_row(n) for n in range(200)]
        ),
        "attempts": shuffle_with_duplicates([make_attempt_row(n) for n in range(200)]),
        "destinations": [
            {
                INVOICE_KEY: key,
                "dest_uf": choice(
                    ["35", "35", "31", "EX", "ex", "34", "35 ", "", None]
                ),
            }
            for key in keys[:-20]
        ],
    }


def _make_access_key(invoice_number, issuer_cnpj, valid):
    body = f"352401{issuer_cnpj}55001{invoice_number:09d}{0:09d}"
    remainder = (
        sum(int(d) * w for d, w in zip(reversed(body), cycle(range(2, 10)))) % 11
    )
    check_digit = 0 if remainder < 2 else 11 - remainder
    return f"{body}{check_digit if valid else (check_digit + 1) % 10}"
