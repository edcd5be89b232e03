"""Helpers for writing small Parquet datasets from Python rows. Omitted columns default to null."""

from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from conferente import schemas

TABLES = {
    "headers": schemas.HEADERS,
    "items": schemas.ITEMS,
    "totals": schemas.TOTALS,
    "ledger": schemas.LEDGER,
    "destinations": schemas.DESTINATIONS,
    "files": schemas.FILES,
    "deliveries": schemas.DELIVERIES,
    "attempts": schemas.ATTEMPTS,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_item_ids = count(1)


def timestamp_at(minutes=0.0):
    """Return the timestamp `minutes` after 2025-01-01 00:00 UTC."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def header(key, **fields):
    defaults = {
        "ambiente": "1",
        "tipo_nf": "1",
        "data_emissao": "2024-03-10T09:00:00-03:00",
    }
    load_metadata = {"arquivo_origem": f"{key}.xml", "carregado_em": timestamp_at()}
    return {"chave_acesso": key, **defaults, **load_metadata, **fields}


def item(key, item_number=1, **fields):
    key_fields = {"id": next(_item_ids), "chave_acesso": key, "num_item": item_number}
    return {**key_fields, "carregado_em": timestamp_at(), **fields}


def make_delivery(delivery_id, key, minutes, items=(), **fields):
    payload = {"itens": list(items), "totais": {}, **header(key), **fields}
    return {"entrega_id": delivery_id, "recebido_em": timestamp_at(minutes), **payload}


def make_file_row(path, content):
    return {"caminho": path, "modificado_em": timestamp_at(), "conteudo": content}


def arrow_schema(columns):
    def get_arrow_type(name):
        if name == "itens":
            return pa.list_(pa.struct(arrow_schema(schemas.ITEM_FIELDS)))
        if name == "totais":
            return pa.struct(arrow_schema(schemas.TOTAL_FIELDS))
        return _ARROW_TYPES[columns[name]]

    return pa.schema({name: get_arrow_type(name) for name in columns})


def write_rows(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema(table.columns)), path)


def write_tables(data_dir, **rows):
    """Write all tables to `data_dir` and return its path. Tables are empty unless given rows."""
    for short_name, table in TABLES.items():
        write_rows(f"{data_dir}/{table.name}.parquet", table, rows.get(short_name, []))
    return str(data_dir)


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in `data_dir` and return the rows."""
    with duckdb.connect() as connection:
        for table in TABLES.values():
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(sql).to_arrow_table().to_pylist()
