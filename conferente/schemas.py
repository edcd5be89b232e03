"""Names, schemas and keys of the warehouse tables and input feeds.

Column names follow the Portuguese vocabulary of the invoices; the README has a glossary.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

INVOICE_KEY = "chave_acesso"
LOADED_AT = "carregado_em"

# Load attempt statuses. Only SUCCESS and ERROR are stored in the ledger.
SUCCESS = "sucesso"
ERROR = "erro"
SKIPPED = "ignorado"


@dataclass(frozen=True)
class Table:
    """A table definition: name, column types and upsert key.

    A derived table may leave `columns` empty to take its schema from the DataFrame written to it.
    Files are sorted by the `sorted_by` column so that filters on it can skip most Parquet pages.
    """

    name: str
    columns: Mapping[str, str] = field(default_factory=dict, compare=False)
    key: tuple[str, ...] = ()
    nullable_key: bool = False
    sorted_by: str | None = None

    @property
    def ddl(self) -> str:
        return ddl(self.columns)


def ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def _columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


HEADER_FIELDS = {
    **_columns_of_type(
        "string", "numero_nf", "serie", "data_emissao", "natureza_operacao"
    ),
    **_columns_of_type("string", "tipo_nf", "ambiente"),
    **_columns_of_type(
        "string",
        "emit_cnpj",
        "emit_nome",
        "emit_ie",
        "dest_cnpj",
        "dest_nome",
        "dest_ie",
    ),
}
ITEM_FIELDS = {
    "num_item": "int",
    **_columns_of_type(
        "string", "codigo_produto", "descricao_produto", "ncm", "cfop", "unidade"
    ),
    **_columns_of_type("double", "quantidade", "valor_unitario", "valor_produto"),
    **_columns_of_type("double", "icms_bc", "icms_aliquota", "icms_valor_declarado"),
    **_columns_of_type("double", "pis_aliquota", "pis_valor_declarado"),
    **_columns_of_type("double", "cofins_aliquota", "cofins_valor_declarado"),
}
TOTAL_FIELDS = _columns_of_type(
    "double",
    "vbc_total",
    "icms_total",
    "pis_total",
    "cofins_total",
    "vprod_total",
    "vnf_total",
)

# Nested schema with one row per invoice, shared by the XML reader and the delivery feed.
INVOICE_COLUMNS = {
    INVOICE_KEY: "string",
    **HEADER_FIELDS,
    "arquivo_origem": "string",
    "itens": f"array<struct<{ddl(ITEM_FIELDS)}>>",
    "totais": f"struct<{ddl(TOTAL_FIELDS)}>",
}

HEADERS = Table(
    "nfe_cabecalho",
    {
        INVOICE_KEY: "string",
        **HEADER_FIELDS,
        "arquivo_origem": "string",
        LOADED_AT: "timestamp",
    },
    key=(INVOICE_KEY,),
)
ITEMS = Table(
    "nfe_itens",
    {"id": "bigint", INVOICE_KEY: "string", **ITEM_FIELDS, LOADED_AT: "timestamp"},
    key=(INVOICE_KEY,),
)
TOTALS = Table(
    "nfe_totais",
    {INVOICE_KEY: "string", **TOTAL_FIELDS, LOADED_AT: "timestamp"},
    key=(INVOICE_KEY,),
)
LEDGER = Table(
    "arquivos_processados",
    {
        **_columns_of_type("string", "arquivo", "status", "detalhes"),
        "processado_em": "timestamp",
    },
    key=("arquivo",),
)
INVOICE_TABLES = (HEADERS, ITEMS, TOTALS)
WAREHOUSE_TABLES = (*INVOICE_TABLES, LEDGER)
# Recipient state (UF) per invoice. Stored alongside the warehouse; load jobs never write to it.
DESTINATIONS = Table(
    "nfe_destinos", {INVOICE_KEY: "string", "dest_uf": "string"}, key=(INVOICE_KEY,)
)

FILES = Table(
    "xml_arquivos",
    {"caminho": "string", "modificado_em": "timestamp", "conteudo": "binary"},
)
DELIVERIES = Table(
    "nfe_entregas",
    {"entrega_id": "bigint", "recebido_em": "timestamp", **INVOICE_COLUMNS},
)
ATTEMPTS = Table("registros_carga", {"registro_id": "bigint", **LEDGER.columns})

QUARANTINE = Table(
    "arquivos_rejeitados",
    {
        "arquivo": "string",
        "conteudo": "binary",
        "reason": "string",
        "detalhes": "string",
    },
    key=("arquivo",),
)
REJECTED_DELIVERIES = Table(
    "entregas_rejeitadas", DELIVERIES.columns, key=("entrega_id",)
)
