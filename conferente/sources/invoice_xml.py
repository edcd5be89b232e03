"""Parse XML files into typed invoice rows and validate them for loading."""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    exists,
    lit,
    nullif,
    nvl2,
    replace,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from conferente.runtime.session import SharedSettings
from conferente.schemas import (
    ERROR,
    HEADER_FIELDS,
    ITEM_FIELDS,
    INVOICE_KEY,
    SUCCESS,
    TOTAL_FIELDS,
)
from conferente.sources.documents import DOCUMENT_TYPE, InvoiceReader
from conferente.sources.invoices import has_duplicate_item_number

# XML namespaces: the official one for real invoices and a placeholder for synthetic ones.
OFFICIAL_NAMESPACE = "http://www.portalfiscal.inf.br/nfe"
EXAMPLE_NAMESPACE = "http://fiscal.example/nfe"

# Check constraints on new item rows, keyed by description. A null result counts as a violation.
Constraints = Mapping[str, Callable[[Column], Column]]
# Rejection reason for an otherwise valid file whose rows violate a warehouse constraint.
REFUSED = "refused"

# For jobs that run `parse_files`: each Python worker holds several batches of files in memory.
SMALL_BATCH_SETTINGS = SharedSettings(
    {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
)

# Valid numeric formats. Spark's cast alone would also accept '2.5d', 'NaN' and hexadecimal.
_NUMBER_PATTERNS = {
    "int": r"\A[+-]?[0-9]+\z",
    "double": r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z",
}


def parse_files(
    files_df: DataFrame,
    namespace: str = OFFICIAL_NAMESPACE,
    with_item_fields: bool = True,
    constraints: Constraints | None = None,
) -> DataFrame:
    """Parse `arquivo` and `conteudo` into one row per file. Invalid content never fails the job.

    Every row has `arquivo`, `status` and the nested invoice columns. Rejected files also have a
    `reason` code, an error message in `detalhes` and their raw bytes in `conteudo`. If
    `with_item_fields` is False, only item numbers are parsed for items, cutting runtime by a third.
    An otherwise valid file is rejected as `REFUSED` if any item violates one of the `constraints`.
    """
    reader = InvoiceReader(namespace, with_item_fields)
    parse_udf = arrow_udf(reader.read_batch, from_arrow_type(DOCUMENT_TYPE))
    # Mark the UDF nondeterministic, or the optimizer would rerun it for each pushed-down filter.
    document = parse_udf.asNondeterministic()("conteudo")
    parsed_df = files_df.select("arquivo", "conteudo", document.alias("document"))
    validated_df = parsed_df.withColumns(_invoice_columns()).withColumn(
        "reason", _rejection_reason()
    )
    validated_df = validated_df.withColumn(
        "broken", when(is_accepted(), _first_violated_constraint(constraints or {}))
    )
    validated_df = validated_df.withColumn(
        "reason", nvl2("broken", lit(REFUSED), "reason")
    )
    is_rejected = validated_df.reason.isNotNull()
    error_message = concat_ws(
        ": ", "reason", "document.fault", "document.missing_block", "broken"
    )
    return validated_df.select(
        "arquivo",
        when(is_rejected, ERROR).otherwise(SUCCESS).alias("status"),
        "reason",
        when(is_rejected, error_message).alias("detalhes"),
        when(is_rejected, validated_df.conteudo).alias("conteudo"),
        *_invoice_columns(),
    )


def is_accepted() -> Column:
    """Return a predicate matching the `parse_files` rows that passed validation."""
    return col("reason").isNull()


@cache
def _invoice_columns() -> dict[str, Column]:
    fields = col("document.fields")
    return {
        INVOICE_KEY: replace(nullif(fields["id"], lit("")), lit("NFe")),
        **{name: fields[name] for name in HEADER_FIELDS},
        "arquivo_origem": col("arquivo"),
        "itens": transform(
            "document.items", lambda item: _cast_fields(item, ITEM_FIELDS)
        ),
        "totais": _cast_fields(fields, TOTAL_FIELDS),
    }


@cache
def _rejection_reason() -> Column:
    raw_item_numbers = col("document.items.num_item")
    item_numbers = transform(raw_item_numbers, lambda text: _value(text, "int"))
    rules_by_priority = {
        "malformed": col("document.fault").isNotNull(),
        "not_invoice": raw_item_numbers.isNull(),
        "missing_block": col("document.missing_block").isNotNull(),
        "bad_item_number": exists(
            raw_item_numbers, lambda n: n.isNotNull() & _value(n, "int").isNull()
        ),
        "missing_key": col(INVOICE_KEY).isNull(),
        "repeated_item_number": has_duplicate_item_number(item_numbers),
    }
    return coalesce(
        *(when(condition, reason) for reason, condition in rules_by_priority.items())
    )


def _first_violated_constraint(constraints: Constraints) -> Column:
    def is_violated(predicate: Callable[[Column], Column]) -> Column:
        return exists("itens", lambda item: ~predicate(item).eqNullSafe(True))

    violations = (
        when(is_violated(predicate), description)
        for description, predicate in constraints.items()
    )
    return coalesce(*violations, lit(None).cast("string"))


def _cast_fields(raw_struct: Column, field_types: Mapping[str, str]) -> Column:
    return struct(
        *(
            _value(raw_struct[name], data_type).alias(name)
            for name, data_type in field_types.items()
        )
    )


def _value(text: Column, data_type: str) -> Column:
    if data_type == "string":
        return text
    return when(text.rlike(_NUMBER_PATTERNS[data_type]), text.try_cast(data_type))
