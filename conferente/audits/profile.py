"""Exact profiling of every warehouse column, to show what the permissive parser accepted.

Each table is scanned once to build a value histogram of all its columns, from which every metric
is computed. A heavily repeated value therefore takes a single row, regardless of its frequency.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    length,
    struct,
    when,
    zeroifnull,
)

from conferente.operators.ordering import group_sum, with_window_columns, running_sum
from conferente.runtime.frames import literal_frame, union_all
from conferente.runtime.scratch import materialize
from conferente.schemas import WAREHOUSE_TABLES, Table
from conferente.sources.tables import read_tables

_COLUMN_KEY = ["table_name", "column_name"]
# Histogram value column per data type. Integers get their own because doubles would lose precision.
_VALUE_FIELD_BY_TYPE = {
    "string": "text",
    "bigint": "whole",
    "double": "fraction",
    "timestamp": "instant",
}


def warehouse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's null and distinct counts and, depending on type, min, max, median or mode."""
    dfs = read_tables(spark, data_dir, *WAREHOUSE_TABLES)
    numeric_value = coalesce(col("whole").cast("double"), "fraction")
    histogram = materialize(
        union_all(map(_cells, WAREHOUSE_TABLES, dfs))
        .groupBy(*_COLUMN_KEY, *_VALUE_FIELD_BY_TYPE.values())
        .agg(count("*").alias("rows"))
        .withColumn("number", when(F.abs(numeric_value) < float("inf"), numeric_value))
    )
    frequency, text = col("rows"), col("text")
    is_null = expr(
        " AND ".join(f"{field} IS NULL" for field in _VALUE_FIELD_BY_TYPE.values())
    )
    metrics = histogram.groupBy(*_COLUMN_KEY).agg(
        F.sum(frequency).alias("row_count"),
        F.sum(when(is_null, frequency)).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        F.sum(when(text == "", frequency)).alias("empty_count"),
        F.max(length(text)).alias("max_length"),
        F.min(when(text.isNotNull(), struct(-frequency, text, frequency))).alias("top"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        F.min("instant").alias("earliest"),
        F.max("instant").alias("latest"),
    )
    column_metadata = literal_frame(
        spark,
        (
            (table.name, *column)
            for table in WAREHOUSE_TABLES
            for column in table.columns.items()
        ),
        "table_name string, column_name string, type string",
    )
    metrics = metrics.join(_compute_medians(histogram), _COLUMN_KEY, "left")
    return column_metadata.join(metrics, _COLUMN_KEY, "left").select(
        *_COLUMN_KEY,
        *(
            zeroifnull(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ),
        when(column_metadata.type == "string", zeroifnull("empty_count")).alias(
            "empty_count"
        ),
        "max_length",
        col("top.text").alias("top_value"),
        col("top.rows").alias("top_count"),
        *("min_value", "median_value", "max_value", "earliest", "latest"),
    )


def _cells(table: Table, frame: DataFrame) -> DataFrame:
    """Unpivot a table to one row per cell, with the value in the field for its data type."""

    def build_cell_sql(name: str, data_type: str) -> str:
        data_type = "bigint" if data_type == "int" else data_type
        value_exprs = (
            f"CAST({name if t == data_type else 'NULL'} AS {t}) AS {field}"
            for t, field in _VALUE_FIELD_BY_TYPE.items()
        )
        return f"struct('{name}' AS column_name, {', '.join(value_exprs)})"

    cells_sql = ", ".join(build_cell_sql(*column) for column in table.columns.items())
    return frame.selectExpr(
        f"'{table.name}' AS table_name", f"inline(array({cells_sql}))"
    )


def _compute_medians(histogram: DataFrame) -> DataFrame:
    numeric_values = histogram.select(*_COLUMN_KEY, "number", "rows").filter(
        "number IS NOT NULL"
    )
    window_columns = {"last": running_sum("rows"), "n": group_sum("rows")}
    cumulative = with_window_columns(
        numeric_values, _COLUMN_KEY, ["number"], **window_columns
    )
    median_rows = cumulative.filter("ceil(n / 2) BETWEEN last - rows + 1 AND last")
    return median_rows.select(*_COLUMN_KEY, median_rows.number.alias("median_value"))
