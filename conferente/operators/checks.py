"""Declarative data quality checks. Each table is scanned once, however many checks it has."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
)

from conferente.operators.joins import join_skewed_groups
from conferente.runtime.frames import empty_frame, literal_frame, union_all
from conferente.runtime.scratch import materialize


@dataclass(frozen=True)
class Check:
    """Base class for a rule on one column of one table. Subclass it to add a check type."""

    model: str
    column: str
    kind: ClassVar[str]

    def suspect(self) -> Column:
        """Return a predicate matching the candidate rows that may violate the rule."""
        raise NotImplementedError

    def failures(self, row_count: Column) -> Column:
        """Return the failure count for a value shared by `row_count` candidate rows."""
        raise NotImplementedError


class NotNull(Check):
    """Every null is a failure."""

    kind = "not_null"

    def suspect(self) -> Column:
        return col(self.column).isNull()

    def failures(self, row_count: Column) -> Column:
        return row_count


class Unique(Check):
    """Every non-null value that occurs more than once is a failure."""

    kind = "unique"

    def suspect(self) -> Column:
        return col(self.column).isNotNull()

    def failures(self, row_count: Column) -> Column:
        return (row_count > 1).cast("long")


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Every distinct non-null value outside `values` is a failure."""

    values: tuple
    kind = "accepted_values"

    def suspect(self) -> Column:
        return ~col(self.column).isin(*self.values)

    def failures(self, row_count: Column) -> Column:
        return lit(1)


def count_failures(
    spark: SparkSession, tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check, with its number of `failures` and whether it `passed`.

    A check on a missing table or column fails with a null count; the other checks still run.
    """
    failing_values = _aggregate_failing_values(
        _find_candidate_failures(spark, tables, checks, {}), checks, count("*")
    )
    default_counts = literal_frame(
        spark,
        ((i, 0 if _can_run(check, tables) else None) for i, check in enumerate(checks)),
        "check int, failures bigint",
    )
    by_check = union_all([failing_values, default_counts]).groupBy("check")
    passed = col("failures").eqNullSafe(0).alias("passed")
    return by_check.agg(F.sum("failures").alias("failures")).select(
        *_check_label_columns(checks), "failures", passed
    )


def list_failures(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    checks: Sequence[Check],
    subject_columns: Mapping[str, str],
) -> DataFrame:
    """Count each check's failing rows, grouped by the table's column in `subject_columns`."""
    candidates = materialize(
        _find_candidate_failures(spark, tables, checks, subject_columns)
        .groupBy("check", "value", "subject")
        .agg(count("*").alias("offending_rows"))
    )
    failing_values = _aggregate_failing_values(
        candidates, checks, F.sum("offending_rows")
    )
    return (
        join_skewed_groups(candidates, failing_values, ["check", "value"], size="rows")
        .groupBy("check", "subject")
        .agg(F.sum("offending_rows").alias("offending_rows"))
        .select(*_check_label_columns(checks), "subject", "offending_rows")
    )


def explode_problems(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Emit each row once per matching condition, with the condition's name in `problem`."""
    matches = array(*(when(condition, name) for name, condition in conditions.items()))
    return df.withColumn("problem", explode(matches)).dropna(subset="problem")


def _can_run(check: Check, tables: Mapping[str, DataFrame]) -> bool:
    return check.model in tables and check.column in tables[check.model].columns


def _find_candidate_failures(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    checks: Sequence[Check],
    subject_columns: Mapping[str, str],
) -> DataFrame:
    """Return one row per check and candidate row. Values are encoded as strings, null as ''."""
    candidate_dfs = [empty_frame(spark, "check int, value string, subject string")]
    for model, table in tables.items():
        table_checks = {
            i: c
            for i, c in enumerate(checks)
            if c.model == model and _can_run(c, tables)
        }
        if not table_checks:
            continue
        entries = array(
            *(
                when(c.suspect(), _build_check_struct(i, c))
                for i, c in table_checks.items()
            )
        )
        subject = col(subject_columns[model]) if model in subject_columns else lit(None)
        candidate_dfs.append(
            table.filter(
                reduce(or_, (check.suspect() for check in table_checks.values()))
            )
            .select(inline(entries), subject.cast("string").alias("subject"))
            .filter(col("check").isNotNull())
        )
    return union_all(candidate_dfs)


def _build_check_struct(index: int, check: Check) -> Column:
    value = coalesce(concat(lit("="), col(check.column).cast("string")), lit(""))
    return struct(lit(index).alias("check"), value.alias("value"))


def _aggregate_failing_values(
    candidates: DataFrame, checks: Sequence[Check], row_count: Column
) -> DataFrame:
    failures = array(*(check.failures(col("rows")) for check in checks))[col("check")]
    value_counts = candidates.groupBy("check", "value").agg(row_count.alias("rows"))
    return value_counts.withColumn("failures", failures.cast("long")).filter(
        col("failures") > 0
    )


def _check_label_columns(checks: Sequence[Check]) -> list[Column]:
    labels = {
        "model": [check.model for check in checks],
        "column_name": [check.column for check in checks],
        "kind": [check.kind for check in checks],
    }
    return [
        lit(values)[col("check")].cast("string").alias(name)
        for name, values in labels.items()
    ]
