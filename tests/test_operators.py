"""Tests that the skew-resistant operators match their Spark equivalents and keep tasks balanced."""

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    lag,
    lead,
    spark_partition_id,
)

from conferente.operators import ordering
from conferente.operators.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Unique,
    count_failures,
    list_failures,
)
from conferente.operators.joins import join_skewed_groups
from conferente.runtime.concurrency import run_in_parallel
from conferente.runtime.frames import literal_frame
from conferente.runtime.scratch import materialize_measured
from tests.support.compare import assert_same_rows

NUM_ROWS = 3_000


@pytest.fixture
def skewed(spark, like_a_cluster):
    """Return a DataFrame with 50% of rows on a hot key, 25% on a null key, and many tied scores."""
    return spark.range(NUM_ROWS).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 50 WHEN id % 4 = 1 THEN id % 101 END AS team",
        "nullif(pmod(hash(id), 3), 0) AS score",
    )


def score_ordering():
    return [desc_nulls_last("score"), col("id")]


def test_global_row_number_matches_unpartitioned_window(skewed):
    expected_df = skewed.withColumn(
        "place", F.row_number().over(Window.orderBy(*score_ordering()))
    )
    assert_same_rows(
        ordering.with_global_row_number(skewed, score_ordering(), "place"), expected_df
    )


@pytest.mark.parametrize("group_by", [["team"], ["team", "score"], []])
def test_window_columns_match_native_window_functions(skewed, group_by):
    actual_df = ordering.with_window_columns(
        skewed,
        group_by,
        score_ordering(),
        place=ordering.row_number(),
        size=ordering.group_size(),
        so_far=ordering.running_sum("id"),
        total=ordering.group_sum("id"),
        before=ordering.lag("id"),
        after=ordering.lead("id"),
    )
    group_window = Window.partitionBy(*group_by)
    ordered_window = group_window.orderBy(*score_ordering())
    expected_columns = {
        "place": F.row_number().over(ordered_window),
        "size": count("*").over(group_window),
        "so_far": F.sum("id").over(ordered_window),
        "total": F.sum("id").over(group_window),
        "before": lag("id").over(ordered_window),
        "after": lead("id").over(ordered_window),
    }
    assert_same_rows(actual_df, skewed.withColumns(expected_columns))


def test_hot_key_is_split_across_tasks(spark, skewed):
    numbered_df = ordering.with_window_columns(
        skewed, ["team"], score_ordering(), place=ordering.row_number()
    )
    hot_key_df = spark.read.parquet(*numbered_df.inputFiles()).filter("team = 50")
    task_counts_df = hot_key_df.groupBy("_metadata.file_name").count()
    assert task_counts_df.agg(F.max("count")).first()[0] < 0.7 * NUM_ROWS / 2


@pytest.mark.parametrize("limit", [3, 1_200])
def test_top_n_per_group_matches_row_number_filter(skewed, limit):
    row_number = F.row_number().over(
        Window.partitionBy("team").orderBy(*score_ordering())
    )
    expected_df = skewed.withColumn("position", row_number).filter(
        col("position") <= limit
    )
    assert_same_rows(
        ordering.top_n_per_group(skewed, ["team"], score_ordering(), limit), expected_df
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join_and_distributes_hot_key(skewed, how):
    counts_df = skewed.filter("team < 70").groupBy("team").count()
    joined_df = join_skewed_groups(
        skewed, counts_df, ["team"], "count", how, rows_per_task=50
    )
    assert_same_rows(joined_df, skewed.join(counts_df, "team", how))
    grouped_by_task = (
        joined_df.withColumn("task", spark_partition_id())
        .filter("team = 50")
        .groupBy("task")
    )
    assert grouped_by_task.count().agg(F.max("count")).first()[0] < NUM_ROWS / 4


def test_task_retries_do_not_affect_counts_or_row_numbers(skewed):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("failure made up for the test")

    flaky_df = skewed.mapInArrow(fail_first_attempt, skewed.schema)
    materialized_df, metrics = materialize_measured(flaky_df, rows=count("*"))
    assert materialized_df.count() == metrics["rows"] == NUM_ROWS
    row_numbers = (
        ordering.with_global_row_number(flaky_df, score_ordering(), "place")
        .select("place")
        .collect()
    )
    assert sorted(number for (number,) in row_numbers) == list(range(1, NUM_ROWS + 1))


class PositiveCheck(Check):
    kind = "positive"

    def suspect(self):
        return col(self.column) <= 0

    def failures(self, df):
        return df


def test_checks_count_and_list_failures(spark):
    rows = [
        ("a", "x", 1),
        ("a", "x", 0),
        ("b", "x", -1),
        ("c", "", None),
        (None, None, None),
    ]
    tables = {
        "t": literal_frame(
            spark, [*rows, ("d", None, 1)], "who string, code string, n int"
        )
    }
    checks = [
        NotNull("t", "code"),
        Unique("t", "code"),
        AcceptedValues("t", "code", ("x",)),
        PositiveCheck("t", "n"),
        NotNull("t", "misspelt"),
        NotNull("absent", "code"),
        AcceptedValues("t", "who", tuple("abcd")),
    ]
    assert set(count_failures(spark, tables, checks).collect()) == {
        ("t", "code", "not_null", 2, False),
        ("t", "code", "unique", 1, False),
        ("t", "code", "accepted_values", 1, False),
        ("t", "n", "positive", 2, False),
        ("t", "misspelt", "not_null", None, False),
        ("absent", "code", "not_null", None, False),
        ("t", "who", "accepted_values", 0, True),
    }
    failures_df = list_failures(spark, tables, checks, {"t": "who"})
    assert set(failures_df.select("kind", "subject", "offending_rows").collect()) == {
        ("not_null", None, 1),
        ("not_null", "d", 1),
        ("unique", "a", 2),
        ("unique", "b", 1),
        ("accepted_values", "c", 1),
        ("positive", "a", 1),
        ("positive", "b", 1),
    }


def test_run_in_parallel_preserves_order_and_waits_for_all_jobs_before_raising(spark):
    assert run_in_parallel(spark, spark.range(3).count, lambda: "second") == [
        3,
        "second",
    ]
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(5).count())
        )
    assert finished == [5]
