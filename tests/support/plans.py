"""Helpers for inspecting Spark physical plans."""

import re

# Plan small tables like large ones by disabling auto-broadcast joins and partition coalescing.
CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.session.timeZone": "America/Sao_Paulo",
}

# Operators that compare every pair of rows or run row-at-a-time Python UDFs.
_FORBIDDEN_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)
# A window or sort that shuffles all rows into a single partition.
_SINGLE_PARTITION_PATTERN = re.compile(r"(Window|Sort) .*\n.*Exchange SinglePartition")


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(df):
    plan = get_physical_plan(df)
    assert not _FORBIDDEN_OPERATORS.search(plan), plan
    assert not _SINGLE_PARTITION_PATTERN.search(plan), plan
