from unittest.mock import MagicMock

import pytest
from py4j.protocol import Py4JJavaError
from conferente.plans.export import gold_export
from conferente.sources.targets import JdbcTarget
from tests.support.tables import timestamp_at


@pytest.fixture
def database(spark, monkeypatch):
    """Return a JDBC target with a dummy URL and the mock connection that records its calls."""
    connection = MagicMock()
    connection.createStatement().executeQuery().getLong.return_value = 1
    target = JdbcTarget(spark, "jdbc:postgresql://database.invalid/dashboard")
    monkeypatch.setattr(target, "_connect", lambda: connection)
    monkeypatch.setattr(target, "_insert", connection.insert)
    return target, connection


def get_executed_statements(connection):
    return [
        call.args[0] for call in connection.createStatement().execute.call_args_list
    ]


def test_replace_swaps_in_staging_table_after_load(spark, database):
    target, connection = database
    df = spark.sql(
        "SELECT 1 AS a, 1.5D AS b, true AS c, now() AS d, current_date() AS e"
    )
    target.replace("t", df, row_count=1)
    assert get_executed_statements(connection) == [
        'DROP TABLE IF EXISTS "t_staging"',
        'CREATE TABLE "t_staging" ("a" BIGINT, "b" NUMERIC, "c" BOOLEAN, "d" TIMESTAMP, "e" TEXT)',
        'DROP TABLE IF EXISTS "t"',
        'ALTER TABLE "t_staging" RENAME TO "t"',
    ]
    assert connection.insert.call_args.args[0] == '"t_staging"'
    assert connection.commit.call_count == 2


def test_row_count_mismatch_rolls_back_and_keeps_existing_table(spark, database):
    target, connection = database
    with pytest.raises(RuntimeError, match="1 rows instead of 2"):
        target.replace("t", spark.range(2), row_count=2)
    assert 'DROP TABLE IF EXISTS "t"' not in get_executed_statements(connection)
    connection.rollback.assert_called_once()


def test_count_values_is_pushed_down_to_database(database):
    target, connection = database
    assert target.count_values("t", ["a"]).first().asDict() == {"row_count": 1, "a": 1}
    query = connection.createStatement().executeQuery.call_args.args[0]
    assert query == 'SELECT COUNT(*), COUNT("a") FROM "t"'


def test_spark_tries_to_load_configured_jdbc_driver(spark):
    target = JdbcTarget(
        spark, "jdbc:nothing://database.invalid", {"driver": "made.up.Class"}
    )
    with pytest.raises(Py4JJavaError, match="ClassNotFoundException: made.up.Class"):
        target.replace("t", spark.range(1), row_count=1)


def test_export_fails_without_suitable_jdbc_driver(spark):
    # The URL and username are dummy values.
    target = JdbcTarget(spark, "jdbc:nothing://database.invalid", {"user": "nobody"})
    with pytest.raises(Py4JJavaError, match="SQLException: No suitable"):
        target.replace("t", spark.range(1), row_count=1)
