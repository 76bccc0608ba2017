"""Tests for reading and publishing over JDBC, using an embedded Derby database."""

import uuid
from datetime import datetime
from decimal import Decimal

import duckdb
import pytest
from py4j.protocol import Py4JJavaError

from pricebook.operators.mutations import DuplicateKeyError
from pricebook.operators.quote_selection import filter_changed_quote_lines
from pricebook.sources.database import Database, build_merge_statements, publish_table
from pricebook.sources.erp import Erp
from tests.made_up import NOW, write_input_tables
from tests.support import to_multiset, make_df

COLUMNS = "sku string, price decimal(19,4), note string, changed timestamp_ntz"
STORED = [("A", Decimal(1), "old", NOW), ("b", Decimal(2), None, None)]
CHANGES = [
    ("A", Decimal("999999999999999.9999"), None, None),
    ("线", None, " ", datetime(2021, 3, 14, 2, 30, 0, 1)),
]


@pytest.fixture
def database(spark):
    database = Database(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=3
    )
    database.execute(
        "CREATE TABLE prices (sku VARCHAR(25) PRIMARY KEY, price DECIMAL(19, 4) CHECK (price > 0),"
        " note VARCHAR(25), changed TIMESTAMP)"
    )
    database.append(make_df(spark, COLUMNS, STORED), "prices")
    return database


def copy_to(database, table, df):
    sql_types = {"string": "VARCHAR(99)", "timestamp_ntz": "TIMESTAMP"}
    column_defs = [
        f'"{name.upper()}" {sql_types.get(dtype, dtype)}' for name, dtype in df.dtypes
    ]
    database.execute(f"CREATE TABLE {table} ({', '.join(column_defs)})")
    database.append(df, table)


def publish(database, rows):
    publish_table(database, make_df(database.spark, COLUMNS, rows), "prices", ["sku"])


def assert_table_rows(database, expected_rows):
    """Assert that ``prices`` contains exactly the expected rows and that no staging table remains."""
    assert to_multiset(
        database.read("prices", make_df(database.spark, COLUMNS, []).schema, "sku")
    ) == to_multiset(expected_rows)
    assert database.numbers(
        "SELECT COUNT(*) FROM sys.systables WHERE tabletype = 'T'"
    ) == [1]


def test_publish_upserts_idempotently(database):
    for _ in range(2):
        publish(database, CHANGES)
        assert_table_rows(database, [*CHANGES, STORED[1]])


def test_publish_rejects_duplicate_keys(database):
    with pytest.raises(DuplicateKeyError):
        publish(database, CHANGES * 2)
    assert_table_rows(database, STORED)


def test_failed_insert_rolls_back_updates(database):
    with pytest.raises(Py4JJavaError, match="check constraint"):
        publish(database, [*CHANGES, ("C", Decimal(-1), None, None)])
    assert_table_rows(database, STORED)


def test_merge_deduplicates_rows_staged_twice_by_task_retry(database, monkeypatch):
    original_append = database.append
    monkeypatch.setattr(
        database, "append", lambda df, table: original_append(df.union(df), table)
    )
    publish(database, CHANGES)
    assert_table_rows(database, [*CHANGES, STORED[1]])


def test_postgresql_merge_statements_upsert_in_duckdb(spark):
    postgresql = Database(spark, "jdbc:postgresql:never-opened")
    with duckdb.connect() as connection:
        connection.execute(
            "CREATE TABLE prices AS FROM (VALUES (1, 1), (2, 2)) AS rows(k, v)"
        )
        connection.execute(
            "CREATE TABLE staged AS FROM (VALUES (2, NULL), (3, 3)) AS rows(k, v)"
        )
        for statement in build_merge_statements(
            postgresql,
            "prices",
            "staged",
            make_df(spark, "k int, v int", []).schema,
            ["k"],
        ):
            connection.execute(statement)
        assert to_multiset(connection.execute("FROM prices").fetchall()) == to_multiset(
            [(1, 1), (2, None), (3, 3)]
        )


def test_jdbc_partitions_stay_balanced_with_outlier_and_hot_keys(
    spark, database, tmp_path
):
    tables = {
        "address_book": [
            {"st": st} for st in (None, 90714, *range(10_000_000, 10_000_400))
        ],
        "quote_customer": [
            {"quote_number": 7001 if n % 3 == 0 else 5_000_000 + n, "account": n}
            for n in range(400)
        ],
        "item_branch": [
            {"sku": f"A'{n}\\", "branch": None if n == 0 else "CN1"} for n in range(400)
        ],
    }
    file_source = Erp.from_folder(spark, write_input_tables(tmp_path, **tables))
    database.connections = 8
    for name, rows in tables.items():
        copy_to(database, name, file_source.raw(name))
        jdbc_df = Erp.from_database(database).raw(name)
        assert to_multiset(jdbc_df) == to_multiset(file_source.raw(name))
        assert (
            max(to_multiset(jdbc_df, "spark_partition_id()").values())
            <= 2 * len(rows) / 8
        )


def test_from_settings_requires_database_url(spark):
    with pytest.raises(ValueError, match="spark.pricebook.unset.url"):
        Database.from_settings(spark, "unset")
