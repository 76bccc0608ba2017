"""Helpers for building small DataFrames and comparing results with expected rows or reference SQL."""

import re
from collections import Counter
from collections.abc import Iterable
from itertools import takewhile

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.made_up import FILES


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as ``"sku string, st long"``."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def to_multiset(rows: DataFrame | Iterable, *columns: str) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = (rows.selectExpr(*columns) if columns else rows).collect()
    return Counter(tuple(map(_to_hashable, row)) for row in rows)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in a folder."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in FILES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, counting duplicates and ignoring row order."""
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        to_multiset(zip(*table.to_pydict().values())) for table in (actual, expected)
    )
    assert (
        not actual_rows - expected_rows and not expected_rows - actual_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}; missing: {list(expected_rows - actual_rows)[:3]}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once the DataFrame has been collected, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def find_fan_out_buffering_operators(plan: str) -> set[str]:
    """Return the operators that buffer the output of a ``fan_out_join`` in memory within the join's own stage."""
    operator_path, stages = [], []
    for indent, operator, details in re.findall(
        r"^([ :+-]*)(\w+)(.*)", plan, re.MULTILINE
    ):
        operator_path[len(indent) // 3 :] = [operator]
        if operator == "SortMergeJoin" and "_block" in details:
            stages.append(
                list(
                    takewhile(
                        lambda name: name != "Exchange", reversed(operator_path[:-1])
                    )
                )
            )
    assert stages, "the plan has no fan-out"
    return {
        operator
        for stage in stages
        for operator in stage
        if operator == "Sort" or operator.endswith("Aggregate")
    }


def _to_hashable(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    return tuple(value) if isinstance(value, list) else value
