"""JDBC access to relational databases: partitioned reads and upserts through a staging table."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from pricebook.functions.sql import all_not_null, comma_separated
from pricebook.operators.mutations import require_unique_keys
from pricebook.runtime import checkpoint
from pricebook.sources.schemas import select_fields

_ROWS_PER_BATCH = "10000"


class Database:
    """A JDBC database reachable from all executors. ``connections`` caps the number of concurrent connections."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.connections = connections
        self.is_derby = url.startswith("jdbc:derby:")

    @classmethod
    def from_settings(cls, spark: SparkSession, name: str) -> "Database":
        """Create a database from ``spark.pricebook.<name>.url``, ``.user``, ``.password`` and ``.connections``."""
        prefix = f"spark.pricebook.{name}"
        url = spark.conf.get(f"{prefix}.url", None)
        if url is None:
            raise ValueError(
                f"set {prefix}.url to the JDBC address of the {name} database"
            )
        credentials = {
            key: value
            for key in ("user", "password")
            if (value := spark.conf.get(f"{prefix}.{key}", None))
        }
        return cls(
            spark, url, credentials, int(spark.conf.get(f"{prefix}.connections", "8"))
        )

    def read(
        self, table: str, schema: StructType, *partition_columns: str
    ) -> DataFrame:
        """Read a table with an explicit schema, using one equal-sized ``partition_columns`` range per connection.

        Downstream filters on plain columns are pushed down to the database.
        """
        # Declare string columns in customSchema, because casting from CHAR or VARCHAR would block predicate pushdown.
        string_cols = _get_string_columns(schema)
        options = {"fetchsize": _ROWS_PER_BATCH, "preferTimestampNTZ": "true"}
        options |= {
            "customSchema": comma_separated(f"{name} STRING" for name in string_cols),
            **self.properties,
        }
        predicates = self._ranges(table, select_fields(schema, *partition_columns))
        df = self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )
        casts = {
            field.name: F.col(field.name).cast(field.dataType)
            for field in schema
            if field.name not in string_cols
        }
        return df.withColumns(casts).select(*schema.names).toDF(*schema.names)

    def append(self, df: DataFrame, table: str) -> None:
        """Bulk-load rows into an existing table. A retried task may insert duplicates."""
        options = {
            **self.properties,
            "batchsize": _ROWS_PER_BATCH,
            "numPartitions": str(self.connections),
        }
        for subset_df in _split_by_null_strings(df) if self.is_derby else [df]:
            subset_df.write.jdbc(self.url, table, mode="append", properties=options)

    def execute(self, *statements: str) -> None:
        """Execute SQL statements in a single transaction."""
        with self._transaction() as statement:
            for sql in statements:
                statement.executeUpdate(sql)

    def numbers(self, query: str) -> list[int]:
        """Run a single-row aggregate query and return its values as integers. Nulls are returned as 0."""
        with self._transaction() as statement:
            result = statement.executeQuery(query)
            result.next()
            return [
                result.getLong(index + 1)
                for index in range(result.getMetaData().getColumnCount())
            ]

    @contextmanager
    def staging_table(
        self, template_table: str, columns: Sequence[str]
    ) -> Iterator[str]:
        """Create an empty staging table with the given columns of ``template_table``, and drop it on exit."""
        name = f"{template_table}_{uuid.uuid4().hex[:12]}"
        self.execute(
            f"CREATE TABLE {name} AS SELECT {comma_separated(columns)} FROM {template_table} WITH NO DATA"
        )
        try:
            yield name
        finally:
            self.execute(f"DROP TABLE {name}")

    @contextmanager
    def _transaction(self):
        # Use the same connection factory as Spark's JDBC reader, so drivers passed with --jars are found.
        jvm_sql = self.spark._jvm.org.apache.spark.sql
        properties = self.spark._jvm.PythonUtils.toScalaMap(self.properties)
        options = jvm_sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", properties
        )
        connection = (
            jvm_sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        finally:
            if not connection.isClosed():
                connection.rollback()
                connection.close()

    def _ranges(self, table: str, key_schema: StructType) -> list[str]:
        """Build partition predicates such that each row matches exactly one. Keys containing a null match the first.

        Each boundary is found by row offset from the previous one, so outlier keys cannot skew the
        partitions, and ranges cannot overlap even if the table is modified concurrently.
        """
        columns = comma_separated(key_schema.names)
        not_null = all_not_null(key_schema.names)
        string_cols = _get_string_columns(key_schema)
        (row_count,) = self.numbers(f"SELECT COUNT(*) FROM {table} WHERE {not_null}")
        offset_clause = f"ORDER BY {columns} OFFSET {row_count // self.connections} ROWS FETCH FIRST 1 ROWS ONLY"
        lower_bounds = ["(1 = 1)"]
        with self._transaction() as statement:
            while len(lower_bounds) < self.connections:
                result = statement.executeQuery(
                    f"SELECT {columns} FROM {table} WHERE {not_null} AND {lower_bounds[-1]} {offset_clause}"
                )
                if not result.next():
                    break
                boundary = [
                    (
                        _quote_literal(result.getString(name))
                        if name in string_cols
                        else result.getLong(name)
                    )
                    for name in key_schema.names
                ]
                lower_bounds.append(
                    f"({not_null} AND {_build_keyset_predicate(key_schema.names, boundary)})"
                )
        return [
            *(
                f"{bound} AND NOT {next_bound}"
                for bound, next_bound in pairwise(lower_bounds)
            ),
            lower_bounds[-1],
        ]


def publish_table(
    database: Database, df: DataFrame, table: str, key: Sequence[str]
) -> None:
    """Atomically upsert rows into a database table. Duplicate keys raise an error.

    Executors load a staging table in parallel, then a single transaction merges it into the target table.
    """
    df = checkpoint(df)
    require_unique_keys(df, key)
    with ExitStack() as stack:
        staging_table = stack.enter_context(database.staging_table(table, df.columns))
        database.append(df, staging_table)
        if database.numbers(f"SELECT COUNT(*) FROM {staging_table}") != [df.count()]:
            # An executor was lost after committing but before reporting success, so the retry inserted duplicates.
            table_with_duplicates, staging_table = staging_table, stack.enter_context(
                database.staging_table(table, df.columns)
            )
            database.execute(
                f"INSERT INTO {staging_table} SELECT DISTINCT * FROM {table_with_duplicates}"
            )
        database.execute(
            *build_merge_statements(database, table, staging_table, df.schema, key)
        )


def build_merge_statements(
    database: Database,
    table: str,
    staging_table: str,
    schema: StructType,
    key: Sequence[str],
) -> Iterator[str]:
    """Yield SQL to update existing keys, then insert new ones. Not every database can do both in one statement."""
    conditions = [f"t.{name} = s.{name}" for name in key]
    if database.is_derby:
        # Derby ignores trailing spaces when comparing strings.
        conditions += [
            f"LENGTH(t.{name}) = LENGTH(s.{name})"
            for name in _get_string_columns(schema)
            if name in key
        ]
    join_condition = " AND ".join(conditions)
    if updates := comma_separated(
        f"{name} = s.{name}" for name in schema.names if name not in key
    ):
        if database.url.startswith("jdbc:postgresql:"):
            # PostgreSQL does not support MERGE before version 15.
            yield f"UPDATE {table} t SET {updates} FROM {staging_table} s WHERE {join_condition}"
        else:
            yield f"MERGE INTO {table} t USING {staging_table} s ON ({join_condition}) WHEN MATCHED THEN UPDATE SET {updates}"
    yield (
        f"INSERT INTO {table} ({comma_separated(schema.names)}) SELECT {comma_separated(schema.names)} FROM {staging_table} s"
        f" WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE {join_condition})"
    )


def _build_keyset_predicate(columns: Sequence[str], values: Sequence[str | int]) -> str:
    """Build a predicate matching rows that sort after ``values`` when ordered by ``columns``."""
    greater_than = f"{columns[0]} > {values[0]}"
    if len(columns) == 1:
        return f"({greater_than})"
    return f"({greater_than} OR {columns[0]} = {values[0]} AND {_build_keyset_predicate(columns[1:], values[1:])})"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def _get_string_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, StringType)]


def _split_by_null_strings(df: DataFrame) -> list[DataFrame]:
    """Split a DataFrame by which string columns are null, and drop those columns from each subset.

    Spark binds a null string as a CLOB, which Derby rejects for a VARCHAR column.
    """
    string_cols = _get_string_columns(df.schema)
    mask_expr = " + ".join(
        [
            "0",
            *[
                f"IF({name} IS NULL, {1 << bit}, 0)"
                for bit, name in enumerate(string_cols)
            ],
        ]
    )
    null_masks = [row[0] for row in df.selectExpr(mask_expr).distinct().collect()]
    return [
        df.filter(f"{mask_expr} = {mask}").drop(
            *[name for bit, name in enumerate(string_cols) if mask >> bit & 1]
        )
        for mask in sorted(null_masks)
    ]
