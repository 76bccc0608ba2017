"""Read and write Parquet tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricebook.runtime import new_scratch_path
from pricebook.sources.schemas import (
    ERP_TABLES,
    BOOLEAN,
    PAIRED_FILES,
    SALES_LOG,
    STORE_TABLES,
    schema,
)


def get_file_schema(name: str) -> StructType:
    """Return the schema of an ERP extract, sales log or store snapshot file."""
    if name in ERP_TABLES:
        return ERP_TABLES[name]
    if name == "negotiation":
        return SALES_LOG
    if name in PAIRED_FILES:
        flag, _ = PAIRED_FILES[name]
        return schema(STORE_TABLES[name], **{flag: BOOLEAN})
    return STORE_TABLES[name]


def get_table_path(folder: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table without schema inference."""
    return spark.read.schema(get_file_schema(name)).parquet(
        get_table_path(folder, name)
    )


def read_snapshot_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a store table from a snapshot, where it may share a file with another table."""
    for primary_name, (flag, paired_name) in PAIRED_FILES.items():
        if name in (primary_name, paired_name):
            return (
                read_table(spark, folder, primary_name)
                .filter(f"{flag} = {name == paired_name}")
                .drop(flag)
            )
    return read_table(spark, folder, name)


def conform_to_schema(rows: DataFrame, target_schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match a schema. Missing columns raise an error instead of becoming null."""
    if missing := set(target_schema.names) - set(rows.columns):
        raise ValueError(f"the rows lack the columns {sorted(missing)}")
    return rows.to(target_schema)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as Parquet to a path that must not exist yet, and return a DataFrame that reads them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialise rows in the shared scratch directory. Unlike a checkpoint, this gives Spark accurate size statistics."""
    return write_table(rows, new_scratch_path(rows.sparkSession))


def empty_table(spark: SparkSession, table_schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognises as empty."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in table_schema
    ]
    return spark.range(0).filter("false").selectExpr(*null_exprs)
