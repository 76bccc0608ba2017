"""CSV reader and writer for feeds.

Every part file has a header, even when the feed is empty. Nulls are unquoted empty fields, empty strings are
quoted, embedded quotes are doubled, booleans are ``t`` and ``f``, and timestamps are truncated to seconds.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StructType

_DIALECT = {"header": "true", "escape": '"', "lineSep": "\n"}

WRITE_OPTIONS = {
    **_DIALECT,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_feed(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV to a new directory, one file per task."""
    select_exprs = [
        (
            f"CASE WHEN {field.name} THEN 't' WHEN NOT {field.name} THEN 'f' END AS {field.name}"
            if isinstance(field.dataType, BooleanType)
            else field.name
        )
        for field in df.schema
    ]
    df.selectExpr(*select_exprs).write.options(**WRITE_OPTIONS).csv(path)


def read_csv_feed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV feed, preserving every value as it was written."""
    # By default Spark also reads a quoted empty string as null. With a nullValue that never
    # matches real data, only unquoted empty fields are null.
    raw_df = (
        spark.read.schema(", ".join(f"{name} STRING" for name in schema.names))
        .options(**_DIALECT, multiLine="true", nullValue=uuid.uuid4().hex)
        # This defaults to NUL, which the parser then strips from any value containing a quote.
        .option("charToEscapeQuoteEscaping", '"')
        .csv(path)
    )
    return raw_df.selectExpr(
        *[
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        ]
    )
