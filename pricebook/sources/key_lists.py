"""Read text files that list one SKU, product line or ship-to per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_OUTER_WHITE_SPACE = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def read_key_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory into a ``key`` column, trimming whitespace and skipping blank lines.

    Keys are read as strings to preserve leading zeros. All common line endings are supported.
    """
    trimmed = F.regexp_replace("value", _OUTER_WHITE_SPACE, "")
    return spark.read.text(path).select(trimmed.alias("key")).filter("key != ''")
