"""Helpers for running Python functions over text columns as Arrow UDFs on the executors."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pricebook.runtime import new_scratch_path
from pricebook.sources.files import AtomicFolder

# Several copies of each batch are held in memory, inside and outside the JVM, and all of them are off-heap.
BATCH_BYTES = 6 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE_NAME = "pricebook-modules.zip"
_ship_package_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers, and cap the Arrow batch size unless the session already sets it."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))
    _ship_package(spark)


def apply_batch_udf(
    function: Callable[..., Sequence],
    result_type: str,
    text: Column | str,
    *extra_cols: Column | str,
) -> Column:
    """Apply ``function`` as an Arrow UDF. It takes one iterator per column of a batch and returns one value per row.

    Texts are passed as UTF-8 bytes, and null texts as empty bytes.
    """
    prepare_workers(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(function(*map(_iter_values, columns)), arrow_type)

    return F.arrow_udf(apply, spark_type)(
        F.coalesce(text, F.lit("")).cast("binary"), *extra_cols
    )


def apply_text_udf(
    function: Callable[..., Any],
    result_type: str,
    text: Column | str,
    *extra_cols: Column | str,
) -> Column:
    """Like ``apply_batch_udf``, but call ``function`` once per row."""
    return apply_batch_udf(
        lambda *columns: list(map(function, *columns)), result_type, text, *extra_cols
    )


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not have to be installed there."""
    sc = spark.sparkContext
    with _ship_package_lock:
        if any(name.endswith(_ARCHIVE_NAME) for name in sc.listFiles):
            return
        package_dir = Path(__file__).resolve().parents[1]
        if not package_dir.is_dir():
            # The package was imported from an archive that ``spark-submit --py-files`` has already shipped.
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        folder = new_scratch_path(spark)
        AtomicFolder(spark, folder).add(_ARCHIVE_NAME, buffer.getvalue())
        sc.addPyFile(f"{folder}/{_ARCHIVE_NAME}")


def _iter_values(column: pa.Array) -> Iterator:
    return (value.as_py() for value in column)
