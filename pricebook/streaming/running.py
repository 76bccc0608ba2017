"""Helpers for starting streaming queries and awaiting their termination.

No job sets a watermark: the ERP can deliver rows months late, and none may be dropped.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pricebook.runtime import session_settings
from pricebook.sources.manifest import ManifestLog
from pricebook.sources.schemas import schema
from pricebook.streaming.targets import KeyedTable

_POLL_SECONDS = 1
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class Stream:
    """Handle to a started streaming job. ``read`` returns its current output."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the output. If one fails, the others are stopped."""
        try:
            while not all(
                [query.awaitTermination(_POLL_SECONDS) for query in self.queries]
            ):
                pass
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the job. Restarting it with the same directory resumes from its checkpoint."""
        for query in self.queries:
            query.stop()


def get_pinned_partition_count(spark: SparkSession, stream_dir: str) -> int:
    """Return the shuffle partition count from the stream's first run, or the default parallelism if unset.

    The count is fixed for the lifetime of the stream and anything sized by it. It is saved next to the checkpoint.
    """
    settings_log = ManifestLog(spark, f"{stream_dir}/settings")
    version, settings = settings_log.latest()
    if not version:
        settings = {
            "partitions": int(
                spark.conf.get(
                    _PARTITIONS_SETTING, str(spark.sparkContext.defaultParallelism)
                )
            )
        }
        settings_log.add(1, settings)
    return settings["partitions"]


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    stream_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that runs a micro-batch every ``trigger_interval``, such as "1 minute".

    Without an interval, the query processes all available data and terminates.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with session_settings(
        spark, {_PARTITIONS_SETTING: str(get_pinned_partition_count(spark, stream_dir))}
    ):
        return (
            writer.option("checkpointLocation", f"{stream_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )


def maintain_aggregate(
    agg_df: DataFrame, key: Sequence[str], stream_dir: str, trigger_interval: str | None
) -> Stream:
    """Materialize a streaming aggregate as a table by upserting the groups updated in each micro-batch."""
    target_schema = schema(**{field.name: field.dataType for field in agg_df.schema})
    target = KeyedTable(agg_df.sparkSession, f"{stream_dir}/table", target_schema, key)
    writer = agg_df.writeStream.outputMode("update").foreachBatch(target.upsert)
    return Stream(
        [start(agg_df.sparkSession, writer, stream_dir, trigger_interval)], target.read
    )


def append_rows(df: DataFrame, stream_dir: str, trigger_interval: str | None) -> Stream:
    """Append a stream to a Parquet table. Spark's file sink logs the files of committed batches."""
    path = f"{stream_dir}/table"
    query = start(
        df.sparkSession,
        df.writeStream.format("parquet").option("path", path),
        stream_dir,
        trigger_interval,
    )
    return Stream([query], lambda: df.sparkSession.read.schema(df.schema).parquet(path))
