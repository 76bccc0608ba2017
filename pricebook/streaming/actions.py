"""Streaming jobs for product actions: an append-only CSV feed and the latest action per SKU."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions.sql import literal
from pricebook.operators.feeds import action_feed
from pricebook.plans.export import INITIAL_EXPORT_WATERMARK
from pricebook.sources.csv_feed import WRITE_OPTIONS, read_csv_feed
from pricebook.sources.schemas import FEEDS
from pricebook.streaming.running import Stream, maintain_aggregate, start


def stream_action_feed(
    actions: DataFrame, stream_dir: str, trigger_interval: str | None = None
) -> Stream:
    """Append each dated, non-archived action to the CSV files in ``<stream_dir>/feed`` exactly once."""
    spark = actions.sparkSession
    feed_dir = f"{stream_dir}/feed"
    df = action_feed(actions.filter("NOT archived"), INITIAL_EXPORT_WATERMARK)
    query = start(
        spark,
        df.writeStream.format("csv").options(path=feed_dir, **WRITE_OPTIONS),
        stream_dir,
        trigger_interval,
    )
    return Stream(
        [query], lambda: read_csv_feed(spark, feed_dir, FEEDS["product_action"])
    )


def stream_latest_action(
    actions: DataFrame, stream_dir: str, trigger_interval: str | None = None
) -> Stream:
    """Maintain the latest action, first and last action timestamps, and action count per SKU.

    Timestamp ties are broken by the smallest action value.
    """
    age_expr = f"{literal(INITIAL_EXPORT_WATERMARK)} - updated_date"
    latest_actions = (
        actions.filter("updated_date IS NOT NULL")
        .groupBy("sku")
        .agg(
            F.expr(
                f"min(named_struct('age', {age_expr}, 'action', action)).action AS last_action"
            ),
            F.expr("max(updated_date) AS last_action_at"),
            F.expr("min(updated_date) AS first_action_at"),
            F.expr("count(*) AS action_count"),
        )
    )
    return maintain_aggregate(latest_actions, ["sku"], stream_dir, trigger_interval)
