"""Feed consumer that keeps a replica of the quotes up to date using only the feed pointers."""

import logging

from pyspark.sql import DataFrame, SparkSession

from pricebook.functions.sql import equals
from pricebook.sources.feed_addresses import FeedPointers, FeedDelivery
from pricebook.sources.manifest import ManifestLog
from pricebook.sources.schemas import FEEDS, INT, QUOTE_KEY, QUOTE_ITEM_KEY, schema
from pricebook.streaming.targets import KeyedTable

log = logging.getLogger(__name__)

DELETIONS = "price_deletion"

# Maps each quote feed to its key columns and its table name in the deletion feed.
QUOTE_FEEDS = {
    "product_quote": (QUOTE_KEY, "quote_price"),
    "product_dummy_quote": (QUOTE_ITEM_KEY, "dummy_quote_price"),
}


class QuoteCopy:
    """A consumer's replica of one of the ``QUOTE_FEEDS``, stored in a folder. Loads write only the delivered rows."""

    def __init__(self, spark: SparkSession, folder: str, feed: str):
        self.feed = feed
        key, self._table_name = QUOTE_FEEDS[feed]
        self._rows = KeyedTable(
            spark, f"{folder}/{feed}", schema(schema(delivery=INT), FEEDS[feed]), key
        )
        self._progress = ManifestLog(spark, f"{folder}/{feed}/loaded")

    def read(self) -> DataFrame:
        """Return the current rows, each with its source ``delivery`` number."""
        return self._rows.read()

    def catch_up(self, pointers: FeedPointers) -> None:
        """Load the current delivery of the quote feed, then of the deletion feed, skipping any already loaded.

        Delivered rows are upserted by key. An interrupted step is safely retried on the next call.
        """
        version, checkpoint = self._progress.latest()
        for feed in (self.feed, DELETIONS):
            delivery = pointers.current(feed)
            last_loaded = checkpoint.get(feed, 0)
            if delivery is None or delivery.number <= last_loaded:
                continue
            if delivery.number > last_loaded + 1:
                log.warning(
                    "missed %d deliveries of %s; ask for a full export",
                    delivery.number - last_loaded - 1,
                    feed,
                )
            self._load(feed, pointers.read(feed, delivery), delivery)
            version = version + 1
            checkpoint = checkpoint | {feed: delivery.number}
            self._progress.add(version, checkpoint)

    def _load(self, feed: str, records: DataFrame, delivery: FeedDelivery) -> None:
        batch_id = self._rows.next_batch_id
        if feed == DELETIONS:
            deletions = records.filter(equals("table_name", self._table_name))
            self._rows.upsert(self.read().filter("false"), batch_id, deleted=deletions)
        else:
            self._rows.upsert(
                records.selectExpr("*", f"{delivery.number} AS delivery"), batch_id
            )
