"""Feed pointers: each feed has a ``<feed>.json`` file at a fixed path that points to its current delivery."""

import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pricebook.sources.csv_feed import read_csv_feed
from pricebook.sources.files import AtomicFolder
from pricebook.sources.schemas import FEEDS


class FeedDelivery(NamedTuple):
    """A completed delivery: its per-feed sequence number (from 1) and its directory relative to the pointer file."""

    number: int
    folder: str


class FeedPointers:
    """The feed pointer files in one directory. Consumers need only these to locate the feeds."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._files = AtomicFolder(spark, folder)

    def current(self, feed: str) -> FeedDelivery | None:
        """Return the feed's current delivery, or ``None`` if it has never been published."""
        file_name = f"{feed}.json"
        return (
            FeedDelivery(**json.loads(self._files.read(file_name)))
            if self._files.has(file_name)
            else None
        )

    def read(self, feed: str, delivery: FeedDelivery) -> DataFrame:
        """Read the records of a delivery."""
        return read_csv_feed(
            self.spark, f"{self.folder}/{delivery.folder}", FEEDS[feed]
        )

    def publish(self, feed: str, folder: str) -> None:
        """Point the feed at a completed delivery. Does nothing if that delivery is already current."""
        previous = self.current(feed) or FeedDelivery(0, "")
        if previous.folder != folder:
            delivery = FeedDelivery(previous.number + 1, folder)
            self._files.replace(f"{feed}.json", json.dumps(delivery._asdict()).encode())
