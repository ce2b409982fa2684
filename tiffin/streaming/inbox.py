"""The landing zone for incoming feed data."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.sources.feeds import Feed
from tiffin.storage.files import Location


class Inbox:
    """Landing zone for drops: Parquet directories published atomically to ``<path>/<feed name>/``.

    Drops are named ``drop-1``, ``drop-2`` and so on. A drop can contain any number of files, so a
    pull can be published as a unit without being written to a single file. Requires a file system
    with atomic directory renames.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._location = Location(spark, path)

    def deliver(self, feed: Feed, df: DataFrame) -> None:
        """Write ``df`` as the feed's next drop."""
        staging_dir = self._location / "_drafts" / uuid4().hex
        df.write.parquet(staging_dir.path)
        self.accept(feed, staging_dir)

    def accept(self, feed: Feed, staging_dir: Location) -> None:
        """Publish a fully written Parquet directory as the feed's next drop."""
        staging_dir.publish_as(
            self._drop(feed, max(self._numbers(feed), default=0) + 1)
        )

    def stream(self, feed: Feed, max_files: int) -> DataFrame:
        """Stream the feed in micro-batches of at most ``max_files`` files, oldest first."""
        reader = self._location.spark.readStream.schema(feed.schema)
        reader = reader.options(maxFilesPerTrigger=max_files, recursiveFileLookup=True)
        return reader.parquet(self._folder(feed).path)

    def arrivals(self, feed: Feed, max_files: int) -> DataFrame:
        """Stream only the drop number of each row in the feed, as the ``drop`` column."""
        drop_no = F.regexp_extract("_metadata.file_path", r".*/drop-(\d+)/", 1).cast(
            "long"
        )
        return self.stream(feed, max_files).select(drop_no.alias("drop"))

    def read_drops(self, feed: Feed, after: int, up_to: int) -> DataFrame:
        """Read all drops numbered in the range ``(after, up_to]``."""
        spark = self._location.spark
        paths = [
            self._drop(feed, n).path for n in self._numbers(feed) if after < n <= up_to
        ]
        return (
            spark.read.schema(feed.schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _numbers(self, feed: Feed) -> list[int]:
        matches = (
            re.fullmatch(r"drop-(\d+)", name) for name in self._folder(feed).names()
        )
        return [int(match[1]) for match in matches if match]

    def _drop(self, feed: Feed, drop_no: int) -> Location:
        return self._folder(feed) / f"drop-{drop_no}"

    def _folder(self, feed: Feed) -> Location:
        feed_dir = self._location / feed.name
        feed_dir.make_folder()
        return feed_dir
