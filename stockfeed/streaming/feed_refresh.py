"""Rebuild and publish the feed whenever stock rows or export lines land.

Each table is read as a file stream. Every micro-batch counts exactly once; then the feed job
runs over everything landed so far (plus the static tables), syncs the whitelist with the exports
that the batch touched before its rollup, and publishes a new version. Readers keep the previous version until the
new one is complete.

A stock batch is landed as its selling-branch sums per (style, colour), which are folded into
one table now and then, so a refresh reads small sums instead of every landed stock row.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockfeed.operators.listing import web_style_codes_corrected
from stockfeed.operators.rollup import colour_sums
from stockfeed.plans.run import current_feed, feed_output, run_feed
from stockfeed.schemas import LISTED_STYLES
from stockfeed.session import work_path
from stockfeed.settings import FeedSettings
from stockfeed.sources.tables import Tables
from stockfeed.streaming.landing import LandedLines, single_file_glob, table_stream, whole_drops
from stockfeed.streaming.stock_sums import FoldedSums


class FeedRefresher:
    """Landed stock and export lines under ``root``, and the feed published from them.

    ``keep`` feeds stay readable; older ones that this run published are removed.
    """

    def __init__(self, spark: SparkSession, tables: Tables, root: str,
                 settings: FeedSettings = FeedSettings(), fold_every: int = 20, keep: int = 2):
        self.spark = spark
        self.tables = tables
        self.root = root.rstrip("/")
        self.settings = settings
        self.keep = keep
        self.output = feed_output(spark, self.root)
        self.stock = FoldedSums(spark, f"{self.root}/stock_sums", settings.branches, fold_every)
        self.lines = LandedLines(spark, self.root)
        self._lock = threading.Lock()

    def refresh(self, codes: DataFrame | None = None) -> None:
        """Add the style codes of new export lines to the whitelist, run the feed job over the
        stock landed so far, and publish it."""
        if codes is None:
            codes = self.spark.createDataFrame([], LISTED_STYLES)
        with self._lock, self.stock.reading() as sums:
            run_feed(self.spark, self.tables, self.root, self.settings, whitelist_path=f"{self.root}/whitelist",
                     codes=codes, colour_sums=colour_sums(sums), output=self.output)
            self.output.retire(self.keep)

    def on_stock(self, batch: DataFrame, batch_id: int) -> None:
        self.stock.land(whole_drops(batch, "branch_stock"), batch_id)
        self.refresh()

    def on_lines(self, batch: DataFrame, _batch_id: int) -> None:
        batch = whole_drops(batch, "web_export")
        self.refresh(self.lines.land(batch) if self.settings.legacy else web_style_codes_corrected(batch))

    def start(self, stock_source: str, lines_source: str, available_now: bool = True,
              processing_time: str = "5 seconds", max_files: int | None = None) -> list[StreamingQuery]:
        queries = []
        for name, source, on_batch in [("branch_stock", stock_source, self.on_stock),
                                       ("web_export", lines_source, self.on_lines)]:
            writer = (table_stream(self.spark, source, name, max_files).writeStream
                      .foreachBatch(on_batch)
                      .option("checkpointLocation", f"{self.root}/_checkpoint/{name}"))
            writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
                processingTime=processing_time)
            queries.append(writer.start())
        return queries

    def feed(self) -> DataFrame | None:
        return current_feed(self.spark, self.root)


def stream_feed_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream stock and export lines, refresh the feed per batch, return the last feed."""
    refresher = FeedRefresher(spark, Tables(spark, tables_dir), work_path(spark, "stream_feed_refresh"))
    for q in refresher.start(single_file_glob(tables_dir, "branch_stock"),
                             single_file_glob(tables_dir, "web_export")):
        q.awaitTermination()
    return refresher.feed()
