"""Grow the whitelist as export lines arrive.

Lines are read as a file stream and land reduced to their codes. For every export a batch
touches, the style codes are taken from all of that export's landed lines, so a late line joins
its own export and a replayed line counts once; other exports aren't read. The codes that neither
the starting whitelist nor earlier batches hold are appended to the sink; a style is
never removed. Restarting from the checkpoint resumes after the last finished batch, and a
replayed batch appends nothing because of the anti-join against the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from stockfeed.operators.listing import new_styles
from stockfeed.schemas import LISTED_STYLES
from stockfeed.session import work_path
from stockfeed.sources.tables import Tables
from stockfeed.streaming.landing import LandedLines, single_file_glob, table_stream, whole_drops


class WhitelistGrowth:
    """State of one growing whitelist: landed lines and appended styles under ``root``."""

    def __init__(self, spark: SparkSession, root: str, listed: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.listed = listed.select("SKU")
        self.lines = LandedLines(spark, self.root)

    @property
    def added_path(self) -> str:
        return f"{self.root}/added_styles"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def added(self) -> DataFrame:
        """Styles appended so far."""
        try:
            df = self.spark.read.schema(LISTED_STYLES).parquet(self.added_path)
            df.limit(1).collect()
            return df
        except AnalysisException:
            return self.spark.createDataFrame([], LISTED_STYLES)

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        codes = self.lines.land(batch)
        known = self.listed.unionByName(self.added())
        new_styles(codes, known).write.mode("append").parquet(self.added_path)

    def start(self, source: str, available_now: bool = True, processing_time: str = "5 seconds",
              max_files: int | None = None) -> StreamingQuery:
        writer = (table_stream(self.spark, source, "web_export", max_files).writeStream
                  .foreachBatch(lambda batch, batch_id: self.on_batch(whole_drops(batch, "web_export"), batch_id))
                  .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=processing_time)
        return writer.start()


def stream_whitelist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the web export into a growing whitelist; return the styles it appended."""
    tables = Tables(spark, tables_dir)
    growth = WhitelistGrowth(spark, work_path(spark, "stream_whitelist"), tables.listed_styles)
    growth.start(single_file_glob(tables_dir, "web_export")).awaitTermination()
    return growth.added().distinct()
