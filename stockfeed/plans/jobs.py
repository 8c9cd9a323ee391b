"""Feed runs and whitelist maintenance as jobs over a folder of shop tables.

These jobs write: each run keeps its whitelist table and its published feed versions in
a fresh folder under the session's shared folder (``spark.checkpoint.dir``), and returns
what it published, read back from storage.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockfeed.functions.text import feed_line, price_text
from stockfeed.operators import listing
from stockfeed.plans import feed as fp
from stockfeed.plans.run import FeedRun, run_feed
from stockfeed.schemas import FEED_COLUMNS
from stockfeed.session import work_path
from stockfeed.settings import FeedSettings
from stockfeed.sinks.whitelist import WhitelistStore, whitelist_rows
from stockfeed.sources.tables import Tables

DEFAULT = FeedSettings()


def run_in_work_folder(spark: SparkSession, tables_dir: str, name: str,
                       settings: FeedSettings = DEFAULT, chunked: bool = False, one_file: bool = False) -> FeedRun:
    """Run the feed job with its own whitelist table and output folder."""
    return run_feed(spark, Tables(spark, tables_dir), work_path(spark, name), settings, chunked, one_file=one_file)


def stock_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy run: sync the whitelist, roll up, quarantine, publish; return the feed."""
    return run_in_work_folder(spark, tables_dir, "stock_feed").feed(spark)


def stock_feed_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed with the original defects fixed; quotes in values are escaped."""
    return run_in_work_folder(spark, tables_dir, "stock_feed_corrected", DEFAULT.corrected()).feed(spark)


def stock_feed_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy run that fails, publishing nothing, when a group has no delivery date."""
    return run_in_work_folder(spark, tables_dir, "stock_feed_strict", DEFAULT.with_strict()).feed(spark)


def stock_feed_chunked(spark: SparkSession, tables_dir: str,
                       chunk_size: int = DEFAULT.chunk_size) -> DataFrame:
    """Legacy feed written as chunk files of at most ``chunk_size`` groups; rows with chunk."""
    settings = replace(DEFAULT, chunk_size=chunk_size)
    run = run_in_work_folder(spark, tables_dir, "stock_feed_chunked", settings, chunked=True)
    return run.rows(spark).select(*FEED_COLUMNS, "chunk")


def chunk_manifest(spark: SparkSession, tables_dir: str,
                   chunk_size: int = DEFAULT.chunk_size) -> DataFrame:
    """Groups and rows per chunk of the chunked feed, as written next to the chunks."""
    settings = replace(DEFAULT, chunk_size=chunk_size)
    run = run_in_work_folder(spark, tables_dir, "chunk_manifest", settings, chunked=True)
    return spark.read.parquet(run.manifest_path)


def feed_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy feed written as one quoted CSV file (quotes doubled), read back."""
    settings = replace(DEFAULT, escape_quotes=True)
    return run_in_work_folder(spark, tables_dir, "feed_roundtrip", settings, one_file=True).files(spark)


def feed_chunked_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chunked legacy feed read back from all chunk files, with each file's chunk."""
    settings = replace(DEFAULT, escape_quotes=True)
    run = run_in_work_folder(spark, tables_dir, "feed_chunked_roundtrip", settings, chunked=True)
    return run.files(spark).select(*FEED_COLUMNS, "chunk")


def _lines(spark: SparkSession, tables_dir: str, escape: bool) -> DataFrame:
    feed = fp.stock_feed(Tables(spark, tables_dir), DEFAULT)
    texts = [price_text(F.col(c)) if c == "price" else F.col(c) for c in FEED_COLUMNS]
    return feed.select(feed_line(texts, escape).alias("line"))


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each legacy feed row as its exact text line (quotes inside values copied as is)."""
    return _lines(spark, tables_dir, escape=False)


def feed_lines_escaped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each legacy feed row as a valid CSV record (quotes inside values doubled)."""
    return _lines(spark, tables_dir, escape=True)


def _synced(spark: SparkSession, tables_dir: str, name: str, legacy: bool) -> DataFrame:
    tables = Tables(spark, tables_dir)
    store = WhitelistStore(spark, work_path(spark, name))
    store.seed(tables.listed_styles)
    store.sync(fp.export_codes(tables, legacy))
    return whitelist_rows(store.read())


def whitelist_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert-if-absent sync of the export's styles (legacy reading) into the whitelist
    table; returns the table, one row per SKU. A rerun on the same input adds nothing."""
    return _synced(spark, tables_dir, "whitelist_sync", legacy=True)


def whitelist_sync_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same sync with the export read line by line."""
    return _synced(spark, tables_dir, "whitelist_sync_corrected", legacy=False)


def whitelist_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the whitelist by the latest export's styles; returns the whitelist after it."""
    tables = Tables(spark, tables_dir)
    latest = F.broadcast(listing.latest_export(tables.web_export))
    store = WhitelistStore(spark, work_path(spark, "whitelist_rebuild"))
    store.seed(tables.listed_styles)
    return store.rebuild(listing.web_style_codes(tables.web_export.join(latest, "export_id", "left_semi")))


def feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups the legacy feed cannot date, with the rows they lose, as a run quarantines them
    next to its feed."""
    return run_in_work_folder(spark, tables_dir, "feed_rejects").rejects(spark)


def web_export_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines that give no style code, with the reason, as written to quarantine."""
    path = work_path(spark, "web_export_rejects")
    listing.web_export_rejects(Tables(spark, tables_dir).web_export).write.parquet(path)
    return spark.read.parquet(path)
