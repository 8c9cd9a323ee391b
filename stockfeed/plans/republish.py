"""Publish logged feed versions again, one after another, and keep only the newest.

Use it to restore published feeds from the log, or to see what a retention limit leaves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockfeed.schemas import FEED, PUBLISH_LOG
from stockfeed.session import work_path
from stockfeed.settings import PARENT_SLOT
from stockfeed.sinks.csv import read_feed_csv, write_feed
from stockfeed.sinks.publish import VersionedOutput
from stockfeed.sources.tables import Tables

PARENT_SKU_LENGTH = 9


def logged_feed(log: DataFrame) -> DataFrame:
    """Log rows as feed rows: columns that the log lacks are NULL. Sizes of a parent SKU stay
    together, the parent last."""
    slot = F.expr(f"try_cast(substring(sku, {PARENT_SKU_LENGTH + 1}) as int)")
    return log.select(*((F.col(f.name) if f.name in log.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                        for f in FEED.fields),
                      F.xxhash64(F.substring("sku", 1, PARENT_SKU_LENGTH)).alias("group_id"),
                      F.coalesce(slot, F.lit(PARENT_SLOT)).alias("line_in_group"))


def republish(log: DataFrame, output: VersionedOutput, keep: int = 1) -> DataFrame:
    """Publish every version of ``log`` in time order, each as a CSV feed, and after each remove
    the versions past the newest ``keep``.

    Returns what storage holds then: published_at, state (current, kept or removed),
    published_rows, and readable_rows, how many of these can be read back.
    """
    spark = log.sparkSession
    published = []
    for row in log.groupBy("published_at").agg(F.count(F.lit(1)).alias("rows")).orderBy("published_at").collect():
        version = output.new_version()
        at = F.lit(row["published_at"]).cast(PUBLISH_LOG["published_at"].dataType)
        write_feed(logged_feed(log.where(F.col("published_at") == at)), f"{version}/csv", escape=True)
        output.publish(version)
        output.retire(keep)
        published.append((version, row["published_at"], row["rows"]))
    states = {r["version"]: r["state"] for r in output.states().collect()} if published else {}
    held = [(at, states[version], rows, 0 if states[version] == "removed" else
             read_feed_csv(spark, f"{version}/csv").count()) for version, at, rows in published]
    return spark.createDataFrame(
        held, "published_at timestamp_ntz, state string, published_rows long, readable_rows long")


def feed_retention(spark: SparkSession, tables_dir: str, keep: int = 1) -> DataFrame:
    """Republish the publish log; by default only the current feed stays, as in the shop."""
    output = VersionedOutput(spark, work_path(spark, "feed_retention"))
    return republish(Tables(spark, tables_dir).publish_log, output, keep)
