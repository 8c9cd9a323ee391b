"""Reports for buyers: how long stock will last, and where sold-out sizes can still be had.

Each function takes a session and the tables folder and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockfeed.functions.codes import code_key, parent_sku, size_sku
from stockfeed.functions.stock import net_quantity, size_in_stock
from stockfeed.operators.dimensions import colour_dimension
from stockfeed.operators.expand import feed_ready, size_unpivot
from stockfeed.plans import feed as fp
from stockfeed.schemas import GROSS_COLUMNS, RESERVED_COLUMNS
from stockfeed.settings import FeedSettings
from stockfeed.sources.tables import Tables

SIZE_SKU_LENGTH = 12
MICROSECONDS_PER_DAY = 24 * 60 * 60 * 1_000_000


def sales_rates(log: DataFrame) -> DataFrame:
    """How fast each size sells and how long its stock lasts, from the feeds as published.

    sku, last_at, stock, sold, days_in_stock, days_left for each size in two feed versions or
    more. A fall in stock between a size's successive versions is sold, a rise is a delivery.
    Only the time that begins with stock counts, so a size that was often sold out still shows
    its real rate. ``days_left`` is NULL when nothing was sold.
    """
    stock = (log.where((F.length("sku") == SIZE_SKU_LENGTH) & F.col("qty").isNotNull())
             .groupBy("sku", "published_at").agg(F.greatest(F.max("qty"), F.lit(0)).alias("stock")))
    versions = Window.partitionBy("sku").orderBy("published_at")
    steps = stock.select("sku", "published_at", "stock", F.lead("stock").over(versions).alias("next_stock"),
                         F.lead("published_at").over(versions).alias("next_at"))
    time_in_stock = F.when(F.col("stock") > 0, F.timestamp_diff("MICROSECOND", F.col("published_at"), F.col("next_at")))
    sizes = steps.groupBy("sku").agg(
        F.max("published_at").alias("last_at"), F.max_by("stock", "published_at").alias("stock"),
        F.sum(F.greatest(F.col("stock") - F.col("next_stock"), F.lit(0))).alias("sold"),
        F.coalesce(F.sum(time_in_stock), F.lit(0)).alias("time"), F.count("next_at").alias("steps"))
    days = F.col("time") / MICROSECONDS_PER_DAY
    return sizes.where("steps > 0").select(
        "sku", "last_at", "stock", "sold", days.alias("days_in_stock"),
        F.when(F.col("sold") > 0, F.col("stock") * days / F.col("sold")).alias("days_left"))


def stock_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales rates of all sizes in the publish log."""
    return sales_rates(Tables(spark, tables_dir).publish_log)


def sold_out_sizes(tables: Tables, settings: FeedSettings) -> DataFrame:
    """(sku) of the sizes that the feed lists and never shows in stock."""
    sizes = size_unpivot(fp.rollup(tables, settings).where(feed_ready(settings.legacy)))
    net = net_quantity(F.col("gross"), F.col("reserved"), settings.legacy)
    flags = sizes.select(size_sku("new_style", "slot").alias("sku"),
                         size_in_stock(F.col("gross"), net, settings.legacy).alias("flag"))
    return flags.groupBy("sku").agg(F.max("flag").alias("flag")).where("flag = 0").select("sku")


def other_branch_units(tables: Tables, settings: FeedSettings) -> DataFrame:
    """(sku, branch, units) that branches outside the feed could sell of each size.

    One pass over the stock sums it per style, colour and branch before anything is joined.
    """
    branch = F.upper(F.trim("BRANCH"))
    slots = [*GROSS_COLUMNS, *RESERVED_COLUMNS]
    held = (tables.branch_stock.withColumn("branch", branch)
            .where((F.col("branch") != "") & ~F.col("branch").isin(list(settings.branches)))
            .groupBy(code_key("REF").alias("ref"), code_key("COLOUR").alias("code"), "branch")
            .agg(*(F.sum(c).alias(c) for c in slots)))
    colours = colour_dimension(tables.lookups).select("code", "F7").distinct()
    groups = held.join(colours, "code").groupBy("ref", "F7", "branch").agg(*(F.sum(c).alias(c) for c in slots))
    sizes = groups.select(parent_sku(F.col("ref"), F.col("F7")).alias("parent"), "branch", F.inline(F.array(*(
        F.struct(F.lit(i).alias("slot"), F.col(gross).alias("gross"), F.col(reserved).alias("reserved"))
        for i, (gross, reserved) in enumerate(zip(GROSS_COLUMNS, RESERVED_COLUMNS), 1)))))
    units = net_quantity(F.col("gross"), F.col("reserved"), legacy=False)
    return (sizes.where(F.col("parent").isNotNull())
            .select(size_sku("parent", "slot").alias("sku"), "branch", units.alias("units")).where("units > 0"))


def restock_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes that the corrected feed shows as sold out, with the branches that still hold them
    and the units that each could send."""
    tables, settings = Tables(spark, tables_dir), FeedSettings().corrected()
    return (other_branch_units(tables, settings).join(sold_out_sizes(tables, settings), "sku")
            .groupBy("sku", "branch").agg(F.max("units").alias("units")))
