"""The feed's building blocks as jobs over a folder of shop tables.

Each function takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a lazy DataFrame; nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockfeed.functions.codes import code_key, size_sku
from stockfeed.functions.dates import season_sort_date
from stockfeed.functions.stock import net_quantity as net_qty
from stockfeed.functions.stock import size_in_stock as in_stock_flag
from stockfeed.functions.text import price_text as price_as_text
from stockfeed.functions.text import strip_line_endings as strip_breaks
from stockfeed.operators import dimensions as dims
from stockfeed.operators import listing
from stockfeed.operators import rollup as ru
from stockfeed.operators.chunking import assign_chunks
from stockfeed.operators.expand import (emits_rows, feed_ready, parent_in_stock as parent_flag,
                                        size_unpivot as unpivot, sku_keys as build_sku_keys)
from stockfeed.plans import feed as fp
from stockfeed.schemas import FEED_COLUMNS, GROUP_KEY
from stockfeed.settings import PARENT_SLOT, FeedSettings
from stockfeed.sources.tables import Tables

DEFAULT = FeedSettings()


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# Scans, filters and dimensions ---------------------------------------------------------

def branch_filter(spark: SparkSession, tables_dir: str, branches=DEFAULT.branches) -> DataFrame:
    """Stock rows of the selling branches, all columns unchanged."""
    return ru.selling_branch_stock(_tables(spark, tables_dir).branch_stock, branches)


def colour_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Colour code, colour name and colour group of every colour row of the code table."""
    return dims.colour_dimension(_tables(spark, tables_dir).lookups)


def valid_barcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Barcode records that carry a barcode."""
    return dims.valid_barcodes(_tables(spark, tables_dir).barcodes)


def remark_family(spark: SparkSession, tables_dir: str, family: str = "REM1") -> DataFrame:
    """One remark family as (row_no, name, id, property, family)."""
    return dims.remark_family(_tables(spark, tables_dir).remarks, family)


def first_remark_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first remark record per family and id in record order."""
    return dims.first_remark_per_id(_tables(spark, tables_dir).remarks)


def barcode_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The barcode each size SKU shows in the feed."""
    return dims.barcode_lookup(_tables(spark, tables_dir).barcodes)


def remark_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name of every REM remark id of the style headers, from family REM1."""
    t = _tables(spark, tables_dir)
    return dims.remark_lookup(t.styles, t.remarks, "REM", "REM1", "rem_id")


def remark2_lookup(spark: SparkSession, tables_dir: str, legacy: bool = True) -> DataFrame:
    """Name of every REM2 remark id: from family REM1 (legacy) or REM2 (corrected)."""
    t = _tables(spark, tables_dir)
    family = "REM1" if legacy else "REM2"
    return dims.remark_lookup(t.styles, t.remarks, "REM2", family, "rem2_id").select(
        "rem2_id", "name")


def strip_line_endings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Barcode text without line endings, per barcode record."""
    b = _tables(spark, tables_dir).barcodes
    return b.select("row_no", strip_breaks(F.col("EAN_CODE")).alias("ean_clean"))


def price_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each style price as feed text."""
    s = _tables(spark, tables_dir).styles
    return s.select("REF", "SELL", price_as_text(F.col("SELL")).alias("price_text"))


def season_sort_date_job(spark: SparkSession, tables_dir: str, season: str = DEFAULT.season) -> DataFrame:
    """Sort date of every dated style header."""
    s = _tables(spark, tables_dir).styles.where(F.col("LASTDELV").isNotNull())
    return s.select("REF", "LASTDELV", "USER1",
                    season_sort_date(F.col("LASTDELV"), F.col("USER1"), season).alias("sort_date"))


# Web export and whitelist --------------------------------------------------------------

def web_style_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy style codes of every export body, by token."""
    return listing.web_style_codes(_tables(spark, tables_dir).web_export)


def web_style_codes_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line-based style codes of every export line."""
    return listing.web_style_codes_corrected(_tables(spark, tables_dir).web_export)


def distinct_web_styles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each exported style code once."""
    return listing.distinct_styles(web_style_codes(spark, tables_dir))


def new_styles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported styles the whitelist lacks."""
    t = _tables(spark, tables_dir)
    return listing.new_styles(listing.web_style_codes(t.web_export), t.listed_styles)


# Joins and rollups ---------------------------------------------------------------------

def stock_style_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock rows with their style headers."""
    t = _tables(spark, tables_dir)
    return ru.stock_style_join(t.branch_stock, t.styles)


def stock_colour_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock rows with their colour group and name; unknown colours drop out."""
    t = _tables(spark, tables_dir)
    return ru.stock_colour_join(t.branch_stock, t.lookups)


def listed_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock rows of whitelisted styles, one per matching whitelist entry."""
    t = _tables(spark, tables_dir)
    return ru.listed_stock(t.branch_stock, t.listed_styles)


def stock_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy rollup per style-colour group with the export-grown whitelist."""
    return fp.rollup(_tables(spark, tables_dir), DEFAULT)


def stock_rollup_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rollup in which repeated whitelist, header and colour rows count once."""
    return fp.rollup(_tables(spark, tables_dir), DEFAULT.corrected())


def lenient_key_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy rollup with codes matched ignoring case and trailing blanks."""
    return fp.rollup(_tables(spark, tables_dir), DEFAULT, mode=ru.LENIENT)


def parent_in_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy parent flag of every rolled-up group."""
    return stock_rollup(spark, tables_dir).select(*GROUP_KEY, parent_flag(True).alias("in_stock"))


def size_unpivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size rows of every rolled-up group."""
    return unpivot(stock_rollup(spark, tables_dir))


def sku_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parent and size SKU of every size row."""
    return build_sku_keys(size_unpivot(spark, tables_dir))


def net_quantity(spark: SparkSession, tables_dir: str, legacy: bool = True) -> DataFrame:
    """Net sellable quantity of every size row."""
    sizes = size_unpivot(spark, tables_dir)
    return sizes.select("new_style", "REF", "slot", "gross", "reserved",
                        net_qty(F.col("gross"), F.col("reserved"), legacy).alias("net"))


def size_in_stock(spark: SparkSession, tables_dir: str, legacy: bool = True) -> DataFrame:
    """Stock flag of every size row."""
    nets = net_quantity(spark, tables_dir, legacy)
    return nets.select("new_style", "REF", "slot", "net",
                       in_stock_flag(F.col("gross"), F.col("net"), legacy).alias("in_stock"))


def overreserved_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes whose reservations exceed their positive gross stock."""
    sizes = size_unpivot(spark, tables_dir).where(
        (F.col("gross") > 0) & (F.col("reserved") > F.col("gross")))
    return sizes.select(size_sku("new_style", "slot").alias("sku"), "REF", "gross", "reserved",
                        (F.col("gross") - F.col("reserved")).alias("net"))


# Feed rows -----------------------------------------------------------------------------

def stock_feed_rows(spark: SparkSession, tables_dir: str, settings: FeedSettings = DEFAULT) -> DataFrame:
    """Lazy feed rows with group columns, no side effects."""
    return fp.feed_rows(_tables(spark, tables_dir), settings)


def expand_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows for the whitelist as stored, without reading the web export."""
    t = _tables(spark, tables_dir)
    groups = fp.rollup(t, DEFAULT, whitelist=t.listed_styles)
    return fp.stock_feed(t, DEFAULT, groups)


def sellable_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size SKU, net quantity and stock flag of every listed size, dated or not."""
    t = _tables(spark, tables_dir)
    sizes = unpivot(fp.rollup(t, DEFAULT, whitelist=t.listed_styles))
    net = net_qty(F.col("gross"), F.col("reserved"), True)
    return sizes.select(
        size_sku("new_style", "slot").alias("sku"), net.alias("qty"), in_stock_flag(F.col("gross"), net, True).alias("is_in_stock"))


def parent_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parent feed row of every publishable group."""
    rows = stock_feed_rows(spark, tables_dir)
    return rows.where(F.col("slot") == PARENT_SLOT).select(*FEED_COLUMNS)


def feed_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows with their position in the group: sizes by slot, parent last."""
    return stock_feed_rows(spark, tables_dir).select(*FEED_COLUMNS, "line_in_group")


def chunk_assignment(spark: SparkSession, tables_dir: str, chunk_size: int = DEFAULT.chunk_size) -> DataFrame:
    """Chunk of every group the legacy feed publishes."""
    groups = stock_rollup(spark, tables_dir)
    emitting = groups.where(feed_ready(True) & emits_rows(True))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return assign_chunks(emitting, chunk_size, buckets).select(*GROUP_KEY, "chunk")
