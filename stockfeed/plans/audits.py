"""Audits and reports around the feed: what the legacy joins drop, multiply or hide, and
how the shop listing changes from export to export.

Each function takes a session and the tables folder and returns a lazy DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockfeed.functions.codes import code_key
from stockfeed.functions.text import strip_line_endings
from stockfeed.operators import listing
from stockfeed.operators.dimensions import colour_dimension
from stockfeed.operators.rollup import selling_branch_stock
from stockfeed.plans import feed as fp
from stockfeed.schemas import FEED_COLUMNS, GROSS_COLUMNS
from stockfeed.settings import PARENT_SLOT, FeedSettings
from stockfeed.sources.tables import Tables

DEFAULT = FeedSettings()

# Cutoff of the feed delta when none is given: the middle of the twelve weeks of data.
DEFAULT_CUTOFF = "2026-03-16 00:00:00"

def _gross_units() -> F.Column:
    return reduce(lambda a, b: a + b,
                  [F.coalesce(F.col(q).cast("bigint"), F.lit(0).cast("bigint")) for q in GROSS_COLUMNS])


def _whitelist_styles(t: Tables) -> DataFrame:
    """Whitelist styles after a legacy sync: trimmed entries plus new export styles."""
    codes = listing.web_style_codes(t.web_export)
    old = t.listed_styles.select(code_key("SKU").alias("SKU")).where(F.col("SKU").isNotNull())
    return old.unionByName(listing.new_styles(codes, t.listed_styles)).distinct()


def _feed_rows_per_ref(t: Tables) -> DataFrame:
    rows = fp.feed_rows(t, DEFAULT)
    return rows.groupBy("REF").agg(F.count(F.lit(1)).alias("feed_rows"))


def delisted_styles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitelisted styles missing from the latest export, with their feed rows."""
    t = Tables(spark, tables_dir)
    codes = listing.web_style_codes(t.web_export)
    latest = F.broadcast(listing.latest_export(t.web_export))
    in_latest = codes.join(latest, "export_id").select("SKU").distinct()
    gone = _whitelist_styles(t).join(in_latest, "SKU", "left_anti")
    counts = _feed_rows_per_ref(t).withColumnRenamed("REF", "SKU")
    return (gone.join(counts, "SKU", "left")
            .select("SKU", F.coalesce("feed_rows", F.lit(0)).cast("bigint").alias("feed_rows")))


def unlisted_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selling-branch stock of styles with a header but no whitelist entry."""
    t = Tables(spark, tables_dir)
    stock = selling_branch_stock(t.branch_stock, DEFAULT.branches).withColumn("_k", code_key("REF"))
    headers = t.styles.select(code_key("REF").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    listed = _whitelist_styles(t).select(code_key("SKU").alias("_k")).distinct()
    sums = stock.groupBy("_k").agg(
        F.count(F.lit(1)).alias("stock_rows"), F.sum(_gross_units()).cast("bigint").alias("gross_units"))
    return (sums.join(headers, "_k", "left_semi").join(listed, "_k", "left_anti")
            .select(F.col("_k").alias("REF"), "stock_rows", "gross_units"))


def unknown_colour_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selling-branch stock whose colour code has no colour row (NULL colour included)."""
    t = Tables(spark, tables_dir)
    codes = colour_dimension(t.lookups).select(F.col("code").alias("_c")).distinct()
    stock = selling_branch_stock(t.branch_stock, DEFAULT.branches).withColumn("_c", code_key("COLOUR"))
    rows = stock.join(codes, "_c", "left_anti")
    return rows.groupBy(F.col("_c").alias("COLOUR")).agg(
        F.count(F.lit(1)).alias("stock_rows"),
        F.countDistinct(code_key("REF")).alias("styles"),
        F.sum(_gross_units()).cast("bigint").alias("gross_units"))


def missing_barcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size SKUs the legacy feed publishes without a barcode."""
    rows = fp.feed_rows(Tables(spark, tables_dir), DEFAULT)
    sizes = rows.where((F.col("slot") != PARENT_SLOT) & (F.col("ean") == ""))
    return sizes.groupBy("sku").agg(
        F.count(F.lit(1)).alias("feed_rows"),
        F.count(F.when(F.col("is_in_stock") == 1, 1)).alias("in_stock_rows"))


def shared_barcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Barcodes held by two or more size SKUs, with those SKUs in code-point order."""
    b = Tables(spark, tables_dir).barcodes.where(F.col("EAN_CODE").isNotNull())
    pairs = (b.select(strip_line_endings(F.col("EAN_CODE")).alias("ean"), code_key("T2T_CODE").alias("sku"))
             .where(F.col("sku").isNotNull()).distinct())
    return (pairs.groupBy("ean")
            .agg(F.count(F.lit(1)).alias("sku_count"), F.array_sort(F.collect_list("sku")).alias("skus"))
            .where(F.col("sku_count") >= 2))


def duplicate_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys repeated in the header, colour or whitelist table: copies and distinct rows."""
    t = Tables(spark, tables_dir)

    def audit(df: DataFrame, key: F.Column, name: str) -> DataFrame:
        whole = F.struct(*[F.col(c) for c in df.columns])
        return (df.select(key.alias("key_value"), whole.alias("_row"))
                .where(F.col("key_value").isNotNull())
                .groupBy("key_value")
                .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("_row").alias("variants"))
                .where(F.col("copies") >= 2)
                .select(F.lit(name).alias("table_name"), "key_value", "copies", "variants"))

    colours = t.lookups.where(code_key("KEY").startswith("COL"))
    return (audit(t.styles, code_key("REF"), "styles")
            .unionByName(audit(colours, code_key("KEY"), "lookups"))
            .unionByName(audit(t.listed_styles, code_key("SKU"), "listed_styles")))


def dirty_stock_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock rows per key column whose code is NULL, blank-padded or holds lower case."""
    stock = Tables(spark, tables_dir).branch_stock
    checks = []
    for c in ["REF", "COLOUR", "BRANCH"]:
        col = F.col(c)
        checks += [(c, "null", col.isNull()), (c, "trailing_blank", col.endswith(" ")),
                   (c, "lower_case", col.rlike("\\p{Ll}"))]
    counts = stock.agg(*[F.count(F.when(cond, 1)).alias(f"{c}|{p}") for c, p, cond in checks])
    stacked = F.expr("stack({n}, {args}) AS (column_name, problem, rows)".format(
        n=len(checks), args=", ".join(f"'{c}', '{p}', `{c}|{p}`" for c, p, _ in checks)))
    return counts.select(stacked).where(F.col("rows") > 0)


def feed_delta(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Feed rows added and removed between the data landed before ``cutoff`` and all data."""
    t = Tables(spark, tables_dir)
    at = F.lit(cutoff).cast("timestamp_ntz")
    before = t.replace(branch_stock=t.branch_stock.where(F.col("landed_at") < at),
                       web_export=t.web_export.where(F.col("fetched_at") < at))
    old = fp.stock_feed(before, DEFAULT).withColumn("_n", F.lit(-1))
    new = fp.stock_feed(t, DEFAULT).withColumn("_n", F.lit(1))
    diff = (old.unionByName(new).groupBy(*FEED_COLUMNS).agg(F.sum("_n").alias("_d"))
            .where(F.col("_d") != 0))
    return (diff.withColumn("change", F.when(F.col("_d") > 0, "added").otherwise("removed"))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.abs(F.col("_d")).cast("int"))))
            .select(*FEED_COLUMNS, "change"))


def _export_times(t: Tables) -> DataFrame:
    times = t.web_export.groupBy("export_id").agg(F.max("fetched_at").alias("fetched_at"))
    return times


def style_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First export holding each style, its fetch time, and how many exports hold it."""
    t = Tables(spark, tables_dir)
    held = listing.web_style_codes(t.web_export).select("export_id", "SKU").distinct()
    first = F.min(F.struct("fetched_at", "export_id")).alias("_first")
    return (held.join(_export_times(t), "export_id").groupBy("SKU")
            .agg(first, F.count(F.lit(1)).alias("exports"))
            .select("SKU", F.col("_first.export_id").alias("first_export_id"),
                    F.col("_first.fetched_at").alias("first_seen_at"), "exports"))


def season_stock_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season code: feed size rows, how many are in stock, and their net units."""
    rows = fp.feed_rows(Tables(spark, tables_dir), DEFAULT).where(F.col("slot") != PARENT_SLOT)
    return rows.groupBy("season").agg(
        F.count(F.lit(1)).alias("size_rows"),
        F.count(F.when(F.col("is_in_stock") == 1, 1)).alias("in_stock"),
        F.sum("qty").cast("bigint").alias("net_units"))


def colour_merge_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Colour groups that merge two or more colour codes into one parent SKU."""
    colours = colour_dimension(Tables(spark, tables_dir).lookups).where(F.col("F7").isNotNull())
    return (colours.groupBy("F7")
            .agg(F.countDistinct("code").alias("codes"),
                 F.array_sort(F.collect_set("colour_name")).alias("colour_names"))
            .where(F.col("codes") >= 2))


def approx_distinct_web_styles(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct style codes per export and over all exports (export_id NULL).

    HyperLogLog++ sketches merge across tasks, so no task sees all codes of an export. Exports
    without codes count 0, and so does the total when there are none at all.
    """
    t = Tables(spark, tables_dir)
    codes = listing.web_style_codes(t.web_export)
    distinct = F.approx_count_distinct("SKU", rsd).alias("n")
    sketches = codes.groupBy("export_id").agg(distinct)
    total = codes.agg(distinct).select(F.lit(None).cast("bigint").alias("export_id"), "n")
    exports = t.web_export.select("export_id").distinct()
    empty = exports.join(sketches, "export_id", "left_anti").select("export_id", F.lit(0).alias("n"))
    return sketches.unionByName(empty).unionByName(total).select(
        "export_id", F.col("n").cast("double").alias("approx_styles"))


def top_exported_styles(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k styles with the most export lines (line-based reading), ranked."""
    codes = listing.web_style_codes_corrected(Tables(spark, tables_dir).web_export)
    counts = codes.groupBy("SKU").agg(F.count(F.lit(1)).alias("lines"))
    top = counts.orderBy(F.col("lines").desc(), F.col("SKU").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("lines").desc(), F.col("SKU").asc()))
    return top.select(rank.cast("int").alias("rank"), "SKU", "lines")


def product_copy_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Styles in the feed without product copy, with their feed rows."""
    t = Tables(spark, tables_dir)
    counts = fp.feed_rows(t, DEFAULT).groupBy(code_key("REF").alias("REF")).agg(
        F.count(F.lit(1)).alias("feed_rows"))
    copy = t.product_copy.select(F.trim("T2TREF").alias("REF")).where(F.col("REF").isNotNull()).distinct()
    return counts.join(copy, "REF", "left_anti")


def listed_without_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitelisted styles that yield no feed row, and whether they have a header."""
    t = Tables(spark, tables_dir)
    fed = fp.feed_rows(t, DEFAULT).select(F.col("REF").alias("SKU")).distinct()
    headers = t.styles.select(code_key("REF").alias("SKU")).where(F.col("SKU").isNotNull()).distinct()
    idle = _whitelist_styles(t).join(fed, "SKU", "left_anti")
    return (idle.join(headers.withColumn("has_header", F.lit(1)), "SKU", "left")
            .select("SKU", F.coalesce("has_header", F.lit(0)).alias("has_header")))


def export_style_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export: its styles (line-based reading), and how many joined or left the listing
    since the export fetched before it."""
    t = Tables(spark, tables_dir)
    held = (listing.web_style_codes_corrected(t.web_export).select("export_id", "SKU").distinct())
    times = t.web_export.groupBy("export_id").agg(F.max("fetched_at").alias("fetched_at"))
    # One row per export: ordering the exports is small next to their lines.
    order = Window.orderBy("fetched_at", "export_id")
    chain = times.withColumn("prev_id", F.lag("export_id").over(order))
    cur = held.join(chain.select("export_id", "prev_id"), "export_id")
    prev_sets = held.select(F.col("export_id").alias("prev_id"), "SKU")
    added = (cur.join(prev_sets, ["prev_id", "SKU"], "left_anti")
             .groupBy("export_id").agg(F.count(F.lit(1)).alias("added")))
    removed = (prev_sets.join(chain.select("export_id", "prev_id"), "prev_id")
               .join(held, ["export_id", "SKU"], "left_anti")
               .groupBy("export_id").agg(F.count(F.lit(1)).alias("removed")))
    sizes = held.groupBy("export_id").agg(F.count(F.lit(1)).alias("styles"))
    return (chain.join(sizes, "export_id", "left").join(added, "export_id", "left")
            .join(removed, "export_id", "left")
            .select("export_id", "fetched_at",
                    F.coalesce("styles", F.lit(0)).cast("bigint").alias("styles"),
                    F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
                    F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed")))


def feed_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Styles whose published prices differ from those of the latest earlier feed version that
    prices them, with both sets of prices. Rows whose SKU names no style are skipped."""
    log = Tables(spark, tables_dir).publish_log.where((F.length("sku") >= 9) & F.col("price").isNotNull())
    prices = log.groupBy(F.substring("sku", 1, 6).alias("style"), "published_at").agg(
        F.sort_array(F.collect_set("price")).alias("new_prices"))
    versions = Window.partitionBy("style").orderBy("published_at")
    earlier = prices.select("style", "published_at", F.lag("published_at").over(versions).alias("previous_at"),
                            F.lag("new_prices").over(versions).alias("old_prices"), "new_prices")
    return earlier.where(F.col("old_prices") != F.col("new_prices"))
