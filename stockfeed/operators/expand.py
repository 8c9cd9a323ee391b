"""Expand rolled-up groups into feed rows: one per size slot with stock data, plus a parent.

Group-level values (sort date, remark names, parent flag, price, season) are computed once
per group before the explode, so the explode only copies them. Barcodes are joined per
size row: size SKUs with an empty parent part ('001'..'013') are shared by every group whose
colour has no colour group, so they are looked up in a broadcast table of at most 13 rows
instead of being shuffled to a few tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockfeed.functions.codes import size_sku, slot_suffix
from stockfeed.functions.dates import season_sort_date
from stockfeed.functions.stock import net_quantity, size_in_stock
from stockfeed.operators.dimensions import barcode_lookup, remark_names
from stockfeed.schemas import FEED_COLUMNS, GROUP_KEY, LY_COLUMNS, QTY_COLUMNS
from stockfeed.settings import PARENT_SLOT, SIZE_SLOTS, FeedSettings

BARE_SIZE_SKUS = [f"{i:03d}" for i in range(1, SIZE_SLOTS + 1)]

# Family whose names the feed shows for the first remark id; the second remark id uses it
# too in the legacy feed and its own family otherwise.
FIRST_REMARK_FAMILY = "REM1"
SECOND_REMARK_FAMILY = "REM2"


def size_unpivot(groups: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per group and slot with a non-NULL gross sum: slot, gross, reserved."""
    slots = F.array(*[
        F.struct(F.lit(i).alias("slot"), F.col(q).alias("gross"), F.col(ly).alias("reserved"))
        for i, (q, ly) in enumerate(zip(QTY_COLUMNS, LY_COLUMNS), 1)])
    return (groups.select(*GROUP_KEY, *carry, F.inline(slots))
            .where(F.col("gross").isNotNull()))


def _any(conds: Sequence[Column]) -> Column:
    return F.coalesce(reduce(lambda a, b: a | b, conds), F.lit(False))


def _has_slots() -> Column:
    return _any([F.col(q).isNotNull() for q in QTY_COLUMNS])


def parent_in_stock(legacy: bool = True) -> Column:
    """Parent flag: legacy 1 when any size has positive gross stock; corrected 1 when any
    size has positive net stock."""
    if legacy:
        conds = [F.col(q) > 0 for q in QTY_COLUMNS]
    else:
        conds = [(F.col(q) > 0) & (F.col(q) - F.coalesce(F.col(ly), F.lit(0)) > 0)
                 for q, ly in zip(QTY_COLUMNS, LY_COLUMNS)]
    return F.when(_any(conds), F.lit(1)).otherwise(F.lit(0))


def emits_parent(legacy: bool = True) -> Column:
    """A parent row exists when the group has a parent SKU (non-NULL, non-empty)."""
    if legacy:
        return F.coalesce(F.length("new_style") > 0, F.lit(False))
    return F.lit(True)


def emits_rows(legacy: bool = True) -> Column:
    """Condition for a group that yields at least one feed row once it is dated."""
    return _has_slots() | emits_parent(legacy)


def feed_ready(legacy: bool = True) -> Column:
    """Condition for a group that the feed can publish: it has a delivery date, and in
    corrected mode a non-empty parent SKU."""
    dated = F.col("LASTDELV").isNotNull()
    if legacy:
        return dated
    return dated & F.coalesce(F.length("new_style") > 0, F.lit(False))


def lost_rows() -> Column:
    """Feed rows of a legacy group: its non-NULL slots plus its parent row."""
    slots = reduce(lambda a, b: a + b,
                   [F.when(F.col(q).isNotNull(), 1).otherwise(0) for q in QTY_COLUMNS])
    return (slots + F.when(emits_parent(True), 1).otherwise(0)).cast("int")


def _line_slots(legacy: bool) -> Column:
    """Array of the 13 size slots and the parent, each with its position in the group."""
    present = [F.when(F.col(q).isNotNull(), 1).otherwise(0) for q in QTY_COLUMNS]
    entries = []
    position: Column = F.lit(0)
    for i, (q, ly) in enumerate(zip(QTY_COLUMNS, LY_COLUMNS), 1):
        position = position + present[i - 1]
        entries.append(F.struct(F.lit(i).alias("slot"), F.col(q).alias("gross"),
                                F.col(ly).alias("reserved"), position.alias("line_in_group"),
                                F.col(q).isNotNull().alias("emit")))
    entries.append(F.struct(F.lit(PARENT_SLOT).alias("slot"), F.lit(None).cast("bigint").alias("gross"),
                            F.lit(None).cast("bigint").alias("reserved"),
                            (position + 1).alias("line_in_group"),
                            emits_parent(legacy).alias("emit")))
    return F.array(*entries)


def attach_remarks(groups: DataFrame, remarks: DataFrame, legacy: bool) -> DataFrame:
    """Add rem_name and rem2_name: names of the group's remark ids, '' when unknown."""
    first = remark_names(remarks, FIRST_REMARK_FAMILY)
    second_family = FIRST_REMARK_FAMILY if legacy else SECOND_REMARK_FAMILY
    second = remark_names(remarks, second_family)
    g = groups.withColumn("_rem_id", F.coalesce("REM", F.lit(""))).withColumn(
        "_rem2_id", F.coalesce("REM2", F.lit("")))
    g = g.join(first.select(F.col("id").alias("_rem_id"), F.col("name").alias("rem_name")),
               "_rem_id", "left")
    g = g.join(second.select(F.col("id").alias("_rem2_id"), F.col("name").alias("rem2_name")),
               "_rem2_id", "left")
    return (g.withColumn("rem_name", F.coalesce("rem_name", F.lit("")))
            .withColumn("rem2_name", F.coalesce("rem2_name", F.lit("")))
            .drop("_rem_id", "_rem2_id"))


def attach_barcodes(rows: DataFrame, barcodes: DataFrame) -> DataFrame:
    """Add ean: the first present barcode of a size row's SKU, '' when none or for a parent.

    One pass, no union: size SKUs with an empty parent part are looked up in a broadcast
    table (sku is unique there, so it has at most 13 rows); every other size row is joined
    by SKU. Rows that need no shuffled lookup get a join key spread by their group, so they
    do not pile up in one task, and the ``_lookup`` condition keeps them from matching.
    """
    first = barcode_lookup(barcodes)
    is_size = F.col("slot") != PARENT_SLOT
    bare = F.length("sku") == 3
    bare_codes = F.broadcast(first.where(F.col("sku").isin(BARE_SIZE_SKUS))
                             .select(F.col("sku").alias("_bare_sku"), F.col("ean").alias("_bare_ean")))
    keyed = (rows.withColumn("_lookup", is_size & ~bare)
             .withColumn("_key", F.when(F.col("_lookup"), F.col("sku")).otherwise(
                 F.concat(F.lit("~"), F.xxhash64("REF", "sku", "price", "sort_date", "slot").cast("string")))))
    keyed = keyed.join(bare_codes, (keyed["sku"] == bare_codes["_bare_sku"]) & is_size & bare, "left")
    looked = first.select(F.col("sku").alias("_own_sku"), F.col("ean").alias("_own_ean"))
    joined = keyed.join(looked, (keyed["_key"] == looked["_own_sku"]) & keyed["_lookup"], "left")
    ean = F.when(is_size, F.coalesce("_own_ean", "_bare_ean", F.lit(""))).otherwise(F.lit(""))
    return joined.withColumn("ean", ean).drop("_lookup", "_key", "_bare_sku", "_bare_ean",
                                              "_own_sku", "_own_ean")


def expand_feed(groups: DataFrame, barcodes: DataFrame, remarks: DataFrame,
                settings: FeedSettings, carry: Sequence[str] = ()) -> DataFrame:
    """Feed rows of the publishable groups.

    Returns the feed columns plus ``REF`` (the group's style), ``slot`` (1..13 for sizes,
    14 for the parent), ``line_in_group`` and the ``carry`` columns of the group.
    """
    legacy = settings.legacy
    g = groups.where(feed_ready(legacy))
    g = attach_remarks(g, remarks, legacy)
    parent_sku = (F.when(_has_slots(), F.col("new_style")).otherwise(F.lit(""))
                  if legacy else F.col("new_style"))
    g = g.select(
        "new_style", "REF", *carry,
        season_sort_date(F.col("LASTDELV"), F.col("USER1"), settings.season).alias("sort_date"),
        F.col("SELL").alias("price"), F.col("rem_name").alias("REM"),
        F.col("rem2_name").alias("REM2"), F.col("USER1").alias("season"),
        parent_sku.alias("parent_sku"), parent_in_stock(legacy).alias("parent_flag"),
        F.inline(_line_slots(legacy)))
    rows = g.where(F.col("emit"))
    is_parent = F.col("slot") == PARENT_SLOT
    net = net_quantity(F.col("gross"), F.col("reserved"), legacy)
    rows = rows.select(
        F.when(is_parent, F.col("parent_sku")).otherwise(size_sku("new_style", "slot")).alias("sku"),
        F.when(is_parent, F.lit(0).cast("bigint")).otherwise(net).alias("qty"),
        "gross", "sort_date", "price", "REM", "REM2", "season", "REF", "slot",
        "line_in_group", "parent_flag", *carry)
    rows = rows.withColumn("is_in_stock", F.when(
        is_parent, F.col("parent_flag")).otherwise(size_in_stock(F.col("gross"), F.col("qty"), legacy)))
    out = attach_barcodes(rows, barcodes)
    return out.select(*[_feed_col(c) for c in FEED_COLUMNS], "REF", "slot",
                      F.col("line_in_group").cast("int").alias("line_in_group"), *carry)


def _feed_col(name: str) -> Column:
    casts = {"qty": "bigint", "is_in_stock": "int", "price": "decimal(10,2)"}
    c = F.col(name)
    return c.cast(casts[name]).alias(name) if name in casts else c


def feed_columns(df: DataFrame) -> DataFrame:
    """Only the nine published feed columns."""
    return df.select(*FEED_COLUMNS)


def sku_keys(sizes: DataFrame) -> DataFrame:
    """Parent SKU and size SKU of each size row."""
    return sizes.select("new_style", "REF", "slot",
                        F.concat(F.coalesce("new_style", F.lit("")), slot_suffix("slot")).alias("size_sku"))
