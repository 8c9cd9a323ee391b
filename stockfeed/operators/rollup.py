"""Selling-branch stock joined to its dimensions and rolled up per style and colour group.

The original query joined every stock row to every matching style header, colour row and
whitelist entry before summing, so repeated dimension rows multiplied the sums. The same
sums are computed here without multiplying rows:

1. stock is summed per (style, colour) first; the partial aggregation on each task absorbs
   a hot style before anything is shuffled;
2. each dimension is reduced to one row per distinct key with its number of copies;
3. the small per-colour sums are joined to the reduced dimensions and each sum is scaled
   by the copies it would have met (legacy) or by 1 (corrected).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockfeed.functions.codes import code_key, lenient_key
from stockfeed.operators.dimensions import colour_dimension
from stockfeed.schemas import (GROSS_COLUMNS, GROUP_KEY, LY_COLUMNS, QTY_COLUMNS,
                               RESERVED_COLUMNS)

STOCK_COLUMNS = ["REF", "COLOUR", "BRANCH", "landed_at", *GROSS_COLUMNS, *RESERVED_COLUMNS]
HEADER_COLUMNS = ["LASTDELV", "SELL", "REM", "REM2", "USER1"]

LEGACY = "legacy"
CORRECTED = "corrected"
LENIENT = "lenient"


def selling_branch_stock(stock: DataFrame, branches: Sequence[str], lenient: bool = False) -> DataFrame:
    """Stock rows of the selling branches; BRANCH compares after trailing-blank removal.

    The exact test needs ``rtrim``, which a Parquet scan cannot evaluate, so a prefix test
    that every match passes goes first: Spark pushes ``startswith`` into the scan (row
    groups and partitions of other branches are skipped), then the exact test runs.
    """
    if lenient:
        return stock.where(lenient_key("BRANCH").isin([b.upper() for b in branches]))
    prefix = reduce(lambda a, b: a | b, [F.col("BRANCH").startswith(b) for b in branches])
    return stock.where(prefix).where(code_key("BRANCH").isin(list(branches)))


def stock_style_join(stock: DataFrame, styles: DataFrame) -> DataFrame:
    """Every stock row paired with every header row of its style (inner join)."""
    s = stock.withColumn("_k", code_key("REF"))
    h = styles.select(code_key("REF").alias("_k"), *HEADER_COLUMNS)
    return s.join(h, "_k").select(
        F.col("_k").alias("REF"), "COLOUR", "BRANCH", "landed_at", *HEADER_COLUMNS,
        *GROSS_COLUMNS, *RESERVED_COLUMNS)


def stock_colour_join(stock: DataFrame, lookups: DataFrame) -> DataFrame:
    """Every stock row paired with every colour row of its colour code (inner join)."""
    colours = colour_dimension(lookups).withColumnRenamed("code", "_k")
    return stock.withColumn("_k", code_key("COLOUR")).join(colours, "_k").select(
        "REF", "COLOUR", "BRANCH", "landed_at", "F7", "colour_name",
        *GROSS_COLUMNS, *RESERVED_COLUMNS)


def listed_stock(stock: DataFrame, listed: DataFrame) -> DataFrame:
    """Every stock row paired with every whitelist entry of its style (inner join)."""
    w = listed.select(code_key("SKU").alias("_k"))
    return stock.withColumn("_k", code_key("REF")).join(w, "_k").select(*STOCK_COLUMNS)


SUM_COLUMNS = [f"_q{i}" for i in range(1, len(GROSS_COLUMNS) + 1)] + \
    [f"_l{i}" for i in range(1, len(RESERVED_COLUMNS) + 1)]


def per_colour_sums(stock: DataFrame, branches: Sequence[str], lenient: bool = False) -> DataFrame:
    """Selling-branch stock summed per (style key ``_ref``, colour key ``_col``): ``_q1``..
    ``_q13`` and ``_l1``..``_l13``; a slot summed over NULLs only stays NULL."""
    key = lenient_key if lenient else code_key
    sums = ([F.sum(g).alias(f"_q{i}") for i, g in enumerate(GROSS_COLUMNS, 1)]
            + [F.sum(r).alias(f"_l{i}") for i, r in enumerate(RESERVED_COLUMNS, 1)])
    return (selling_branch_stock(stock, branches, lenient)
            .select(key("REF").alias("_ref"), key("COLOUR").alias("_col"),
                    *GROSS_COLUMNS, *RESERVED_COLUMNS)
            .where(F.col("_ref").isNotNull() & F.col("_col").isNotNull())
            .groupBy("_ref", "_col").agg(*sums))


STOCK_SUMS = T.StructType(
    [T.StructField("REF", T.StringType()), T.StructField("COLOUR", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in [*QTY_COLUMNS, *LY_COLUMNS, "stock_rows"]])


def stock_sums(stock: DataFrame, branches: Sequence[str]) -> DataFrame:
    """Selling-branch stock per REF and COLOUR, without their trailing blanks: quantities summed
    to qty1..qty13 and ly1..ly13, and the number of rows. NULL keys are kept.

    The sums are additive: those of several drops, merged with ``merge_stock_sums``, equal the
    sums of all their rows."""
    sums = [F.sum(c).alias(s) for c, s in zip([*GROSS_COLUMNS, *RESERVED_COLUMNS], [*QTY_COLUMNS, *LY_COLUMNS])]
    return (selling_branch_stock(stock, branches)
            .groupBy(code_key("REF").alias("REF"), code_key("COLOUR").alias("COLOUR"))
            .agg(*sums, F.count(F.lit(1)).alias("stock_rows")))


def merge_stock_sums(partials: DataFrame) -> DataFrame:
    """Combine stock sums of several drops into one row per REF and COLOUR."""
    return partials.groupBy("REF", "COLOUR").agg(
        *[F.sum(c).alias(c) for c in [*QTY_COLUMNS, *LY_COLUMNS, "stock_rows"]])


def colour_sums(sums: DataFrame) -> DataFrame:
    """Stock sums as ``stock_rollup`` takes them in place of stock rows."""
    return sums.where("REF is not null and COLOUR is not null").select(
        F.col("REF").alias("_ref"), F.col("COLOUR").alias("_col"),
        *(F.col(c).alias(s) for c, s in zip([*QTY_COLUMNS, *LY_COLUMNS], SUM_COLUMNS)))


def _copies(df: DataFrame, keys: Sequence[str | Column], name: str, count_copies: bool) -> DataFrame:
    if count_copies:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return df.select(*keys).distinct().withColumn(name, F.lit(1).cast("bigint"))


def stock_rollup(stock: DataFrame | None, styles: DataFrame, lookups: DataFrame, whitelist: DataFrame,
                 branches: Sequence[str], mode: str = LEGACY,
                 colour_sums: DataFrame | None = None) -> DataFrame:
    """Sum gross and reserved stock of the selling branches per style-colour group.

    One row per (new_style, REF, LASTDELV, SELL, REM, REM2, USER1) with qty1..qty13 and
    ly1..ly13; a slot summed over NULLs only stays NULL. ``mode``:

    legacy     every matching whitelist entry, header row and colour row counts, as the
               original inner joins did
    corrected  the whitelist only filters; repeated header rows and (code, F7) colour
               rows count once
    lenient    as legacy, with every code matched ignoring case and trailing blanks; REF and
               the style in new_style are in upper case

    ``colour_sums`` (from ``per_colour_sums``) replaces ``stock`` when the stock has been
    summed per colour already, for example drop by drop in a stream.
    """
    lenient = mode == LENIENT
    multiply = mode != CORRECTED
    key = lenient_key if lenient else code_key

    per_colour = colour_sums if colour_sums is not None else per_colour_sums(stock, branches, lenient)

    listed = whitelist.select(key("SKU").alias("_ref")).where(F.col("_ref").isNotNull())
    listed = _copies(listed, ["_ref"], "_w", multiply)

    colours = colour_dimension(lookups, lenient=lenient).select(
        (F.upper("code") if lenient else F.col("code")).alias("_col"), "F7")
    colours = _copies(colours, ["_col", "F7"], "_c", multiply)

    headers = styles.select(key("REF").alias("_ref"), (key("REF") if lenient else F.col("REF")).alias("REF"),
                            *HEADER_COLUMNS).where(F.col("_ref").isNotNull())
    headers = _copies(headers, ["_ref", "REF", *HEADER_COLUMNS], "_h", multiply)

    joined = per_colour.join(listed, "_ref").join(colours, "_col").join(headers, "_ref")
    copies = F.col("_w") * F.col("_c") * F.col("_h")
    sums = ([F.sum(F.col(f"_q{i}") * copies).alias(q) for i, q in enumerate(QTY_COLUMNS, 1)]
            + [F.sum(F.col(f"_l{i}") * copies).alias(ly) for i, ly in enumerate(LY_COLUMNS, 1)])
    return (joined.withColumn("new_style", F.concat("_ref", "F7"))
            .groupBy(*GROUP_KEY).agg(*sums))
