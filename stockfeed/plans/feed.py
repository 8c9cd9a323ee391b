"""The feed as one logical plan over the shop tables.

``stock_feed`` of this module is lazy and writes nothing; ``stockfeed.plans.run`` adds
the side effects of a real run (whitelist sync, quarantine, publishing).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockfeed.operators.expand import emits_rows, expand_feed, feed_columns, lost_rows
from stockfeed.operators.listing import new_styles, web_style_codes, web_style_codes_corrected
from stockfeed.functions.codes import lenient_key
from stockfeed.operators.rollup import CORRECTED, LEGACY, LENIENT, stock_rollup
from stockfeed.schemas import GROUP_KEY
from stockfeed.settings import FeedSettings
from stockfeed.sources.tables import Tables

NO_DELIVERY_DATE = "no_delivery_date"
NO_PARENT_SKU = "no_parent_sku"


def export_codes(tables: Tables, legacy: bool = True) -> DataFrame:
    """Style codes of the web export: legacy token reading or line-based reading."""
    if legacy:
        return web_style_codes(tables.web_export)
    return web_style_codes_corrected(tables.web_export)


def grown_whitelist(tables: Tables, legacy: bool = True, lenient: bool = False) -> DataFrame:
    """The whitelist as stored plus the export's styles it lacks (one row each).

    ``lenient`` compares styles ignoring case and trailing blanks, as the lenient rollup
    matches them, so changing the case of a code never adds a style twice."""
    listed = tables.listed_styles.select("SKU")
    codes = export_codes(tables, legacy)
    if not lenient:
        return listed.unionByName(new_styles(codes, listed))
    known = listed.select(lenient_key("SKU").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    found = codes.select(lenient_key("SKU").alias("SKU")).distinct()
    return listed.unionByName(found.join(known, found["SKU"] == known["_k"], "left_anti"))


def rollup(tables: Tables, settings: FeedSettings, whitelist: DataFrame | None = None,
           mode: str | None = None, colour_sums: DataFrame | None = None) -> DataFrame:
    """Rolled-up groups with the whitelist grown from the export (or the one given).
    ``colour_sums`` are stock sums per colour computed already (see ``per_colour_sums``)."""
    mode = mode or (LEGACY if settings.legacy else CORRECTED)
    if whitelist is None:
        whitelist = grown_whitelist(tables, legacy=mode != CORRECTED, lenient=mode == LENIENT)
    stock = None if colour_sums is not None else tables.branch_stock
    return stock_rollup(stock, tables.styles, tables.lookups, whitelist,
                        settings.branches, mode, colour_sums)


def feed_rows(tables: Tables, settings: FeedSettings, groups: DataFrame | None = None,
              carry: Sequence[str] = ()) -> DataFrame:
    """Feed rows with their group's style, slot and position (see ``expand_feed``)."""
    if groups is None:
        groups = rollup(tables, settings)
    return expand_feed(groups, tables.barcodes, tables.remarks, settings, carry)


def stock_feed(tables: Tables, settings: FeedSettings = FeedSettings(),
               groups: DataFrame | None = None) -> DataFrame:
    """The published feed columns: sku, qty, is_in_stock, sort_date, ean, price, REM, REM2,
    season."""
    return feed_columns(feed_rows(tables, settings, groups))


def feed_rejects(groups: DataFrame, legacy: bool = True) -> DataFrame:
    """Groups that would yield feed rows but cannot be published, with the rows they lose.

    Legacy: groups without a delivery date. Corrected: also groups without a parent SKU.
    """
    emitting = groups.where(emits_rows(True)) if legacy else groups
    reason = F.when(F.col("LASTDELV").isNull(), F.lit(NO_DELIVERY_DATE))
    if not legacy:
        reason = reason.when(F.coalesce(F.length("new_style") == 0, F.lit(True)), F.lit(NO_PARENT_SKU))
    return (emitting.select("new_style", "REF", "SELL", "USER1", lost_rows().alias("lost_rows"),
                            reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def group_id() -> F.Column:
    """A 64-bit hash of the group key, used to keep a group's rows together in files. Hashing
    skips NULLs, so which parts are NULL is hashed too."""
    return F.xxhash64(*GROUP_KEY, *(F.isnull(c) for c in GROUP_KEY))
