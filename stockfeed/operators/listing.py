"""Style codes from the web shop's product export, and the whitelist of styles on sale.

An export is a set of lines (``export_id``, ``line_no``, ``line``). Its body is the
distinct lines in ``line_no`` order joined by line feeds, without a final one; replayed
lines count once and late lines join their own export.

The legacy reader split the whole body at tabs and took, from every token holding a line
feed, the first six characters of the text before that line feed when it was longer than
six. Here the same tokens are found line by line: a token starts after every tab (and at
the start of the body), and it holds a line feed when it holds one itself or runs past the
end of a line that is not the body's last. So a line is reduced to its number of tabs and the
codes it may hold before anything is shuffled. Token numbers come from the tabs of earlier
lines, counted block by block, so no export has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockfeed.functions.codes import code_key

# Line numbers per block, within which one task counts tabs.
LINE_BLOCK = 100_000

# Length of a style code, the first characters of a SKU.
STYLE_CODE_LENGTH = 6

TAB = "\t"
LF = "\n"

# What ``line_codes`` gives.
LINE_CODES = T.StructType([
    T.StructField("export_id", T.LongType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("tabs", T.LongType()),
    T.StructField("codes", T.ArrayType(T.StructType([
        T.StructField("field", T.LongType()), T.StructField("text", T.StringType()),
        T.StructField("broken", T.BooleanType())])))])


def _tab_count(line: F.Column) -> F.Column:
    return (F.length(line) - F.length(F.replace(line, F.lit(TAB), F.lit("")))).cast("bigint")


def _code_at(field: F.Column, number: F.Column) -> F.Column:
    """The start of a field up to a line feed, one character longer than a code."""
    return F.struct(number.cast("bigint").alias("field"),
                    F.substring(F.substring_index(field, LF, 1), 1, STYLE_CODE_LENGTH + 1).alias("text"),
                    (F.instr(field, LF) > 0).alias("broken"))


def line_codes(web_export: DataFrame) -> DataFrame:
    """(export_id, line_no, tabs, codes) for each stored line, replays included.

    ``codes`` holds the fields that give a code if the line's place in the body allows it: the
    last one, and those with a line feed of their own.
    """
    line = F.col("line")
    tabs = _tab_count(line)
    broken = F.filter(F.transform(F.split(line, TAB, -1), _code_at), lambda c: c["broken"] & (c["field"] < tabs))
    last = F.array(_code_at(F.substring_index(line, TAB, -1), tabs))
    codes = F.when(F.instr(line, LF) > 0, F.concat(broken, last)).otherwise(last)
    return web_export.select("export_id", "line_no", tabs.alias("tabs"),
                             F.filter(codes, lambda c: F.length(c["text"]) > STYLE_CODE_LENGTH).alias("codes"))


def codes_of_lines(lines: DataFrame, body_start_line: int | None = None) -> DataFrame:
    """Legacy style codes (export_id, token_no, SKU) from the ``line_codes`` of whole exports."""
    block = F.floor(F.col("line_no") / F.lit(LINE_BLOCK)).alias("block")
    # Without this filter each of the two uses of the lines gets another one, and scans for itself.
    lines = lines.select("*", block).where("export_id is not null and block is not null")
    lines = lines.repartition("export_id", "block").distinct()

    export = Window.partitionBy("export_id")
    earlier_blocks = export.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("export_id", "block")
              .agg(F.sum("tabs").alias("tabs"), F.min("line_no").alias("first"), F.max("line_no").alias("last"))
              .select("export_id", "block", F.coalesce(F.sum("tabs").over(earlier_blocks), F.lit(0)).alias("earlier"),
                      F.min("first").over(export).alias("first_line"), F.max("last").over(export).alias("last_line")))

    earlier_lines = (Window.partitionBy("export_id", "block").orderBy("line_no")
                     .rowsBetween(Window.unboundedPreceding, -1))
    found = (lines.withColumn("before", F.coalesce(F.sum("tabs").over(earlier_lines), F.lit(0)))
             .where(F.size("codes") > 0).join(blocks, ["export_id", "block"])
             .select("*", F.explode("codes").alias("code")))
    first = F.col("first_line") if body_start_line is None else F.lit(body_start_line)
    starts_token = (F.col("code.field") > 0) | (F.col("line_no") == first)
    holds_lf = F.col("code.broken") | (F.col("line_no") != F.col("last_line"))
    return found.where(starts_token & holds_lf).select(
        "export_id", (F.col("earlier") + F.col("before") + F.col("code.field") + 1).cast("bigint").alias("token_no"),
        F.substring("code.text", 1, STYLE_CODE_LENGTH).alias("SKU"))


def web_style_codes(web_export: DataFrame, body_start_line: int | None = None) -> DataFrame:
    """Legacy style codes: (export_id, token_no, SKU), one row per qualifying token.

    The body starts at the export's lowest line number. ``body_start_line`` fixes it
    instead (0, the header), for exports whose lines are still arriving: then a code, once
    found, stays found when more lines land, because more lines only add line feeds.
    """
    return codes_of_lines(line_codes(web_export), body_start_line)


def _line_fields(lines: DataFrame) -> DataFrame:
    text = F.regexp_replace(F.col("line"), "\\r\\z", "")
    return lines.withColumn("_text", text).withColumn(
        "_last", F.substring_index(F.col("_text"), TAB, -1))


def web_style_codes_corrected(web_export: DataFrame) -> DataFrame:
    """Line-based style codes: (export_id, line_no, SKU) for each data line whose last
    tab-separated field (one trailing CR removed) is at least six characters long after
    removing trailing blanks; SKU is its first six characters."""
    fields = _line_fields(web_export.where(F.col("line_no") > 0))
    ok = (F.instr("_text", TAB) > 0) & (F.length(F.rtrim("_last")) >= STYLE_CODE_LENGTH)
    return fields.where(ok).select(
        "export_id", "line_no", F.substring("_last", 1, STYLE_CODE_LENGTH).alias("SKU")).distinct()


def web_export_rejects(web_export: DataFrame) -> DataFrame:
    """Export lines that give no style code, with the reason: header, no_tab, short_sku."""
    fields = _line_fields(web_export)
    reason = (F.when(F.col("line_no") == 0, F.lit("header"))
              .when(F.instr("_text", TAB) == 0, F.lit("no_tab"))
              .when(F.length(F.rtrim("_last")) < STYLE_CODE_LENGTH, F.lit("short_sku")))
    return (fields.select("export_id", "line_no", reason.alias("reason"), "line")
            .where(F.col("reason").isNotNull()).distinct())


def distinct_styles(codes: DataFrame) -> DataFrame:
    """Each style code once (exact text)."""
    return codes.select("SKU").distinct()


def whitelist_keys(listed: DataFrame) -> DataFrame:
    """Distinct match keys (trailing blanks removed) of a whitelist; NULL skipped."""
    return (listed.select(code_key("SKU").alias("_k"))
            .where(F.col("_k").isNotNull()).distinct())


def new_styles(codes: DataFrame, listed: DataFrame) -> DataFrame:
    """Distinct style codes that no whitelist entry matches after trailing-blank removal."""
    found = distinct_styles(codes).withColumn("_k", code_key("SKU"))
    return found.join(whitelist_keys(listed), "_k", "left_anti").select("SKU")



def latest_export(lines_or_export: DataFrame) -> DataFrame:
    """One row: the export_id fetched last (ties: greatest id)."""
    latest = F.max(F.struct("fetched_at", "export_id")).alias("_latest")
    return lines_or_export.agg(latest).select(F.col("_latest.export_id").alias("export_id"))
