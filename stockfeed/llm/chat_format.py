"""Turns conversations with quoted replies into threads of plain messages.

Lines that start with ``>`` quote earlier messages, one level per mark. Neighbouring lines of one
level are one quotation, so a reply can quote several messages in turn. Each quotation is
normalised and hashed, and linked to the nearest earlier message of the conversation that says the
same, as a whole or in one of its lines. A message replies to the one it quotes at the
first level. Messages are then ordered by thread, without their quotes. Everything is built from
Spark's own functions, and a conversation is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockfeed.llm.storage import saved

MARKS = r"^[ \t]*(>[ \t]*)+"


def _key(text: Column) -> Column:
    """A hash of the text without regard to case, blanks and punctuation; null if nothing is left."""
    plain = F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}]+", ""))
    return F.when(plain != "", F.sha2(plain, 256))


def _level(line: Column) -> Column:
    marks = F.regexp_extract(line, MARKS, 0)
    return F.char_length(marks) - F.char_length(F.translate(marks, ">", ""))


def passages(messages: DataFrame) -> DataFrame:
    """id, level, part and text of what each message says itself (level 0) and quotes (from 1).

    Each quotation is a part of its level. Where there are several, all of the level comes first,
    as part -1: a message with quotes in between may itself be quoted as a whole.
    """
    line = F.col("line")
    lines = (messages.select("id", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
             .select("id", "pos", _level(line).alias("level"), F.regexp_replace(line, MARKS, "").alias("line")))
    joined = lambda rows, name: F.array_join(F.transform(rows, lambda x: x[name]), "\n")
    # Among the lines of a level, neighbours are as far from their place in the message.
    parts = (lines.groupBy("id", "level").agg(F.array_sort(F.collect_list(F.struct("pos", "line"))).alias("lines"))
             .select("id", "level", F.posexplode("lines").alias("place", "x"))
             .groupBy("id", "level", (F.col("x.pos") - F.col("place")).alias("part"))
             .agg(joined(F.array_sort(F.collect_list("x")), "line").alias("said")))
    levels = parts.groupBy("id", "level").agg(F.array_sort(F.collect_list(F.struct("part", "said"))).alias("parts"))
    whole = lambda part: F.array(F.struct(F.lit(part).alias("part"), joined(F.col("parts"), "said").alias("said")))
    several = (F.col("level") > 0) & (F.size("parts") > 1)
    return levels.select("id", "level", F.inline(F.when(several, F.concat(whole(-1), "parts")).otherwise(whole(0))))


def nearest_origins(quotes: DataFrame, said: DataFrame, block: int = 1024) -> DataFrame:
    """Add ``origin`` to each quote (conv_id, key, turn, ...): the last turn before it in ``said``
    (conv_id, key, turn). Quotes without one go.

    Turns are searched in blocks, and then among the last turns of earlier blocks, so wording that
    fills a long conversation is spread over many tasks.
    """
    place = F.floor(F.col("turn") / block)
    said = said.distinct().withColumns({"block": place, "origin": F.col("turn")})
    inside = Window.partitionBy("conv_id", "key", "block").orderBy("turn", F.col("origin").asc_nulls_first())
    before = Window.partitionBy("conv_id", "key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    events = quotes.withColumn("block", place).unionByName(said, allowMissingColumns=True)
    near = events.withColumn("near", F.last("origin", ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    ends = (events.groupBy("conv_id", "key", "block").agg(F.max("origin").alias("end"))
            .withColumn("far", F.max("end").over(before)).drop("end"))
    return (near.where("origin is null").join(ends, ["conv_id", "key", "block"])
            .withColumn("origin", F.coalesce("near", "far")).where("origin is not null").drop("near", "far", "block"))


def link_quotations(conversations: DataFrame) -> DataFrame:
    """conv_id, thread, turn, role, reply_to, quoted_turns and text of every message.

    ``reply_to`` is the turn quoted first at the first level, null if nothing quoted is found earlier in
    the conversation. ``thread`` is the turn that began the exchange; messages sorted by thread and
    turn are in reply order. ``quoted_turns`` lists the turns found for all levels, nearest first.
    ``text`` has no quotes; null texts stay null. Repeated rows stay; messages without a
    conversation or turn are threads of their own and are never quoted.
    """
    messages = saved(conversations.select("conv_id", "turn", "role", "text")
                     .withColumn("id", F.monotonically_increasing_id()), "messages")
    said = saved(passages(messages.where("text is not null")).join(messages.select("id", "conv_id", "turn"), "id"), "passages")

    own = said.where("level = 0")
    keys = F.array_distinct(F.concat(F.array(_key(F.col("said"))), F.transform(F.split("said", "\n"), _key)))
    known = "conv_id is not null and turn is not null and key is not null"
    origins = own.select("conv_id", "turn", F.explode(keys).alias("key")).where(known)
    first_line = F.when(F.col("part") >= 0, _key(F.substring_index("said", "\n", 1)))
    quotes = said.where("level > 0").select(
        "id", "conv_id", "turn", "level", "part", F.posexplode(F.array(_key(F.col("said")), first_line)).alias("way", "key")).where(known)
    turns = F.array_sort(F.collect_list(F.struct("part", "origin")))
    found = (nearest_origins(quotes, origins)
             .groupBy("id", "level", "part").agg(F.min_by("origin", "way").alias("origin"))
             .groupBy("id", "level").agg(turns.alias("parts"))
             .withColumn("parts", F.when(F.col("parts")[0]["part"] < 0, F.slice("parts", 1, 1)).otherwise(F.col("parts")))
             .select("id", "level", F.array_distinct(F.transform("parts", lambda x: x["origin"])).alias("origins"))
             .groupBy("id").agg(F.array_sort(F.collect_list(F.struct("level", "origins"))).alias("found"))
             .select("id", F.flatten(F.transform("found", lambda x: x["origins"])).alias("quoted_turns"),
                     F.get(F.filter("found", lambda x: x["level"] == 1), F.lit(0))["origins"][0].alias("reply_to")))
    linked = saved(messages.join(found, "id", "left").join(own.select("id", "said"), "id", "left"), "linked")

    result = linked.join(threads(linked), ["conv_id", "turn"], "left")
    clean = F.when(F.col("text").isNotNull(), F.trim(F.coalesce("said", F.lit(""))))
    return result.select("conv_id", F.coalesce("thread", "turn").alias("thread"), "turn", "role", "reply_to",
                         "quoted_turns", clean.alias("text"))


def threads(linked: DataFrame) -> DataFrame:
    """The first turn of the thread of every turn that replies to another (conv_id, turn, thread).
    Each step doubles how far back a reply is followed."""
    replies = linked.where("reply_to is not null").groupBy("conv_id", "turn").agg(F.min("reply_to").alias("thread"))
    while True:
        replies = saved(replies, "threads")
        further = replies.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("before"))
        joined = replies.join(further, ["conv_id", "thread"], "left")
        if joined.where("before is not null").isEmpty():
            return replies
        replies = joined.select("conv_id", "turn", F.coalesce("before", "thread").alias("thread"))


def formatted(messages: DataFrame) -> DataFrame:
    """Add ``formatted``: the message as a chat turn, its role in a header line."""
    return messages.withColumn("formatted", F.concat(
        F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), F.coalesce("text", F.lit("")), F.lit("\n")))
