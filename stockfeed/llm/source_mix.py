"""Mixes sources so that each gives its share of the words, whole epochs first.

Documents get hash-random keys. They are sorted by key within each source in ranges, so that a
source of any size is spread over tasks, and running totals of words find the document at which
a source has given its budget. A source too small for its budget gives whole epochs first. Only
ids, sizes and keys are sorted; texts never move.

Defined cases: a null text has no words, null is a source of its own and comes last, and rows
that are equal in id and text share what is left for them evenly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockfeed.llm.storage import corpus_table, saved
from stockfeed.llm.text_arrays import BLANKS

_IN_WORD = np.ones(256, np.int8)
_IN_WORD[BLANKS] = 0


@dataclass(frozen=True)
class MixSettings:
    """weights      dealt to the sources in code-point order, over and over
    most_epochs  how often the mix may take a document
    seed         another seed gives another mix
    """

    weights: tuple[int, ...] = (5, 2, 1)
    most_epochs: int = 3
    seed: int = 0


def _word_starts(text: bytes) -> np.ndarray:
    """Where the words between blanks start."""
    flags = _IN_WORD[np.frombuffer(text, np.uint8)]
    return np.flatnonzero(np.diff(flags, prepend=np.int8(0)) > 0)


@F.pandas_udf(T.LongType())
def word_count(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: 0 if t is None else len(_word_starts(t))).astype("int64")


@F.pandas_udf(T.StringType())
def first_words(texts: pd.Series, counts: pd.Series) -> pd.Series:
    """The beginning of each text, up to the start of word number ``count``."""
    cut = lambda t, n: t[:np.append(_word_starts(t), len(t))[n]].decode()
    return pd.Series([cut(t, n) for t, n in zip(texts, counts)], texts.index)


def running_totals(rows: DataFrame, group: list[str], order: list[str], values: list[str]) -> DataFrame:
    """Add ``before_<value>``: its sum over the rows of the group that come before this one.

    Rows are sorted in ranges, and ranges combined by one row each, so no task sees a whole group.
    """
    ranges = saved(rows.repartitionByRange(*group, *order).withColumn("range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy(*group, "range").agg(*(F.sum(v).alias(v) for v in values)).select(
        *(F.col(g).alias(f"of_{g}") for g in group), F.col("range").alias("of_range"),
        *(F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"offset_{v}") for v in values))
    inside = Window.partitionBy(*group, "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    same = F.col("range") == F.col("of_range")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"of_{g}"))
    counted = ranges.select("*", *(F.coalesce(F.sum(v).over(inside), F.lit(0)).alias(f"inside_{v}") for v in values))
    return counted.join(offsets, same).select(
        *rows.columns, *((F.col(f"offset_{v}") + F.col(f"inside_{v}")).alias(f"before_{v}") for v in values))


def source_targets(sizes: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """Add ``target`` to (source, source_size): the words that the mix should take from each.

    The targets share the sum of all sizes by weight. None exceeds ``most_epochs`` times its
    source; the excess goes to the others by weight. Sources fill up in the order of size to
    weight, so running totals in that order tell which ones are full.
    """
    named = sizes.select("source", "source_size", F.col("source").isNull().alias("last"), F.lit(1).alias("one"))
    placed = running_totals(named, [], ["last", "source"], ["one"])
    weight = F.element_at(F.array(*map(F.lit, settings.weights)),
                          (F.col("before_one") % len(settings.weights) + 1).cast("int"))
    limit = F.col("source_size") * settings.most_epochs
    weighed = placed.select("source", "source_size", weight.alias("weight"), limit.alias("limit"),
                            (limit / weight).alias("fullness"), F.xxhash64("source").alias("tie"))
    filled = saved(running_totals(weighed, [], ["fullness", "tie", "source"], ["weight", "limit"]), "filled")
    words, weights = filled.agg(F.sum("source_size"), F.sum("weight")).first()
    level = (F.lit(words or 0) - F.col("before_limit")) / (F.lit(weights or 1) - F.col("before_weight"))
    full = F.col("fullness") < level
    spent, used = filled.where(full).agg(F.sum("limit"), F.sum("weight")).first()
    rate = ((words or 0) - (spent or 0)) / max(1, (weights or 1) - (used or 0))
    return filled.select("source", "source_size",
                         F.when(full, F.col("limit")).otherwise(F.col("weight") * rate).cast("double").alias("target"))


def measured(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """(doc, size, key): each row of ``docs`` as a struct, its words, and its hash-random key."""
    return docs.select(F.struct("*").alias("doc"), word_count(F.col("text").cast("binary")).alias("size"),
                       F.xxhash64("doc_id", "text", F.lit(settings.seed)).alias("key"))


def mix_plan(rows: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """Per source of ``measured`` rows: how many whole epochs to take, and the key up to which one
    more is taken.

    (source, source_size, target, epochs, last_key, rest, last_size): of the documents with
    ``last_key``, together ``last_size`` words long, ``rest`` words are taken.
    """
    keys = saved(rows.groupBy("doc.source", "key").agg(F.sum("size").alias("size")), "mix_keys")
    targets = source_targets(keys.groupBy("source").agg(F.sum("size").alias("source_size")), settings)
    epochs = F.when(F.col("source_size") > 0, F.expr("cast(target as long) div source_size")).otherwise(F.lit(0))
    targets = saved(targets.withColumn("epochs", epochs)
                    .withColumn("over", F.expr("cast(target as long) - epochs * source_size")), "targets")
    before = running_totals(keys.where("size > 0"), ["source"], ["key"], ["size"]).alias("k")
    cut = (before.join(targets.alias("t"), F.expr("k.source <=> t.source and before_size < over and over <= before_size + size"))
           .select(F.col("k.source").alias("of"), F.col("key").alias("last_key"),
                   (F.col("over") - F.col("before_size")).alias("rest"), F.col("size").alias("last_size")))
    return saved(targets.join(cut, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "over"), "mix_plan")


def planned(rows: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """Add to ``measured`` rows the ``plan`` of their source, and ``taken``: how many words the
    mix takes of them, repeats counted."""
    plan = mix_plan(rows, settings).select(F.struct("*").alias("plan"))
    again = (F.when(F.col("key") < F.col("plan.last_key"), F.col("size"))
             .when(F.col("key") == F.col("plan.last_key"), F.expr("size * plan.rest div plan.last_size")).otherwise(0))
    return (rows.join(plan, F.col("doc.source").eqNullSafe(F.col("plan.source")))
            .withColumn("taken", F.col("plan.epochs") * F.col("size") + again))


def mixed_documents(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """The mix itself: the columns of ``docs``, a row for each time that a document is taken.

    The last document of a source is cut where its budget ends.
    """
    rows = planned(measured(docs, settings), settings).where("taken > 0")
    whole = rows.where("taken >= size").select("doc", F.explode(F.expr("sequence(1L, taken div size)")))
    part = rows.where("taken % size > 0").select(
        F.col("doc").withField("text", first_words(F.col("doc.text").cast("binary"), F.expr("taken % size"))).alias("doc"))
    return whole.select("doc.*").unionByName(part.select("doc.*"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, size, source_size, target and taken for every row of the documents table."""
    rows = measured(corpus_table(spark, folder, "documents").select("doc_id", "text", "source"))
    rows = saved(rows.withColumn("doc", F.col("doc").dropFields("text")), "sizes")
    return planned(rows).select("doc.doc_id", "size", "plan.source_size", "plan.target", "taken")
