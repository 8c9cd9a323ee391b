"""Audits how the wording of each source differs from its language and from other sources.

Terms are counted for every group (language and source) and smoothed into whole-number rates, so
all results are exact. Two reports come from the counts:

* ``pair``: how far each two sources of a language lie apart, summed over all kept terms.
* ``term``: the terms that mark a group most. A term's divergence grows with its count in the
  group and falls with its count in the language, and ties go to the earlier term. So a term
  that k others beat in all three can't be among the first k: partitions keep only the terms that
  fewer than k others dominate (a skyband), these are merged, and what is left is ranked exactly.

Defined cases: null text, language and source count as empty text. A group without terms has
pairs but no terms of its own. A language without kept terms has distances of 0.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockfeed.llm.storage import corpus_table, saved

# What UTF-8 bytes become: A-Z lower case; a-z and bytes of other alphabets stay; the rest blanks.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
_SLICE_BYTES = 1 << 20
_HELD_TERMS = 200_000
_HELD_ROWS = 50_000
_HELD_RATES = 1_000_000


@dataclass(frozen=True)
class AuditSettings:
    """least_docs  documents of a language that a term must occur in to count
    ranks      terms reported for each group
    """

    least_docs: int = 10
    ranks: int = 10


def _term_slices(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a bounded number at a time."""
    text, start = text.translate(_TERM_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + _SLICE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by group, summed over many documents at once."""
    found: dict = defaultdict(Counter)
    within: dict = defaultdict(Counter)
    held = 0

    def flushed() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in found.items():
            docs = within[lang, source]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(counts), pa.string()), pa.array([source] * len(counts), pa.string()),
                 pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64()),
                 pa.array([docs[t] for t in counts], pa.int64())], names=["lang", "source", "term", "n", "docs"])
        found.clear()
        within.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
            seen: set = set()
            for terms in _term_slices(text):
                found[lang, source].update(terms)
                seen.update(terms)
            held -= len(within[lang, source])
            within[lang, source].update(seen)
            held += len(within[lang, source])
            if held > _HELD_TERMS:
                yield from flushed()
                held = 0
    yield from flushed()


def term_counts(docs: DataFrame, settings: AuditSettings = AuditSettings()) -> DataFrame:
    """(lang, source, term, n, lang_n, first) for the terms of each group that its language keeps.

    ``lang_n`` counts the term in the whole language; ``first`` marks one row of each term.
    """
    counted = docs.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(
        _count_terms, "lang string, source string, term string, n long, docs long")
    counts = (counted.repartition("lang", "term").groupBy("lang", "source", "term")
              .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    term = Window.partitionBy("lang", "term")
    return (counts.select("lang", "source", "term", "n", F.sum("n").over(term).alias("lang_n"),
                          F.sum("docs").over(term).alias("lang_docs"),
                          (F.min("source").over(term) == F.col("source")).alias("first"))
            .where(F.col("lang_docs") >= settings.least_docs).drop("lang_docs"))


def skyband(rows: pd.DataFrame, most: int) -> pd.DataFrame:
    """The rows of one group that fewer than ``most`` others dominate: by a count in the group at
    least as high, a count in the language no higher, and an earlier term."""
    rows = rows.sort_values("term", ignore_index=True)
    order = np.lexsort((rows.index, rows["lang_n"], -rows["n"]))
    rows = rows.iloc[order]
    # Of terms with equal counts only the first can stay.
    rows = rows[rows.groupby(["n", "lang_n"], sort=False).cumcount() < most]
    cost, place = rows["lang_n"].to_numpy(), rows.index.to_numpy()
    kept = np.empty(0, np.int64)
    for start in range(0, len(rows), 256):
        block = np.arange(start, min(start + 256, len(rows)))
        beaten = (cost[kept] <= cost[block, None]) & (place[kept] < place[block, None])
        above = beaten.sum(1)
        block, above = block[above < most], above[above < most]
        # All that dominates a row comes before it, here too.
        inner = (cost[block] <= cost[block, None]) & (place[block] < place[block, None])
        inner &= np.arange(len(block)) < np.arange(len(block))[:, None]
        kept = np.concatenate((kept, block[above + inner.sum(1) < most]))
    return rows.iloc[kept]


def leading_terms(counts: DataFrame, most: int) -> DataFrame:
    """(lang, source, term, n, lang_n): the skyband of each group, from partition skybands."""
    def bands(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, room = [], _HELD_ROWS
        reduced = lambda: [skyband(g, most) for _, g in pd.concat(held).groupby(["lang", "source"])] if held else []
        for frame in frames:
            held.append(frame)
            if sum(map(len, held)) > room:
                held = reduced()
                room = _HELD_ROWS + 2 * sum(map(len, held))
        yield from reduced()

    columns = "lang string, source string, term string, n long, lang_n long"
    parts = counts.select("lang", "source", "term", "n", "lang_n").mapInPandas(bands, columns)
    return parts.repartition("lang", "source").mapInPandas(bands, columns)


def _rate(count: str, total: str) -> F.Column:
    """A smoothed share in billionths, exact for counts of any size."""
    return F.expr(f"1 + (1000000000BD * ({count} + 2)) div cast({total} as decimal(20))")


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distances of all sources of a language, summed over the terms of a partition."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            of_lang = batch.filter(pc.equal(langs.indices, code))
            sources = len(of_lang["unseen"][0])
            total = sums.setdefault(lang, np.zeros((sources, sources), np.int64))
            step = max(1, _HELD_RATES // sources)
            for part in (of_lang.slice(i, step) for i in range(0, len(of_lang), step)):
                rates = part["unseen"].flatten().to_numpy().reshape(len(part), sources).copy()
                row = np.repeat(np.arange(len(part)), part["places"].value_lengths())
                rates[row, part["places"].flatten().to_numpy()] = part["rates"].flatten().to_numpy()
                for k in range(sources - 1):
                    own, others = rates[:, k, None], rates[:, k + 1:]
                    total[k, k + 1:] += ((own - others) ** 2 // (own + others)).sum(0)
    for lang, total in sums.items():
        a, b = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(a), pa.string()), pa.array(a, pa.int32()), pa.array(b, pa.int32()),
             pa.array(total[a, b], pa.int64())], names=["lang", "a", "b", "value"])


def audit(docs: DataFrame, settings: AuditSettings = AuditSettings()) -> DataFrame:
    """lang, source, part, item, value and rank from ``docs`` (text, lang, source).

    Part ``pair`` ranks every other source of the language by its distance, part ``term`` the
    terms that are more frequent in the group than in its language, up to ``ranks``.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = saved(term_counts(docs, settings), "term_counts")
    kept = counts.groupBy("lang").agg(F.count_if("first").alias("terms"), F.sum("n").alias("lang_total"))
    groups = (docs.select("lang", "source").distinct()
              .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(kept, "lang", "left").na.fill(0)
              .selectExpr("lang", "source", "total + 2 * terms as total", "lang_total + 2 * terms as lang_total",
                          "int(row_number() over (partition by lang order by source)) - 1 as place"))
    groups = saved(groups, "groups")

    terms = (leading_terms(counts, settings.ranks).join(groups, ["lang", "source"])
             .withColumn("p", _rate("n", "total")).withColumn("q", _rate("lang_n", "lang_total")).where("p > q")
             .selectExpr("lang", "source", "'term' as part", "term as item", "(p - q) * (p - q) div (p + q) as value"))

    # Each term's rates by source, to which the rates of sources without it are added.
    unseen = (groups.where("total > 0").groupBy("lang")
              .agg(F.sort_array(F.collect_list(F.struct("place", _rate("0", "total").alias("rate"))))["rate"].alias("unseen")))
    rates = (counts.join(groups, ["lang", "source"]).groupBy("lang", "term")
             .agg(F.collect_list(F.struct("place", _rate("n", "total").alias("rate"))).alias("seen"))
             .join(unseen, "lang").selectExpr("lang", "unseen", "seen.place as places", "seen.rate as rates"))
    sums = rates.mapInArrow(_pair_sums, "lang string, a int, b int, value long").groupBy("lang", "a", "b").agg(
        F.sum("value").alias("value"))
    both = sums.unionByName(sums.selectExpr("lang", "b as a", "a as b", "value")).alias("s")
    pairs = (groups.alias("g").join(groups.alias("o"), F.expr("g.lang = o.lang and g.place <> o.place"))
             .join(both, F.expr("s.lang = g.lang and s.a = g.place and s.b = o.place"), "left")
             .selectExpr("g.lang", "g.source", "'pair' as part", "o.source as item", "coalesce(s.value, 0L) as value"))

    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(best))
    return ranked(pairs).unionByName(ranked(terms).where(F.col("rank") <= settings.ranks))


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of the documents table."""
    return audit(corpus_table(spark, folder, "documents"))
