"""Language identification by words first, character n-grams second.

A known word scores by its log frequency in each language. An unseen word backs off: at
every position the longest known n-gram (four characters down to one) scores instead. The
model is counted from a bounded sample of labelled documents and holds a bounded number of
words and n-grams for each language; prediction reads every whole text.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockfeed.llm.pretokens import PieceCache
from stockfeed.llm.storage import corpus_table
from stockfeed.llm.text_arrays import LETTER, chunks, runs, slices, unicode_classes

UNKNOWN = "und"
LONGEST_GRAM = 4


@dataclass(frozen=True)
class LanguageSettings:
    """docs_per_language  labelled documents sampled for each language, about
    entries_per_size   most frequent words, and n-grams of each length, kept per language
    """

    docs_per_language: int = 2500
    entries_per_size: int = 20_000


def _lowered(column: pa.ChunkedArray | pa.Array) -> list[str]:
    return [(t or "").lower() for t in column.to_pylist()]


def grams(word: str, size: int) -> list[str]:
    """The n-grams of a word, whose ends are marked by blanks (single characters have none)."""
    marked = f" {word} " if size > 1 else word
    return [marked[i:i + size] for i in range(len(marked) - size + 1)]


def _count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per language: words under size 0, n-grams under their length."""
    for batch in batches:
        words: dict[str, Counter] = defaultdict(Counter)
        texts, langs = _lowered(batch["text"]), batch["lang"].to_pylist()
        for chunk in chunks(texts):
            starts, ends = runs(unicode_classes()[chunk.codes] == LETTER)
            owner = np.searchsorted(chunk.bounds, starts, side="right") - 1 + chunk.first
            for doc, a, b in zip(owner.tolist(), starts.tolist(), ends.tolist()):
                words[langs[doc]][chunk.joined[a:b]] += 1
        rows = []
        for lang, counts in words.items():
            rows += [(lang, 0, w, n) for w, n in counts.items()]
            for size in range(1, LONGEST_GRAM + 1):
                found: Counter = Counter()
                for w, n in counts.items():
                    for g in grams(w, size):
                        found[g] += n
                rows += [(lang, size, g, n) for g, n in found.items()]
        columns = list(zip(*rows)) or [[], [], [], []]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.string(), pa.int64()))],
            names=["lang", "size", "piece", "n"])


def fit(labelled: DataFrame, settings: LanguageSettings = LanguageSettings()) -> DataFrame:
    """Piece counts (lang, size, piece, n, total) from ``labelled`` (doc_id, text, lang).

    Rows without text or language are ignored. A language with more documents than the
    bound is sampled by a hash of ``doc_id``.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    share = labelled.groupBy("lang").agg((F.lit(settings.docs_per_language) / F.count("*")).alias("share"))
    dice = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    sample = labelled.join(F.broadcast(share), "lang").where(dice < F.col("share")).select("text", "lang")
    counts = (sample.mapInArrow(_count_pieces, "lang string, size int, piece string, n long")
              .groupBy("lang", "size", "piece").agg(F.sum("n").alias("n")))
    group = Window.partitionBy("lang", "size")
    return (counts.withColumn("total", F.sum("n").over(group))
            .withColumn("place", F.row_number().over(group.orderBy(F.desc("n"), "piece")))
            .where(F.col("place") <= settings.entries_per_size).drop("place"))


class LanguageModel:
    """Log frequencies of words and n-grams: per size one array, with a row for each piece and a
    column for each language. ``pieces`` are the columns of ``fit``, without repeats."""

    def __init__(self, pieces: pa.Table):
        self.langs = sorted(pc.unique(pieces["lang"]).to_pylist())
        self.places: list[dict[str, int]] = []
        self.scores: list[np.ndarray] = []
        for size in range(LONGEST_GRAM + 1):
            part = pieces.filter(pc.equal(pieces["size"], size)).combine_chunks()
            totals, counts = part["total"].to_numpy(), part["n"].to_numpy()
            floor = math.log(0.5 / totals.max()) if len(totals) else 0.0
            known = pc.unique(part["piece"])
            scores = np.full((len(known), len(self.langs)), floor, np.float32)
            row = pc.index_in(part["piece"], known).to_numpy()
            column = pc.index_in(part["lang"], pa.array(self.langs, pa.string())).to_numpy()
            scores[row, column] = np.fromiter(map(math.log, (counts / totals).tolist()), np.float64, len(counts))
            self.places.append({piece: i for i, piece in enumerate(known.to_pylist())})
            self.scores.append(scores)

    def word(self, word: str) -> np.ndarray:
        known = self.places[0].get(word)
        return self.backoff(word) if known is None else self.scores[0][known]

    def backoff(self, word: str) -> np.ndarray:
        """The mean over the word's positions of the longest known n-gram starting there."""
        total, marked, used = np.zeros(len(self.langs), np.float32), f" {word} ", 0
        for i in range(len(marked) - 1):
            for size in range(LONGEST_GRAM, 0, -1):
                piece = marked[i:i + size]
                place = self.places[size].get(piece) if len(piece) == size else None
                if place is not None:
                    total += self.scores[size][place]
                    used += 1
                    break
        return total / max(1, used)


def predict(docs: DataFrame, model: DataFrame, keep_text: bool = False) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to (doc_id, text, ...); text itself is dropped, unless
    ``keep_text``.

    ``score`` is the winner's share of the evidence, from 0 to 1. Texts that are null or hold
    no letters, and every text when the model is empty, get ``und`` and score 0. Ties go to
    the alphabetically first language.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model.toArrow())
    dropped = ("lang_pred", "score") if keep_text else ("text", "lang_pred", "score")
    kept = [f for f in docs.schema.fields if f.name not in dropped]
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in kept]).add("lang_pred", "string").add("score", "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LanguageModel(shared.value)
        width = len(known.langs)
        cache = PieceCache(lambda words: [known.word(w) for w in words], dtype=np.float32)
        for batch in slices(batches):
            sums = np.zeros((batch.num_rows, max(1, width)))
            counts = np.zeros(batch.num_rows, np.int64)
            for chunk in chunks(_lowered(batch["text"])) if width else ():
                starts, ends = runs(unicode_classes()[chunk.codes] == LETTER)
                if not len(starts):
                    continue
                places = cache.lookup(chunk, starts, ends)
                rows = np.concatenate((np.zeros((1, width)),
                                       np.cumsum(cache.gather(places)[0].reshape(-1, width), axis=0, dtype=np.float64)))
                edges = np.searchsorted(starts, chunk.bounds)
                part = slice(chunk.first, chunk.first + len(chunk))
                sums[part] = rows[edges[1:]] - rows[edges[:-1]]
                counts[part] = np.diff(edges)
            # Neighbouring words aren't independent, so evidence grows with the root of the length.
            even = sums / np.sqrt(np.maximum(counts, 1))[:, None]
            share = np.exp(even - even.max(axis=1, keepdims=True))
            share /= share.sum(axis=1, keepdims=True)
            best = share.argmax(axis=1)
            names = [known.langs[b] if n else UNKNOWN for b, n in zip(best.tolist(), counts.tolist())]
            scores = np.where(counts > 0, share.max(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*(batch[f.name] for f in kept), pa.array(names, pa.string()), pa.array(scores)],
                names=[*(f.name for f in kept), "lang_pred", "score"])

    return docs.select(*(f.name for f in kept), *([] if keep_text else ["text"])).mapInArrow(score, schema)


def held_out(doc_id: str = "doc_id"):
    """A fixed quarter of the documents, which no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document: doc_id, held_out, lang_pred, score."""
    docs = corpus_table(spark, sf_dir, "documents")
    model = fit(docs.where(~held_out()))
    return predict(docs.select("doc_id", held_out().alias("held_out"), "text"), model)


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str, least: float = 0.5) -> DataFrame:
    """Keep the documents whose language is recognised; rows and columns stay as they are."""
    model = fit(docs.where(~held_out()))
    # The other columns travel in one, where no name can clash, and the text only once.
    row = docs.select(F.struct(*(f"`{c}`" for c in docs.columns if c != "text")).alias("row"), "text")
    return (predict(row, model, keep_text=True).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least))
            .select(*(F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns)))
