"""Groups spelling variants: words one edit apart, and the frequent form that a rare one stands for.

All words form a trie that is kept as a table of edges, and the search goes through it level by
level. A state (word, position, node, edits) says how much of a word is read, which node that led
to, and whether an edit is used up. Each level joins the states with the edges at their nodes; a
state that reaches the end of another word with one edit makes the two neighbours.

One edit leaves one half of a word whole. So the search starts at the middle, once for the word
read forwards and once backwards, where few words share a node. Edges run to the next place where
words part, so the levels are as many as such places, however long the words.

Defined cases: a null text has no words, and a null doc_id counts as empty text. Repeated rows
count each time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockfeed.llm.storage import corpus_table, saved
from stockfeed.llm.text_arrays import chunks, pieces_of, run_hashes

# What Latin-1 bytes become: A-Z lower case; a-z and the letters from 0xC0 on stay; the rest blanks.
_LETTER_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 0xC0 or 97 <= b <= 122 else 32 for b in range(256))
_SLICE_BYTES = 1 << 20
_HELD_WORDS = 300_000


@dataclass(frozen=True)
class VariantSettings:
    """least_length   code points of a word that is compared
    least_count    occurrences of a word that is compared
    times_likelier how much more frequent a neighbour must be to count as the word's form
    slip_rate      one of so many different words of a document loses a letter, chosen by a hash:
                   it puts misspellings with known originals into the counts; 0 for none
    """

    least_length: int = 6
    least_count: int = 5
    times_likelier: int = 5
    slip_rate: int = 0


def _word_counts(text: str) -> Counter:
    letters, found, start = text.encode("latin-1", "replace").translate(_LETTER_BYTES), Counter(), 0
    while start < len(letters):
        end = letters.find(b" ", start + _SLICE_BYTES)
        end = len(letters) if end < 0 else end
        found.update(letters[start:end].split())
        start = end
    return found


def slipped(word: bytes, doc_id: str, rate: int) -> bytes:
    """The Latin-1 word, without one of its letters where the hash of document and word says so."""
    name = word if word.isascii() else word.decode("latin-1").encode()
    dice = crc32(name, crc32(f"{doc_id}:".encode()))
    at = dice % len(word)
    return word if dice % rate else word[:at] + word[at + 1:]


def corpus_words(docs: DataFrame, settings: VariantSettings = VariantSettings()) -> DataFrame:
    """(word, n) for the words of ``docs`` (doc_id, text) that are long and frequent enough."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        record = lambda: pa.RecordBatch.from_arrays(
            [pa.array([w.decode("latin-1") for w in total], pa.string()), pa.array(list(total.values()), pa.int64())],
            names=["word", "n"])
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                for word, n in _word_counts(text).items():
                    if len(word) >= settings.least_length:
                        total[slipped(word, doc_id, settings.slip_rate) if settings.slip_rate else word] += n
                if len(total) > _HELD_WORDS:
                    yield record()
                    total.clear()
        yield record()

    rows = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"), "text").where("text is not null")
    return (rows.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where((F.length("word") >= settings.least_length) & (F.col("n") >= settings.least_count)))


def _prefixes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes on each path from the middle of its word on: depth, a hash of the prefix, and
    the next letter."""
    for frame in frames:
        for chunk in chunks(frame["path"].tolist()):
            sizes = np.diff(chunk.bounds) - 1
            first = 1 + (sizes - 3) // 2
            starts = chunk.bounds[:-1]
            at = pieces_of(sizes - first, starts + first)
            owner = np.repeat(np.arange(len(chunk)), sizes - first)
            yield pd.DataFrame({"id": frame["id"].to_numpy()[chunk.first + owner], "depth": at - starts[owner],
                                "node": run_hashes(chunk.codes, starts[owner], at).view(np.int64),
                                "letter": chunk.codes[at].astype(np.int32)})


def _trie(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The paths of all words with the nodes at which words part, and the edges between these.

    A path is a word between marks, forwards (">word.") or backwards ("<drow."), so every word ends
    in a leaf. An edge has its letters and leads to a node, or to the word that ends there; ``onward``
    has a bit set for each letter that goes on from the node.
    """
    both = F.explode(F.array(F.concat(F.lit(">"), "word", F.lit(".")), F.concat(F.lit("<"), F.reverse("word"), F.lit("."))))
    paths = saved(words.select("word", "n", both.alias("path")).withColumn("id", F.monotonically_increasing_id()), "paths")
    node = Window.partitionBy("node")
    parting = (paths.select("id", "path").mapInPandas(_prefixes, "id long, depth int, node long, letter int")
               .select("id", "depth", "node", F.min("letter").over(node).alias("low"), F.max("letter").over(node).alias("high"),
                       F.bit_or(F.expr("shiftleft(1L, letter % 64)")).over(node).alias("letters"))
               .where("low < high").groupBy("id")
               .agg(F.sort_array(F.collect_list(F.struct("depth", "node", "letters"))).alias("nodes")))
    paths = saved(paths.join(parting, "id"), "parting_paths")
    edges = (paths.select("*", F.posexplode("nodes").alias("k", "here"))
             .withColumn("next", F.expr("get(nodes, k + 1)"))
             .select("here.node", F.expr("substring(path, here.depth + 1, coalesce(next.depth, length(path)) - here.depth)").alias("letters"),
                     F.col("next.node").alias("child"), F.col("next.letters").alias("onward"), F.expr("if(next is null, word, null)").alias("other"),
                     F.expr("if(next is null, n, null)").alias("other_n")).distinct())
    return paths, saved(edges, "edges")


# What a state becomes at an edge: the edge's letters are read as they are, or the first of them
# replaces the word's next letter, or follows it when that one is left out. An inserted letter is
# one that the other word leaves out.
_STEPS = """filter(array(
    if(substring(path, position + 1, length(letters)) = letters, struct(position + length(letters) as position, edits), null),
    if(edits = 0 and not same and substring(path, position + 2, length(letters) - 1) = substring(letters, 2),
       struct(position + length(letters) as position, 1 as edits), null),
    if(edits = 0 and not same and substring(path, position + 2, length(letters)) = letters,
       struct(position + length(letters) + 1 as position, 1 as edits), null)), step -> step is not null)"""


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n): all pairs of ``words`` (word, n) one edit apart, both ways round.

    An edit inserts, deletes or replaces one code point.
    """
    paths, edges = _trie(words)
    state = F.expr("get(filter(nodes, x -> x.depth > (length(path) - 2) div 2), 0)")
    states = (paths.select("word", "n", "path", state.alias("at")).where("at is not null")
              .selectExpr("word", "n", "path", "at.depth as position", "at.node", "0 as edits"))
    found = []
    while True:
        level = (states.join(edges, "node")
                 .withColumn("same", F.expr("substring(path, position + 1, 1) = substring(letters, 1, 1)"))
                 .selectExpr("word", "n", "path", "child as node", "onward", "other", "other_n", f"inline({_STEPS})")
                 .where("if(node is null, edits = 1 and position = length(path), "
                        "getbit(onward, ascii(substring(path, position + 1, 1)) % 64) = 1)"))
        level = saved(level, "level")
        # Nodes are hashes, so the words themselves are compared at the end.
        found.append(level.where("other is not null and levenshtein(word, other) = 1").select("word", "n", "other", "other_n"))
        states = level.where("node is not null").select("word", "n", "path", "position", "node", "edits")
        if states.isEmpty():
            pairs = reduce(DataFrame.unionByName, found)
            return pairs.union(pairs.select("other", "other_n", "word", "n")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following the forms of ``forms`` (word, form) ends.

    Each pass doubles the steps taken; forms grow in frequency, so there are no cycles.
    """
    roots = forms.selectExpr("word", "form as root")
    while True:
        roots = saved(roots, "roots")
        further = roots.selectExpr("word as root", "root as further")
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(further, "root", "left").selectExpr("word", "coalesce(further, root) as root")


def variants(words: DataFrame, settings: VariantSettings = VariantSettings()) -> DataFrame:
    """word, form, root, n, n_near and form_n for each of ``words`` (word, n).

    ``n_near`` counts the words one edit away. The most frequent of them (of equals the first) is
    the word's ``form`` if it is ``times_likelier`` as frequent; ``root`` is the form that has none.
    """
    words = saved(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    likely = F.expr(f"-best.less >= {settings.times_likelier} * n")
    formed = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(likely, F.col("best.other")).alias("form"), F.when(likely, -F.col("best.less")).alias("form_n")), "forms")
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of the documents table, one in 199 of which has a slip."""
    settings = VariantSettings(slip_rate=199)
    return variants(corpus_words(corpus_table(spark, folder, "documents"), settings), settings)
