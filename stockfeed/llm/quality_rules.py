"""Quality rules for documents as a short-circuit cascade of column expressions.

Counts that every report needs are computed for all documents. The other rules are timed and
tried on a sample, then ordered by rejections per second, so that most bad documents are
settled by cheap rules and costly ones run on what is left. The order never changes a verdict.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockfeed.llm.storage import corpus_table, saved

# Characters between words, and those counted as symbols.
BLANKS = "\x20\t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 3


@dataclass(frozen=True)
class Rule:
    """A named test that is true for documents to reject; null counts as false."""

    name: str
    rejects: Column


def default_rules() -> list[Rule]:
    """Rules over ``text`` and the columns of ``with_counts``."""
    letters = F.char_length(F.regexp_replace("text", r"\P{L}+", ""))
    capitals = F.char_length(F.regexp_replace("text", r"\P{Lu}+", ""))
    lines = F.size(F.split("text", "\n"))
    return [
        Rule("more symbols than words", F.col("n_symbols") > F.col("n_words")),
        Rule("mostly repeated lines", 2 * F.col("n_dup_lines") > lines),
        Rule("words too long or short", ~F.col("word_chars").between(2 * F.col("n_words"), 20 * F.col("n_words"))),
        Rule("few letters", 2 * letters < F.col("word_chars")),
        Rule("mostly capitals", 2 * capitals > letters),
    ]


def _repeat_words(words: str) -> Column:
    """Words covered by three-word windows that occur more than once, compared by 64-bit hash."""
    size = F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))
    shifted = F.arrays_zip(*(F.slice(words, i + 1, size).alias(str(i)) for i in range(WINDOW)))
    return F.transform(shifted, lambda w: F.xxhash64(*(w[str(i)] for i in range(WINDOW))))


def with_counts(docs: DataFrame) -> DataFrame:
    """doc_id, text and n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words; null texts
    have no words. No other column is read."""
    text = F.coalesce("text", F.lit(""))
    flat = F.translate(text, BLANKS, " " * len(BLANKS))
    words = docs.select("doc_id", text.alias("text"), F.filter(F.split(flat, " +"), lambda w: w != "").alias("words"))

    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(F.translate(line, BLANKS, " " * len(BLANKS))) != "")
    length = lambda drop: F.char_length(F.translate("text", drop, ""))
    counted = words.select(
        "doc_id", "text", F.size("words").cast("long").alias("n_words"), length(BLANKS).cast("long").alias("word_chars"),
        (F.char_length("text") - length(SYMBOLS)).cast("long").alias("n_symbols"), lines.alias("lines"),
        _repeat_words("words").alias("windows"))

    # Sort windows with their places; equal neighbours are repeats. Most texts have none.
    placed = F.array_sort(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    repeated = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed)
    counted = counted.select("*", repeated.alias("sorted")).drop("windows")
    rest = F.size("sorted") - 1
    pairs = F.filter(F.arrays_zip(F.slice("sorted", 1, rest).alias("a"), F.slice("sorted", 2, rest).alias("b")),
                     lambda p: p["a"]["w"] == p["b"]["w"])
    counted = counted.select("*", F.when(F.col("sorted").isNotNull(), pairs).alias("pairs")).drop("sorted")
    places = F.sort_array(F.array_distinct(F.concat(F.transform("pairs", lambda p: p["a"]["i"]),
                                                    F.transform("pairs", lambda p: p["b"]["i"]))))
    counted = counted.select("*", places.alias("places")).drop("pairs")
    steps = F.arrays_zip(F.col("places").alias("a"), F.slice("places", 2, F.greatest(F.size("places"), F.lit(1))).alias("b"))
    covered = F.aggregate(steps, F.lit(0).cast("long"),
                          lambda total, p: total + F.least(F.lit(WINDOW), F.coalesce(p["b"] - p["a"], F.lit(WINDOW))))
    return counted.select("doc_id", "text", "n_words", "word_chars", "n_symbols",
                          (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                          F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def ordered_rules(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """Rules by rejections per second, measured one by one on a sample with counts."""
    def gain(rule: Rule) -> float:
        start = time.perf_counter()
        rejected = sample.agg(F.count(F.when(rule.rejects, 1))).first()[0]
        return rejected / (time.perf_counter() - start)

    if rules:
        gain(rules[0])  # the first run also opens files and compiles code
    return sorted(rules, key=gain, reverse=True)


def cascade(rules: list[Rule]) -> Column:
    """True if no rule rejects the document; later rules run only where earlier ones didn't."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(rule.rejects, False).otherwise(verdict)
    return verdict


def judge_quality(docs: DataFrame, rules: list[Rule] | None = None, sample_docs: int = 2000) -> DataFrame:
    """The counts of every document with ``base_failed`` (too short, or mostly repetition) and
    ``kept``. About ``sample_docs`` documents are used to order the rules."""
    share = min(1.0, sample_docs / max(1, docs.count()))
    sample = saved(with_counts(docs.sample(share, seed=1)), "quality_sample")
    rules = ordered_rules(sample, default_rules() if rules is None else rules)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (with_counts(docs).withColumn("base_failed", failed)
            .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(cascade(rules))).drop("text"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge_quality(corpus_table(spark, sf_dir, "documents"))
