"""Finds passages that documents share, word for word or with small changes.

Every text is reduced to seeds: of each few neighbouring k-mers of words the one with the
smallest hash, so any common stretch of some length yields a common seed. A seed is matched
with its first holder (the smallest doc_id) only, so a passage in many documents costs one row
each. The matches of two documents are chained in order, with a Fenwick tree for the best
predecessor under linear gap costs. Each chain is then aligned on the words themselves, which
settles its exact ends and how many words agree.

The first holder of a seed may hold only part of a passage that a later document holds in full. So
where shared seeds lie in no passage found yet, every run of words as long as the shortest passage
is matched with its own first holder, and these matches are chained and aligned alike. No exact
repeat is lost that way, however many documents hold parts of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockfeed.llm.storage import corpus_table, likely_rows, numbered_rows, saved, saved_alone
from stockfeed.llm.text_arrays import blank_words, chunks, gram_hashes, mix, runs


@dataclass(frozen=True)
class PassageSettings:
    """seed_words  words in a seed
    window      neighbouring k-mers of which one becomes a seed
    gap_cost    what a word between two matches costs, in seeds
    margin      words read beyond a chain's ends to extend it
    least_words shortest passage reported
    identity    least share of words that agree
    """

    seed_words: int = 8
    window: int = 12
    gap_cost: float = 0.03
    margin: int = 64
    least_words: int = 50
    identity: float = 0.8


def sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The minimum or maximum of every ``size`` consecutive values."""
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        values = pick(values[:-step], values[step:]) if len(values) > step else values[:0]
        reach += step
    return values


def seeds_of(texts: list[str], settings: PassageSettings) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Numbered hashes, plain hashes and word positions of each text's seeds."""
    size, most = settings.seed_words, np.uint64(2**64 - 1)
    for chunk in chunks(texts):
        _, _, words, first = blank_words(chunk)
        grams = gram_hashes(words, size)
        for back in range(1, size):  # k-mers that run into the next text are none
            ends = first[1:] - back
            grams[ends[(ends >= 0) & (ends < len(grams))]] = most
        edge = np.full(settings.window - 1, most)
        least = sliding(np.concatenate((edge, grams, edge)), settings.window, np.minimum)
        least[least == most] = 0
        chosen = np.flatnonzero((sliding(least, settings.window, np.maximum) == grams) & (grams != most))
        bounds = np.searchsorted(chosen, first)
        for a, b, start in zip(bounds[:-1].tolist(), bounds[1:].tolist(), first.tolist()):
            yield numbered(grams[chosen[a:b]]), grams[chosen[a:b]], chosen[a:b] - start


def numbered(seeds: np.ndarray) -> np.ndarray:
    """Make the second, third ... occurrence of a seed in a text seeds of their own, so that
    repetitive texts match in step instead of every occurrence matching the same place."""
    order = np.argsort(seeds, kind="stable")
    fresh = np.concatenate(([True], seeds[order[1:]] != seeds[order[:-1]]))[:len(seeds)]
    if fresh.all():
        return seeds
    count = np.arange(len(seeds)) - np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
    result = seeds.copy()
    later = count > 0
    result[order[later]] = mix(seeds[order[later]] + count[later].astype(np.uint64))
    return result


def seed_table(docs: DataFrame, settings: PassageSettings) -> DataFrame:
    """doc, seeds, their word positions, and the plain seed of each later occurrence (else null)."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(seeds_of([t or "" for t in batch["text"].to_pylist()], settings))
            ends = pa.array(np.concatenate(([0], np.cumsum([len(f[0]) for f in found]))).astype(np.int32))
            seeds, plain, places = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.uint64),) * 3
            columns = (pa.array(seeds.view(np.int64)), pa.array(places.astype(np.int32)),
                       pa.array(plain.view(np.int64), mask=seeds == plain))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.ListArray.from_arrays(ends, c) for c in columns)],
                                             names=["doc", "seeds", "places", "plain"])

    return docs.select("doc_id", "text").mapInArrow(
        sample, f"doc {kind}, seeds array<long>, places array<int>, plain array<long>")


def chain(own: np.ndarray, other: np.ndarray, gap_cost: float) -> list[list[int]]:
    """Split matches (own position, other position), sorted by own position, into collinear chains.

    A match is worth 1 and may follow any match before it on both sides, less ``gap_cost`` per
    word between them, averaged over both sides. As that cost is a difference of sums, the best
    predecessor is a prefix maximum, which the Fenwick tree keeps by the other position.
    """
    ranks = np.unique(other, return_inverse=True)[1].tolist()
    weights = (gap_cost / 2 * (own + other)).tolist()
    places = own.tolist()
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (max(ranks) + 2)
    score, before, waiting = [1.0] * len(ranks), [-1] * len(ranks), []
    for i, rank in enumerate(ranks):
        while waiting and places[waiting[0]] < places[i]:  # equal positions can't follow each other
            j = waiting.pop(0)
            entry, at = (score[j] + weights[j], j), ranks[j] + 1
            while at < len(tree):
                if entry > tree[at]:
                    tree[at] = entry
                at += at & -at
        best, at = (-np.inf, -1), rank
        while at:
            best = max(best, tree[at])
            at &= at - 1
        if best[0] - weights[i] > 0:
            score[i], before[i] = 1 + best[0] - weights[i], best[1]
        waiting.append(i)
    found, used = [], bytearray(len(ranks))
    for i in sorted(range(len(ranks)), key=lambda i: -score[i]):
        links = []
        while i >= 0 and not used[i]:
            used[i] = 1
            links.append(i)
            i = before[i]
        if links:
            found.append(links[::-1])
    return found


def even_parts(own: np.ndarray, other: np.ndarray, settings: PassageSettings) -> Iterator[slice]:
    """Cut a chain where one side skips more words than a passage of its length may differ in.
    Such a chain joins separate passages, and as one it would never be alike enough."""
    waiting = [(0, len(own))]
    while waiting:
        a, b = waiting.pop()
        skips = np.abs(np.diff(own[a:b] - other[a:b]))
        length = max(own[b - 1] - own[a], other[b - 1] - other[a]) + settings.seed_words
        if len(skips) and skips.max() > (1 - settings.identity) * length:
            cut = a + int(skips.argmax()) + 1
            waiting += [(a, cut), (cut, b)]
        else:
            yield slice(a, b)


def chained(matches: DataFrame, settings: PassageSettings) -> DataFrame:
    """One row per chain: doc, copy_of, and the matched positions in both. Matches of further copies
    with a single one (``again``) are chained apart from the others."""
    kind = matches.schema["doc"].dataType.simpleString()
    ints = pa.list_(pa.int32())

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, owns, others = [], [], []
            for row, pairs in enumerate(batch["matches"]):
                own, other = (pairs.values.field(i).to_numpy() for i in (0, 1))
                for links in chain(own, other, settings.gap_cost):
                    for part in even_parts(own[links], other[links], settings):
                        rows.append(row)
                        owns.append(own[links][part])
                        others.append(other[links][part])
            rows = pa.array(rows, pa.int32())
            yield pa.RecordBatch.from_arrays([batch["doc"].take(rows), batch["copy_of"].take(rows), pa.array(owns, ints),
                                              pa.array(others, ints)], names=["doc", "copy_of", "own", "other"])

    grouped = matches.groupBy("doc", "copy_of", "again").agg(F.array_sort(F.collect_list(F.struct("own", "other"))).alias("matches"))
    return grouped.mapInArrow(link, f"doc {kind}, copy_of {kind}, own array<int>, other array<int>")


def excerpts(docs: DataFrame, wanted: DataFrame, settings: PassageSettings) -> DataFrame:
    """The words (32-bit hashes) of parts of documents. ``wanted`` has doc, chain, side, low and
    high; the result has chain, side, base (position of the first word) and words."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch["parts"].to_pylist()
            for chunk in chunks([t or "" for t in batch["text"].to_pylist()]):
                rows = []
                _, _, words, first = blank_words(chunk)
                words = words.astype(np.uint32)
                for i in range(len(chunk)):
                    for p in parts[chunk.first + i]:
                        low = max(0, p["low"] - settings.margin)
                        high = min(int(first[i + 1] - first[i]), p["high"] + settings.margin)
                        rows.append((p["chain"], p["side"], low, words[first[i] + low:first[i] + high].tobytes()))
                columns = list(zip(*rows)) or [[], [], [], []]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.binary()))],
                    names=["chain", "side", "base", "words"])

    # A document can be the first holder of very many passages, so its requests come in lots. Each
    # lot reads the whole text again, so there are no more of them than their size demands.
    shares = wanted.groupBy("doc").agg(F.ceil(F.count("*") / 4096).alias("lots"))
    lots = wanted.join(shares, "doc").groupBy("doc", F.expr("pmod(xxhash64(chain), lots)").alias("lot")).agg(
        F.collect_list(F.struct("chain", "side", "low", "high")).alias("parts"))
    holders = likely_rows(docs.select("doc_id", "text"), wanted.select("doc"))
    return (holders.withColumnRenamed("doc_id", "doc").join(lots, "doc").select("text", "parts")
            .mapInArrow(cut, "chain long, side int, base int, words binary"))


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence."""
    if len(a) == len(b) and (a == b).all():
        return len(a)
    row = np.zeros(len(b) + 1, np.int64)
    for word in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == word)))
    return int(row[-1])


def extension(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """How far two word lists go on alike from their start, and how many words agree there.
    A differing word must be made up for by two equal ones after it."""
    size = min(len(a), len(b))
    if not size:
        return 0, 0
    same = a[:size] == b[:size]
    gain = np.cumsum(np.where(same, 1, -2))
    best = int(gain.argmax())
    return (best + 1, int(same[:best + 1].sum())) if gain[best] > 0 else (0, 0)


def align(a: np.ndarray, b: np.ndarray, own: np.ndarray, other: np.ndarray, size: int) -> tuple[int, int, int, int, int]:
    """Align two excerpts along the seeds of a chain: start and end in both, and equal words."""
    left, left_same = extension(a[:own[0]][::-1], b[:other[0]][::-1])
    a_end, b_end = own[-1] + size, other[-1] + size
    right, right_same = extension(a[a_end:], b[b_end:])
    same, at, bt = left_same + right_same, own[0], other[0]
    # Seeds on one diagonal are compared in one go; where it shifts, the gap is aligned freely.
    shifts = np.flatnonzero(np.diff(own - other))
    for i in [*shifts.tolist(), len(own) - 1]:
        length = min(own[i] + size, len(a)) - at
        same += int(np.count_nonzero(a[at:at + length] == b[bt:bt + length]))
        at, bt = at + length, bt + length
        if i + 1 < len(own):
            next_a, next_b = max(at, own[i + 1]), max(bt, other[i + 1])
            skip = max(next_a - own[i + 1], next_b - other[i + 1])
            next_a, next_b = own[i + 1] + skip, other[i + 1] + skip
            same += common_words(a[at:next_a], b[bt:next_b])
            at, bt = next_a, next_b
    return own[0] - left, a_end + right, other[0] - left, b_end + right, same


def seed_rows(table: DataFrame) -> DataFrame:
    return table.select("doc", F.explode(F.arrays_zip("seeds", "places", "plain")).alias("s")).select(
        "doc", F.col("s.seeds").alias("seed"), F.col("s.places").alias("place"), F.col("s.plain").alias("plain"))


def first_matches(table: DataFrame) -> DataFrame:
    """Every seed that an earlier document holds too, matched with the first such document:
    doc, copy_of, own, other, again, and the plain seed."""
    seeds = seed_rows(table)
    holders = (seeds.groupBy("seed").agg(F.min("doc").alias("copy_of"), F.max("doc").alias("last"))
               .where("copy_of < last").drop("last"))
    held = saved(seeds.join(holders, "seed"), "shared_seeds")
    first = held.where("doc = copy_of").select("seed", F.col("place").alias("other"))
    columns = ["doc", "copy_of", F.col("place").alias("own"), "other"]
    in_step = held.where("doc <> copy_of").join(first, "seed").select(
        *columns, F.lit(False).alias("again"), F.coalesce("plain", "seed").alias("seed"))
    # A text may hold a passage more often than any earlier one: its further copies repeat the first.
    further = (seeds.where("plain is not null").join(holders.select("seed", "copy_of"), "seed", "left")
               .where("copy_of is null or copy_of = doc").select("doc", "place", F.col("plain").alias("seed")))
    origin = held.where("doc = copy_of and plain is null").select("seed", "copy_of", F.col("place").alias("other"))
    return in_step.unionByName(further.join(origin, "seed").where("doc <> copy_of").select(
        *columns, F.lit(True).alias("again"), "seed"))


def uncovered(matches: DataFrame, passages: DataFrame, settings: PassageSettings, block: int = 64) -> DataFrame:
    """The matches whose seed lies in no passage of its document. They meet by blocks of words, so
    a long document with many passages isn't compared as a whole."""
    spans = (passages.select(F.col("doc_id").alias("doc"), "start", "end").distinct()
             .withColumn("block", F.explode(F.sequence(F.expr(f"start div {block}"), F.expr(f"end div {block}")))))
    inside = F.expr(f"m.own >= s.start and m.own + {settings.seed_words} <= s.end")
    return matches.withColumn("block", F.expr(f"own div {block}")).alias("m").join(
        spans.alias("s"), (F.col("m.doc") == F.col("s.doc")) & (F.col("m.block") == F.col("s.block")) & inside, "left_anti")


def possible_starts(places: np.ndarray, shared: np.ndarray, fresh: np.ndarray, settings: PassageSettings) -> tuple[np.ndarray, np.ndarray]:
    """Ranges of words where a repeated run of ``least_words`` may start: it holds a seed of ``fresh``,
    and all of its seeds that don't depend on the words around it are ``shared``."""
    last, edge = settings.least_words - settings.seed_words, settings.window - 1
    starts = np.arange(int(places[-1]) + 1)
    missing, wanted = np.zeros((2, len(starts) + last + 2), np.int32)
    missing[places + 1] = 1
    missing[shared + 1] = 0
    wanted[fresh + 1] = 1
    missing, wanted = np.cumsum(missing), np.cumsum(wanted)
    whole = missing[starts + max(edge, last - edge + 1)] == missing[starts + edge]
    return runs(whole & (wanted[starts + last + 1] > wanted[starts]))


def stretches(table: DataFrame, matches: DataFrame, fresh: DataFrame, settings: PassageSettings) -> DataFrame:
    """doc, and the ranges of words where repeated runs around the seeds of ``fresh`` may start."""
    kind, span = table.schema["doc"].dataType.simpleString(), pa.struct([("low", pa.int32()), ("high", pa.int32())])
    seeds = (matches.select("seed", F.lit(False).alias("fresh")).unionAll(fresh.select("seed", F.lit(True)))
             .groupBy("seed").agg(F.max("fresh").alias("fresh")))
    held = (seed_rows(table).select("doc", "place", F.coalesce("plain", "seed").alias("seed")).join(seeds, "seed")
            .groupBy("doc").agg(F.collect_list("place").alias("shared"), F.collect_list(F.when(F.col("fresh"), F.col("place"))).alias("fresh"))
            .where(F.size("fresh") > 0))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in zip(*(batch[n] for n in ("places", "shared", "fresh"))):
                lows, highs = possible_starts(*(x.values.to_numpy() for x in row), settings)
                found.append([{"low": a, "high": b} for a, b in zip(lows.tolist(), highs.tolist())])
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(found, pa.list_(span))], names=["doc", "ranges"])

    return (held.join(table.select("doc", "places"), "doc").mapInArrow(find, f"doc {kind}, ranges array<struct<low: int, high: int>>")
            .where(F.size("ranges") > 0))


def whole_matches(docs: DataFrame, ranges: DataFrame, settings: PassageSettings) -> DataFrame:
    """Runs of ``least_words`` words that start in the given ranges and that an earlier document holds
    too, matched with the first such document: doc, copy_of, own, other, again. Of neighbouring runs
    only as many are kept as cover all their words."""
    kind, size = docs.schema["doc_id"].dataType.simpleString(), settings.least_words

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = batch["ranges"].to_pylist()
            for chunk in chunks([t or "" for t in batch["text"].to_pylist()]):
                _, _, words, first = blank_words(chunk)
                rows, places, grams = [], [], []
                for i in range(len(chunk)):
                    own = words[first[i]:first[i + 1]]
                    for r in ranges[chunk.first + i]:
                        grams.append(gram_hashes(own[r["low"]:r["high"] + size - 1], size))
                        places.append(np.arange(len(grams[-1])) + r["low"])
                        rows.append(np.full(len(grams[-1]), chunk.first + i))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc"].take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(places).astype(np.int32)),
                         pa.array(np.concatenate(grams).view(np.int64))], names=["doc", "own", "gram"])

    texts = likely_rows(docs.select("doc_id", "text"), ranges.select("doc")).withColumnRenamed("doc_id", "doc")
    grams = saved(texts.join(ranges, "doc").select("doc", "text", "ranges")
                  .mapInArrow(cut, f"doc {kind}, own int, gram long"), "whole_runs")
    first = (grams.groupBy("gram").agg(F.min(F.struct("doc", "own")).alias("first"), F.max("doc").alias("last"))
             .where("first.doc < last"))
    held = grams.join(first, "gram").where("doc > first.doc").withColumn(
        "stretch", F.col("own") - F.row_number().over(Window.partitionBy("doc").orderBy("own")))
    stretch = Window.partitionBy("doc", "stretch")
    held = held.withColumn("low", F.min("own").over(stretch)).withColumn("high", F.max("own").over(stretch))
    return held.where(f"(own - low) % {size} = 0 or own = high").select(
        "doc", F.col("first.doc").alias("copy_of"), "own", F.col("first.own").alias("other"), F.lit(False).alias("again"))


def shared_passages(docs: DataFrame, settings: PassageSettings = PassageSettings()) -> DataFrame:
    """doc_id, start, end, copy_of, copy_start, copy_end and identity of each repeated passage.

    Positions count words from 0, ends exclusive; ``copy_of`` is an earlier document (smaller
    doc_id) that holds the passage too. Null, blank and short texts share nothing; repetition
    inside one document isn't reported, but every copy of what an earlier document holds is.
    Only doc_id and text are read.
    """
    table = saved(seed_table(docs, settings), "seeds")
    matches = saved_alone(lambda: first_matches(table), "matches")
    found = saved_alone(lambda: aligned(docs, matches, settings).distinct(), "passages")
    ranges = saved(stretches(table, matches, uncovered(matches, found, settings), settings), "stretches")
    whole = whole_matches(docs, ranges, settings)
    # These matches are up to their own length apart, which may not cost as much as one is worth.
    joined = replace(settings, seed_words=settings.least_words, gap_cost=0.5 / settings.least_words)
    return found.unionByName(aligned(docs, whole, joined)).distinct()


def aligned(docs: DataFrame, matches: DataFrame, settings: PassageSettings) -> DataFrame:
    """The passages that chains of ``matches`` lead to, as ``shared_passages`` returns them."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    chains = saved(chained(matches, settings).withColumn("chain", F.monotonically_increasing_id()), "chains")

    def part(doc: str, side: int, places: str) -> DataFrame:
        return chains.select(F.col(doc).alias("doc"), "chain", F.lit(side).alias("side"), F.element_at(places, 1).alias("low"),
                             (F.element_at(places, -1) + settings.seed_words).alias("high"))

    words = saved(excerpts(docs, part("doc", 0, "own").unionByName(part("copy_of", 1, "other")), settings), "excerpts")
    sides = [words.where(F.col("side") == i).select("chain", F.struct("base", "words").alias(n)) for i, n in enumerate("ab")]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            columns = [batch["own"], batch["other"], *(batch[n].field(i) for n in "ab" for i in (0, 1))]
            for row, (own, other, a_base, a, b_base, b) in enumerate(zip(*columns)):
                a_base, b_base = a_base.as_py(), b_base.as_py()
                a, b = (np.frombuffer(x.as_buffer(), np.uint32) for x in (a, b))
                start, end, copy_start, copy_end, same = align(
                    a, b, own.values.to_numpy() - a_base, other.values.to_numpy() - b_base, settings.seed_words)
                identity = same / max(end - start, copy_end - copy_start)
                if end - start >= settings.least_words and identity >= settings.identity:
                    rows.append((row, start + a_base, end + a_base, copy_start + b_base, copy_end + b_base, identity))
            found = list(zip(*rows)) or [[]] * 6
            places = [pa.array(c, pa.int32()) for c in found[:5]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc"].take(places[0]), *places[1:3], batch["copy_of"].take(places[0]), *places[3:],
                 pa.array(found[5], pa.float64())],
                names=["doc_id", "start", "end", "copy_of", "copy_start", "copy_end", "identity"])

    return chains.join(sides[0], "chain").join(sides[1], "chain").select("doc", "copy_of", "own", "other", "a", "b").mapInArrow(
        measure, f"doc_id {kind}, start int, end int, copy_of {kind}, copy_start int, copy_end int, identity double")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All passages of 50 words or more that a document shares with an earlier one."""
    return shared_passages(corpus_table(spark, sf_dir, "documents"))


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words in ``spans`` and the blanks after them."""
    chunk = next(chunks([text]))
    starts = np.append(blank_words(chunk)[0], len(text))
    keep = np.ones(len(text), bool)
    for start, end in spans:
        keep[starts[start]:starts[end]] = False
    edges = np.flatnonzero(np.diff(np.concatenate(([0], keep.view(np.int8), [0]))))
    return "".join(text[a:b] for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()))


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with every repeated passage left only where it comes first. Documents of which
    nothing remains go; ``n_chars`` is brought up to date. Ids may be missing or repeated."""
    rows, names = numbered_rows(docs), docs.columns
    texts = rows.select(F.col("row").alias("doc_id"), "doc.text")
    spans = (saved_alone(lambda: shared_passages(texts), "shared_passages").withColumnRenamed("doc_id", "number")
             .groupBy("number").agg(F.collect_set(F.struct("start", "end")).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [cut_words(t, [(s["start"], s["end"]) for s in spans]) if spans else t
                     for t, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())], names=["row", "left"])

    rest = docs.drop("text").schema.simpleString()
    joined = rows.join(spans, F.col("row") == F.col("number"), "left").select(
        F.col("doc").dropFields("text").alias("row"), "doc.text", "spans")
    new = {"text": F.col("left"), "n_chars": F.char_length("left").cast("long")}
    return (joined.mapInArrow(cut, f"row {rest}, left string").where("left is null or trim(left) <> ''")
            .select(*((new[c] if c in new else F.col("row")[c]).alias(c) for c in names)))
