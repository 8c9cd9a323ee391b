"""Exact similarity join of documents on word n-grams, for finding groups of near copies.

The Jaccard distance is a metric, but unrelated texts all lie at distance 1, where pivots tell
nothing apart. So space is first cut into regions by n-grams: two documents within the
threshold always share one of their first few n-grams in any fixed order, and with rare
n-grams first, only close documents meet. Inside a region a pivot is compared with every
member. Members linked to it are in one component and need no comparison with each other; by
the triangle inequality the others can only be near members at a like distance from the
pivot, so only those pairs go on into the next, smaller region. No link between different
components is lost, and exact copies are joined once, as one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockfeed.llm.components import components
from stockfeed.llm.storage import corpus_table, likely_rows, numbered_rows, other_rows, saved, saved_alone
from stockfeed.llm.text_arrays import blank_words, chunks, gram_hashes, slices


@dataclass(frozen=True)
class JoinSettings:
    """words         words in an n-gram
    percent       least similarity, in percent
    common_docs   n-grams in at least so many documents are ordered last
    most_common   how many such n-grams are told apart (they are broadcast, 16 bytes each)
    region_rows   regions of up to so many documents are joined pair by pair
    pivot_rounds  rounds of new pivots for larger regions before they are, too
    sketch_bits   least length of the sketches that rule out most pairs; a multiple of 64
    batch_rows    texts, or pairs of n-gram sets, that a worker gets at once
    """

    words: int = 4
    percent: int = 85
    common_docs: int = 32
    most_common: int = 500_000
    region_rows: int = 2
    pivot_rounds: int = 2
    sketch_bits: int = 2048
    batch_rows: int = 1000


def gram_sets(texts: list[str], words: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; a shorter text is one n-gram, none if empty."""
    for chunk in chunks(texts):
        _, _, hashes, first = blank_words(chunk)
        grams = gram_hashes(hashes, words)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= words:
                yield np.unique(grams[a:b - words + 1])
            else:
                yield gram_hashes(hashes[a:b], b - a)[:b - a]


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [t or "" for t in batch["text"].to_pylist()]


def common_grams(docs: DataFrame, settings: JoinSettings) -> np.ndarray:
    """The n-grams found in many documents, most frequent last. Only those found twice in some
    slice of rows are counted, which any n-gram of a large share of the documents is."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(gram_sets(_texts(batch), settings.words))
            grams, found = np.unique(np.concatenate(sets), return_counts=True) if sets else (np.zeros(0), np.zeros(0))
            yield pa.RecordBatch.from_arrays([pa.array(grams[found > 1].astype(np.uint64).view(np.int64)),
                                              pa.array(found[found > 1].astype(np.int64))], names=["gram", "n"])

    counts = docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    rows = (counts.where(F.col("n") >= settings.common_docs).orderBy(F.desc("n"), "gram")
            .limit(settings.most_common).select("gram").toPandas())
    return rows["gram"].to_numpy(np.int64).view(np.uint64)[::-1].copy()


def prefix_length(size: int, percent: int) -> int:
    """How many first n-grams suffice: any set this similar misses fewer of them."""
    return size - -(-percent * size // 100) + 1 if size else 0


def signatures(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """doc_id, n_shingles, a digest of the set, its first n-grams in order of rarity, and a sketch.

    Each n-gram flips one bit of the sketch. So two sketches differ in no more bits than the sets
    differ in n-grams, which rules out unlike sets without a look at them. A sketch is doubled in
    length until it has a bit for each n-gram, since those of large sets would all look alike.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(common_grams(docs, settings))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = shared.value
        by_hash = np.argsort(common)
        known = common[by_hash]
        maybe = np.zeros(1 << 22, bool)
        maybe[known >> np.uint64(42)] = True
        for batch in slices(batches):
            sizes, digests, firsts, sketches = [], [], [], []
            for grams in gram_sets(_texts(batch), settings.words):
                sizes.append(len(grams))
                digests.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
                bits = settings.sketch_bits
                while bits < len(grams):
                    bits *= 2
                odd = np.bincount((grams % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
                sketches.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
                doubtful = np.flatnonzero(maybe[grams >> np.uint64(42)])
                if len(doubtful):
                    place = np.minimum(np.searchsorted(known, grams[doubtful]), len(known) - 1)
                    hit = known[place] == grams[doubtful]
                    last = common[np.sort(by_hash[place[hit]])]
                    grams = np.concatenate((np.delete(grams, doubtful[hit]), last))
                firsts.append(grams[:prefix_length(len(grams), settings.percent)].view(np.int64))
            ends = np.concatenate(([0], np.cumsum([len(f) for f in firsts]))).astype(np.int32)
            values = np.concatenate(firsts) if firsts else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(values)), pa.array(sketches, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "digest", "first", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {kind}, n_shingles long, digest binary, first array<long>, sketch array<long>")


def whole_sets(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """doc and grams: the whole n-gram set of each document as sorted 64-bit numbers."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [g.tobytes() for g in gram_sets(_texts(batch), settings.words)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.binary())], names=["doc", "grams"])

    return docs.select("doc_id", "text").mapInArrow(build, f"doc {kind}, grams binary")


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``shared``, the size of the intersection, to distinct pairs (a, b)."""
    kind = pairs.schema["a"].dataType.simpleString()

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes = []
            for x, y in zip(batch["x"], batch["y"]):
                both = np.concatenate((np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)))
                both.sort(kind="stable")
                sizes.append(int(np.count_nonzero(both[1:] == both[:-1])))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(sizes, pa.int64())],
                                             names=["a", "b", "shared"])

    joined = (pairs.join(sets.select(F.col("doc").alias("b"), F.col("grams").alias("y")), "b")
              .join(sets.select(F.col("doc").alias("a"), F.col("grams").alias("x")), "a"))
    return joined.select("a", "b", "x", "y").mapInArrow(intersect, f"a {kind}, b {kind}, shared long")


def _possible(settings: JoinSettings, one: str, other: str) -> Column:
    """Whether two members (n, pos) of a region can be similar enough: what comes before their
    first shared n-gram is missing from the other's set."""
    n, m = F.col(f"{one}n"), F.col(f"{other}n")
    shared = F.least(n - F.col(f"{one}pos"), m - F.col(f"{other}pos"))
    return 100 * shared >= settings.percent * (n + m - shared)


def _folded(sketch: str, words: str) -> str:
    """The sketch as it would be with a length of ``words`` 64-bit numbers, if it is longer."""
    parts = f"sequence(0, size({sketch}) div {words} - 1)"
    fold = f"(sum, k) -> zip_with(sum, slice({sketch}, k * {words} + 1, {words}), (p, q) -> p ^ q)"
    return f"if(size({sketch}) <= {words}, {sketch}, aggregate({parts}, array_repeat(0L, {words}), {fold}))"


def _alike(settings: JoinSettings, one: str, other: str, sizes: str) -> Column:
    """Whether two sketches leave it open that their sets, of ``sizes`` n-grams together, are similar."""
    x, y = _folded(one, f"size({other})"), _folded(other, f"size({one})")
    bits = f"aggregate(zip_with({x}, {y}, (p, q) -> bit_count(p ^ q)), 0, (total, k) -> total + k)"
    return F.expr(f"{100 + settings.percent} * {bits} <= {100 - settings.percent} * ({sizes})")


def _sketches_of(signed: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """The sketches (name, sketch) of the documents in ``ids``, and perhaps of a few more."""
    return likely_rows(signed.select("doc_id", "sketch"), ids).withColumnRenamed("doc_id", name)


def _not_ruled_out(pairs: DataFrame, signed: DataFrame, settings: JoinSettings) -> DataFrame:
    """The pairs (a, b, n, m) whose sketches leave it open whether they are similar."""
    x, y = (_sketches_of(signed, pairs.select(side), side) for side in "ab")
    return (pairs.join(x.withColumnRenamed("sketch", "x"), "a").join(y.withColumnRenamed("sketch", "y"), "b")
            .where(_alike(settings, "x", "y", "n + m")).select("a", "b", "n", "m"))


def _measured(candidates: DataFrame, docs: DataFrame, signed: DataFrame, settings: JoinSettings) -> DataFrame:
    """The candidates (a, b, n, m) that sketches don't rule out, with ``shared``."""
    sizes = saved(_not_ruled_out(saved(candidates, "candidates"), signed, settings), "pairs")
    # Few documents are left to compare, so their sets are built again rather than kept for all.
    used = sizes.select("a").unionAll(sizes.select("b"))
    sets = saved(whole_sets(likely_rows(docs, used), settings), "sets", settings.batch_rows)
    return compared(sizes.select("a", "b"), sets).join(sizes, ["a", "b"])


def region_components(regions: DataFrame, docs: DataFrame, signed: DataFrame, settings: JoinSettings) -> DataFrame:
    """The components (doc, component) of all documents within the threshold that share a region.

    ``regions`` has a row (region, doc, n, pos) for each member: its set size, and how many of its
    n-grams come before the region's own. ``signed`` has the sketches.
    """
    links, rounds = None, 0
    active = regions.withColumns({"away": F.lit(None).cast("double"), "component": F.col("doc")})
    near = F.col("shared") * 100 >= settings.percent * (F.col("n") + F.col("m") - F.col("shared"))
    while True:
        size = F.col("size")
        pivot = active.groupBy("region").agg(F.count("*").alias("size"), F.min(F.struct("pos", "n", "doc")).alias("p"))
        active = active.join(pivot, "region")
        small = (size <= settings.region_rows) if rounds < settings.pivot_rounds else F.lit(True)
        to_pivot = (active.where(~small & (F.col("doc") != F.col("p.doc")))
                    .where(_possible(settings, "", "p."))
                    .select(F.col("doc").alias("a"), F.col("p.doc").alias("b"), "n", F.col("p.n").alias("m")))
        members = active.where(small)
        if rounds:  # these regions may be large, so their pairs are ruled out before any is shuffled
            # A document is in many regions, so its sketch goes along in its shortest form.
            short = F.expr(_folded("sketch", str(settings.sketch_bits // 64)))
            members = members.join(_sketches_of(signed, members.select("doc"), "doc").withColumn("sketch", short), "doc")
        x, y = members.alias("x"), members.alias("y")
        # Members linked to a common document already are in one component; at unlike distances
        # from the region's last pivot they can't be linked.
        window = F.abs(F.coalesce("x.away", F.lit(0.0)) - F.coalesce("y.away", F.lit(0.0))) <= 1.000001 - settings.percent / 100
        known = F.col("x.away").isNull() | F.col("y.away").isNull()
        each = (x.join(y, F.col("x.region") == F.col("y.region"))
                .where((F.col("x.doc") < F.col("y.doc")) & (F.col("x.component") != F.col("y.component")) & (known | window))
                .where(_possible(settings, "x.", "y."))
                .where(_alike(settings, "x.sketch", "y.sketch", "x.n + y.n") if rounds else F.lit(True))
                .select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b"), F.col("x.n").alias("n"), F.col("y.n").alias("m")))
        candidates = to_pivot.unionByName(each).distinct()
        found = saved_alone(lambda: _measured(candidates, docs, signed, settings), "compared", settings.batch_rows)
        new = found.where(near).select("a", "b")
        links = new if links is None else links.unionByName(new)

        # Pivots have met their whole region. The rest goes on where it spans several components.
        away = found.select(F.col("a").alias("doc"), F.col("b").alias("pivot"),
                            (1 - F.col("shared") / (F.col("n") + F.col("m") - F.col("shared"))).alias("away"))
        part = components(links).withColumnRenamed("node", "doc")
        rest = (active.where(~small & (F.col("doc") != F.col("p.doc")))
                .select("region", "doc", "n", "pos", F.col("p.doc").alias("pivot"))
                .join(away, ["doc", "pivot"], "left").join(part, "doc", "left")
                .withColumn("component", F.coalesce("component", "doc")))
        spread = (rest.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                             F.min("pos").alias("least")).where("low <> high"))
        active = saved(rest.join(spread, "region")
                       .where(settings.percent * (F.col("pos") + F.col("least")) <= (100 - settings.percent) * F.col("n"))
                       .select("region", "doc", "n", "pos", "away", "component"), "regions")
        rounds += 1
        if active.isEmpty():
            return part


def _first_copies(signed: DataFrame, copies: DataFrame) -> DataFrame:
    """The documents that ``copies`` names as the first of their text. Only those that may be later
    copies are looked up there, since the n-grams of all would have to be shuffled for it."""
    later = saved(signed.select("doc_id", "digest").join(copies, "digest").where("doc_id <> copy_of").select("doc_id"),
                  "later_copies")
    # Not a semi-join, which Spark would do first, over all documents.
    looked_up = likely_rows(signed, later).join(copies.select(F.col("copy_of").alias("doc_id")).distinct(), "doc_id")
    return other_rows(signed, later).where("doc_id is not null").unionByName(looked_up)


def similar_groups(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) of every row.

    Two documents link when the similarity of their n-gram sets reaches the threshold. Null and
    blank texts have no n-grams and link with nothing. Only doc_id and text are read.
    """
    docs = docs.select("doc_id", "text")
    signed = saved(signatures(docs, settings), "signatures", settings.batch_rows)
    copies = saved(signed.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("copy_of")), "copies")
    distinct = _first_copies(signed, copies)
    grams = distinct.select(F.col("doc_id").alias("doc"), F.col("n_shingles").alias("n"),
                            F.posexplode("first").alias("pos", "region"))
    shared = grams.groupBy("region").agg(F.count("*").alias("size")).where("size > 1").select("region")
    regions = saved(grams.join(shared, "region").select("region", "doc", "n", "pos"), "regions")
    part = region_components(regions, docs, signed, settings).withColumnRenamed("doc", "copy_of")
    return (signed.select("doc_id", "n_shingles", "digest").join(copies, "digest", "left").join(part, "copy_of", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "copy_of", "doc_id").alias("component_id")))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies of every document: doc_id, n_shingles, component_id."""
    return similar_groups(corpus_table(spark, sf_dir, "documents"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id. Groups are those
    of five-word n-grams with a similarity of 0.8 or more. Ids may be missing or repeated."""
    rows = numbered_rows(docs)
    texts, settings = rows.select(F.col("row").alias("doc_id"), "doc.text"), JoinSettings(words=5, percent=80)
    groups = saved_alone(lambda: similar_groups(texts, settings), "similar_groups")
    kept = groups.where("component_id = doc_id").select(F.col("doc_id").alias("row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")
