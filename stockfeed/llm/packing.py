"""Packs documents into token sequences of a fixed length, using as few as possible.

Documents are tokenized once; longer ones are cut so that only their first piece is short.
Full pieces are sequences of their own. Short pieces are packed by a grouping genetic
algorithm: a child takes whole well-filled sequences from both parents, drops those that
repeat a document, and best-fits the documents left over. Pieces are dealt at random into
groups; each group evolves on several islands, which pass their elite on between epochs.
Sequences that stay badly filled are opened again and packed with those of other groups.
"""

from __future__ import annotations

import os
import random
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockfeed.llm.pretokens import PieceCache, encode_texts
from stockfeed.llm.storage import corpus_table, saved
from stockfeed.llm.text_arrays import slices
from stockfeed.llm.word_bpe import byte_letters, tokenizer_path


@dataclass(frozen=True)
class PackingSettings:
    """capacity    tokens in a sequence
    end_id      token that ends each document
    group_size  short pieces that evolve together, about
    islands     populations of each group
    epochs      evolutions, with migration between them
    slack       free tokens up to which a sequence is kept as it is before the last round
    """

    capacity: int = 1024
    end_id: int = 2
    group_size: int = 2000
    islands: int = 2
    epochs: int = 2
    slack: int = 1


class PieceEncoder:
    """Encodes single pieces of texts with a byte-level tokenizer.

    Merging is done by the tokenizer's model alone. Most of a full call goes into finding pieces and
    their places, but these are pieces already. Unicode versions sort letters beyond Cyrillic
    differently, so the tokenizer itself looks whether to part pieces that have any.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.letters = dict(enumerate(byte_letters()))
        self.limit = "\u0530" if tokenizer.normalizer is None else ""

    def __call__(self, pieces: list[str]) -> list[list[int]]:
        merge, letters, limit = self.model.tokenize, self.letters, self.limit
        found = [[t.id for t in merge(p.encode().decode("latin-1").translate(letters))] if max(p) < limit else None
                 for p in pieces]
        rest = [i for i, ids in enumerate(found) if ids is None]
        for i, e in zip(rest, self.tokenizer.encode_batch_fast([pieces[i] for i in rest], add_special_tokens=False)):
            found[i] = e.ids
        return found


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> tuple[PieceCache, dict[str, int]]:
    """The tokenizer with the pieces seen so far, and its special tokens. A Python worker keeps
    them from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; more threads only take memory
    model = Tokenizer.from_file(tokenizer)
    specials = {t.content: i for i, t in model.get_added_tokens_decoder().items()}
    return PieceCache(PieceEncoder(model)), specials


def document_pieces(docs: DataFrame, tokenizer: str, settings: PackingSettings) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of each document's pieces; null texts are empty."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    size, end = settings.capacity, np.array([settings.end_id], np.uint32)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, specials = _encoder(tokenizer)
        for batch in slices(batches):
            rows: list[tuple] = []
            texts = [t or "" for t in batch["text"].to_pylist()]
            for row, ids in enumerate(encode_texts(cache, texts, True, specials)):
                ids = np.concatenate((ids, end)).astype("<u4")
                edges = [0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
                rows += [(row, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            columns = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(columns[0])), pa.array(columns[1].astype(np.int32)),
                 *(pa.array(c) for c in columns[2:])], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


class Packing:
    """Sequences under construction, findable by the room they have left."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.members: list[list[int]] = []
        self.room: list[int] = []
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._rooms = 0

    def add_sequence(self, members: list[int], room: int) -> None:
        self._offer(len(self.members), room)
        self.members.append(members)
        self.room.append(room)

    def _offer(self, number: int, room: int) -> None:
        self._open[room].append(number)
        self._rooms |= 1 << room

    def best_fit(self, item: int) -> None:
        """Put an item where it leaves the least room, or into a new sequence."""
        length = self.lengths[item]
        fitting = self._rooms >> length
        if not fitting:
            self.add_sequence([item], self.capacity - length)
            return
        room = length + (fitting & -fitting).bit_length() - 1
        number = self._open[room].pop()
        if not self._open[room]:
            self._rooms ^= 1 << room
        self.members[number].append(item)
        self.room[number] = room - length
        self._offer(number, room - length)

    def fitness(self) -> tuple[int, int]:
        """Fewer sequences are better, then uneven ones, whose room lies together."""
        return -len(self.room), sum(r * r for r in self.room)


def packed(lengths: list[int], capacity: int, order: list[int]) -> Packing:
    result = Packing(lengths, capacity)
    for item in order:
        result.best_fit(item)
    return result


def crossover(one: Packing, other: Packing, dice: random.Random) -> Packing:
    """Inject the better-filled sequences of one parent, then those of the other that repeat no
    document, and best-fit the displaced documents, longest first."""
    child, used = Packing(one.lengths, one.capacity), bytearray(len(one.lengths))
    for parent in (one, other):
        limit = dice.choice((0, 0, 1, 4, 16))
        for members, room in zip(parent.members, parent.room):
            if room <= limit and not any(used[i] for i in members):
                child.add_sequence(members.copy(), room)
                for i in members:
                    used[i] = 1
    free = [i for i, u in enumerate(used) if not u]
    noise = dice.choice((0.0, 0.02, 0.1))
    free.sort(key=lambda i: -one.lengths[i] * (1 + noise * dice.random()))
    for item in free:
        child.best_fit(item)
    return child


def evolve(lengths: list[int], capacity: int, elites: list[list[int]], seed: int,
           population: int = 4, children: int = 24) -> np.ndarray:
    """The sequence number of each item after one epoch; ``elites`` are earlier such results."""
    dice = random.Random(seed)
    people = []
    for numbers in elites:
        bins: dict[int, list[int]] = {}
        for item, number in enumerate(numbers):
            bins.setdefault(number, []).append(item)
        person = Packing(lengths, capacity)
        for members in bins.values():
            person.add_sequence(members, capacity - sum(lengths[i] for i in members))
        people.append(person)
    while len(people) < population:
        noise = 0.05 * len(people)
        order = sorted(range(len(lengths)), key=lambda i: -lengths[i] * (1 + noise * dice.random()))
        people.append(packed(lengths, capacity, order))
    least = -(-sum(lengths) // capacity)
    for _ in range(children):
        people.sort(key=Packing.fitness, reverse=True)
        if len(people[0].room) <= least:
            break
        one, other = dice.sample(people[:population], 2)
        people = [*people[:population], crossover(one, other, dice)]
    best = max(people, key=Packing.fitness)
    result = np.zeros(len(lengths), np.int64)
    for number, members in enumerate(best.members):
        result[members] = number
    return result


def _epoch(items: DataFrame, settings: PackingSettings, salt: int) -> DataFrame:
    """Evolve every (group, island) once. ``elites`` holds the numbers each item has had in the
    packings that reached the island; the result is one packing for each island."""

    def island(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("item")
        elites = [list(e) for e in zip(*rows["elites"])]
        found = evolve(rows["length"].tolist(), settings.capacity, elites, hash((salt, *map(int, key))))
        return rows[["grp", "island", "item", "length"]].assign(bin=found)

    return items.groupBy("grp", "island").applyInPandas(
        island, "grp long, island int, item long, length long, bin long")


def pack_items(items: DataFrame, settings: PackingSettings = PackingSettings()) -> DataFrame:
    """Assign (item, length) to sequences: item, length, sequence (the item that leads it).

    Items must be unique and no longer than the capacity. Rounds go on while opening badly
    filled sequences can still save some; each keeps the well-filled ones of its groups.
    """
    done, left, salt = [], items, 0
    count = left.count()
    while count:
        groups = max(1, -(-count // settings.group_size))
        islands = F.explode(F.array(*(F.lit(i) for i in range(settings.islands)))).alias("island")
        dealt = left.select(F.pmod(F.xxhash64("item", F.lit(salt)), F.lit(groups)).alias("grp"), "item", "length")
        state = dealt.select("*", islands, F.array().cast("array<long>").alias("elites"))
        for epoch in range(settings.epochs):
            found = _epoch(state, settings, salt * 100 + epoch)
            if epoch + 1 < settings.epochs:
                # Each island's elite stays and also moves to the next island.
                places = F.array(F.col("island"), (F.col("island") + 1) % settings.islands)
                state = (found.withColumn("to", F.explode(F.array_distinct(places)))
                         .groupBy("grp", F.col("to").alias("island"), "item", "length")
                         .agg(F.transform(F.array_sort(F.collect_list(F.struct("island", "bin"))),
                                          lambda e: e["bin"]).alias("elites")))
        found = saved(found, "packing_islands")
        size = found.groupBy("grp", "island").agg(F.countDistinct("bin").alias("bins"))
        best = size.groupBy("grp").agg(F.min_by("island", F.struct("bins", "island")).alias("island"))
        sequence = Window.partitionBy("grp", "bin")
        chosen = saved(found.join(best, ["grp", "island"]).select(
            "item", "length", F.min("item").over(sequence).alias("sequence"),
            (settings.capacity - F.sum("length").over(sequence)).alias("room")), "packing_round")
        last = groups == 1
        full = F.lit(True) if last else F.col("room") <= settings.slack
        done.append(chosen.where(full).select("item", "length", "sequence"))
        left = chosen.where(~full).select("item", "length")
        before, count, salt = count, 0 if last else left.count(), salt + 1
        if count > 0.7 * before:  # few sequences got full, so another round would save little
            done.append(chosen.where(~full).select("item", "length", "sequence"))
            count = 0
    if not done:
        return items.select("item", "length", F.col("item").alias("sequence"))
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result


def pack_documents(docs: DataFrame, tokenizer: str, settings: PackingSettings = PackingSettings()) -> DataFrame:
    """One row per piece with its place: sequence_id and offset; see ``document_pieces``.

    Repeated document ids are packed as separate documents. No documents give no rows.
    """
    pieces = document_pieces(docs, tokenizer, settings)
    pieces = saved(pieces.withColumn("item", F.monotonically_increasing_id()), "pieces")
    short = F.col("length") < settings.capacity
    placed = pack_items(pieces.where(short).select("item", "length"), settings)
    inside = Window.partitionBy("sequence").orderBy("item")
    placed = placed.select("item", F.col("sequence").alias("sequence_id"),
                           (F.sum("length").over(inside) - F.col("length")).alias("offset"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    full = pieces.where(~short).select(*columns, F.col("item").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return full.unionByName(pieces.where(short).join(placed, "item").select(*columns, "sequence_id", "offset"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(corpus_table(spark, sf_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def packed_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents given, packed into sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))
