"""Byte-pair encoding with word ends: propose by longest match, verify pairs, merge the rest.

A word's greedy longest-match split is its byte-pair encoding whenever no merge could cross
a border between two neighbouring tokens. That test needs only the two tokens' merge
histories, so all different pairs of a batch are tested together with array operations.
Words with a failing pair are merged exactly, step by step.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockfeed.llm.pretokens import PieceCache, encode_texts
from stockfeed.llm.storage import corpus_table

NEVER = np.int64(1 << 40)


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: itself
    for printable Latin-1, else the next free one from 256 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class WordEncoder:
    """Encodes single words by the vocabulary and merges of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        self.end = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        self.specials = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.strings = [""] * (1 + max([*self.vocab.values(), *self.specials.values()]))
        for token, i in [*self.vocab.items(), *self.specials.items()]:
            self.strings[i] = token
        self.longest = max(map(len, self.vocab))
        self.letters = dict(enumerate(byte_letters()))

        count = len(self.strings)
        self.rank = np.full(count, -1, np.int64)
        self.left, self.right = np.arange(count), np.arange(count)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(model["merges"]):
            x, y, made = self.vocab[a], self.vocab[b], self.vocab[a + b]
            self.merges[x, y] = (rank, made)
            self.rank[made], self.left[made], self.right[made] = rank, x, y
        pairs = np.array([(x << 32) | y for x, y in self.merges], np.int64)
        order = np.argsort(pairs)
        self.pairs = pairs[order]
        self.pair_ranks = np.append(np.array([r for r, _ in self.merges.values()], np.int64)[order], NEVER)

    def propose(self, word: str) -> list[int]:
        """The greedy longest-match split; the last token carries the word end."""
        size, at, found = len(word), 0, []
        while True:
            last = self.vocab.get(word[at:] + self.end) if size - at <= self.longest else None
            if last is not None:
                return [*found, last]
            for end in range(min(size - 1, at + self.longest), at, -1):
                token = self.vocab.get(word[at:end])
                if token is not None:
                    found.append(token)
                    at = end
                    break

    def _merge_rank(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        keys = (x << 32) | y
        place = np.searchsorted(self.pairs, keys)
        hit = self.pairs[np.minimum(place, len(self.pairs) - 1)] == keys
        return self.pair_ranks[np.where(hit, place, -1)]

    def compatible(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether tokens ``x`` and ``y`` stay apart when side by side.

        Merges happen in rank order, so the two are undone together, latest merge first. A
        merge across the border comes first if its rank is below those of the merges that
        used up the parts beside it; of equal ranks the left one comes first.
        """
        good = np.ones(len(x), bool)
        left_until, right_until = np.full(len(x), NEVER), np.full(len(x), NEVER)
        rows = np.arange(len(x))
        while len(rows):
            across = self._merge_rank(x, y)
            crossed = (across < left_until) & (across <= right_until) & (across < NEVER)
            good[rows[crossed]] = False
            undo_left = self.rank[x] > self.rank[y]
            left_until = np.where(undo_left, self.rank[x], left_until)
            right_until = np.where(undo_left, right_until, self.rank[y])
            going = ~crossed & ((self.rank[x] >= 0) | (self.rank[y] >= 0))
            x, y = np.where(undo_left, self.right[x], x), np.where(undo_left, y, self.left[y])
            rows, x, y = rows[going], x[going], y[going]
            left_until, right_until = left_until[going], right_until[going]
        return good

    def merge(self, word: str) -> list[int]:
        """Exact encoding: repeatedly merge the pair of lowest rank, leftmost first."""
        ids = [self.vocab[c] for c in word[:-1]] + [self.vocab[word[-1] + self.end]]
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        queue = [(*self.merges[p], i, *p) for i, p in enumerate(zip(ids, ids[1:])) if p in self.merges]
        queue = [(rank, i, made, x, y) for rank, made, i, x, y in queue]
        heapq.heapify(queue)
        while queue:
            _, i, made, x, y = heapq.heappop(queue)
            j = after[i]
            if ids[i] != x or j < 0 or ids[j] != y:
                continue
            ids[i], ids[j], after[i] = made, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (found := self.merges.get((ids[a], ids[b]))):
                    heapq.heappush(queue, (found[0], a, found[1], ids[a], ids[b]))
        return [i for i in ids if i >= 0]

    def encode(self, words: list[str]) -> list[list[int]]:
        spelled = [w if w.isascii() and w.isprintable() else
                   w.encode().decode("latin-1").translate(self.letters) for w in words]
        proposed = [self.propose(w) for w in spelled]
        lengths = np.fromiter(map(len, proposed), np.int64, len(proposed))
        flat = np.fromiter((i for ids in proposed for i in ids), np.int64, int(lengths.sum()))
        inner = np.ones(len(flat), bool)
        inner[np.cumsum(lengths) - 1] = False
        at = np.flatnonzero(inner)
        pairs, inverse = np.unique((flat[at] << 32) | flat[at + 1], return_inverse=True)
        bad = at[~self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)[inverse]]
        for i in np.unique(np.searchsorted(np.cumsum(lengths), bad, side="right")).tolist():
            proposed[i] = self.merge(spelled[i])
        return proposed

    def decode(self, ids: np.ndarray) -> str:
        """The tokens as written in the vocabulary, with blanks between."""
        return " ".join(map(self.strings.__getitem__, ids.tolist()))


def normalised(text: str) -> str:
    """Composed and lower-cased character by character (a final sigma isn't special)."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, ids (binary: little-endian unsigned 32-bit) and decoded text of every document.

    ``tokenizer`` is the path of a tokenizer file with word ends. A null text counts as empty
    and has no ids.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordEncoder(tokenizer)
        cache = PieceCache(words.encode)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            found = encode_texts(cache, texts, False, words.specials, normalised)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([x.astype("<u4").tobytes() for x in found], pa.binary()),
                 pa.array(map(words.decode, found), pa.string())], names=["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary, decoded string")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    encoded = encode_documents(corpus_table(spark, sf_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
