"""Splits texts into the pieces that public byte-pair vocabularies encode one by one, and
encodes every different piece once.

``word_runs`` finds the pieces of many texts with array operations. ``PieceCache`` keeps the
ids of the pieces seen, by hash, so that encoding a corpus costs one lookup per different
piece and batch. Most different pieces of a corpus occur once, so a full cache keeps those it was
asked for again, which bounds its memory. It is held in arrays, which take a fraction of the memory
of a dictionary.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import chain

import numpy as np

from stockfeed.llm.text_arrays import BREAK, LETTER, NUMBER, SPACE, Chunk, chunks, pieces_of, run_hashes, unicode_classes

# Endings that stay with their apostrophe: 's 't 'm 'd and 're 've 'll.
SHORT_ENDINGS = "stmd"
LONG_ENDINGS = ("re", "ve", "ll")


def word_runs(codes: np.ndarray, keep_spaces: bool) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the pieces: runs of letters, of digits and of other characters.

    With ``keep_spaces`` a piece takes the one space before it, and other white space forms
    pieces too. Without, white space is dropped and each digit stands alone.
    """
    kinds = unicode_classes()[codes]
    size = len(codes)
    cut = np.ones(size + 1, bool)
    cut[1:size] = kinds[1:] != kinds[:-1]
    solid = (kinds != SPACE) & (kinds != BREAK)
    if keep_spaces:
        last = np.flatnonzero((kinds[:-1] == SPACE) & solid[1:])
        cut[last] = True
        cut[last[codes[last] == 0x20] + 1] = False
    else:
        cut[:size] |= kinds == NUMBER
    quotes = np.flatnonzero((codes == 0x27) & cut[:size])
    if len(quotes):
        padded = np.concatenate((codes, [0, 0, 0]))
        one, two = padded[quotes + 1], padded[quotes + 2]
        length = np.isin(one, [ord(c) for c in SHORT_ENDINGS]).astype(np.int64)
        for a, b in LONG_ENDINGS:
            length[(one == ord(a)) & (two == ord(b))] = 2
        found = length > 0
        cut[quotes[found] + 1] = False
        cut[quotes[found] + 1 + length[found]] = True
    edges = np.flatnonzero(cut)
    starts, ends = edges[:-1], edges[1:]
    kept = kinds[starts] != BREAK
    if not keep_spaces:
        kept &= kinds[starts] != SPACE
    return starts[kept], ends[kept]


class PieceCache:
    """Ids, or other numbers, of pieces by hash. ``encode`` gets new pieces and returns their ids."""

    def __init__(self, encode: Callable[[list[str]], list], most: int = 400_000, dtype=np.uint32):
        self.encode, self.most, self.dtype = encode, most, dtype
        self._empty()

    def _empty(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # sorted, with the place of each in ``places``
        self.places = np.zeros(0, np.int64)
        self.ids = np.zeros(1 << 16, self.dtype)
        self.starts = np.zeros(1 << 16, np.int64)
        self.again = np.zeros(self.most + 1, bool)  # by place: whether a piece was looked up again
        self.count = self.used = 0

    def _make_room(self) -> None:
        """Forget the pieces that weren't looked up again, or all if most were."""
        kept = self.again[np.minimum(self.places, self.most)]
        hashes, (flat, lengths) = self.hashes[kept], self.gather(self.places[kept])
        self._empty()
        if len(hashes) <= self.most // 2:
            self._add(flat, lengths)
            self.hashes, self.places = hashes, np.arange(len(hashes))

    def _add(self, flat: np.ndarray, lengths: np.ndarray) -> None:
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
        while self.count + len(lengths) + 1 > len(self.starts):
            self.starts = np.concatenate((self.starts, np.zeros_like(self.starts)))
        self.ids[self.used:self.used + len(flat)] = flat
        self.starts[self.count + 1:self.count + len(lengths) + 1] = self.used + np.cumsum(lengths)
        self.used += len(flat)
        self.count += len(lengths)

    def lookup(self, chunk: Chunk, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place in the cache of each piece of a chunk; new pieces are encoded first."""
        hashes, first, inverse = np.unique(run_hashes(chunk.codes, starts, ends),
                                           return_index=True, return_inverse=True)
        if self.count > self.most:
            self._make_room()
        slots = np.searchsorted(self.hashes, hashes)
        known = slots < len(self.hashes)
        known[known] = self.hashes[slots[known]] == hashes[known]
        places = np.zeros(len(hashes), np.int64)
        places[known] = self.places[slots[known]]
        self.again[np.minimum(places[known], self.most)] = True
        new = np.flatnonzero(~known)
        if len(new):
            at = first[new]
            words = [chunk.joined[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())]
            places[new] = np.arange(self.count, self.count + len(new))
            found = self.encode(words)
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            self._add(np.fromiter(chain.from_iterable(found), self.dtype, int(lengths.sum())), lengths)
            self.hashes = np.insert(self.hashes, slots[new], hashes[new])
            self.places = np.insert(self.places, slots[new], places[new])
        return places[inverse]

    def gather(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces one after another, and how many each piece has."""
        lengths = self.starts[places + 1] - self.starts[places]
        return self.ids[pieces_of(lengths, self.starts[places])], lengths


def encode_texts(cache: PieceCache, texts: list[str], keep_spaces: bool, specials: dict[str, int],
                 normalise: Callable[[str], str] = str) -> list[np.ndarray]:
    """The ids of each text. Special tokens written out in a text become their own ids;
    ``normalise`` is applied to what lies between them."""
    found: list[np.ndarray] = []
    for chunk in chunks([normalise(t) for t in texts]):
        starts, ends = word_runs(chunk.codes, keep_spaces)
        ids, lengths = cache.gather(cache.lookup(chunk, starts, ends))
        edges = np.concatenate(([0], np.cumsum(lengths)))[np.searchsorted(starts, chunk.bounds)]
        found += [ids[a:b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
    for i, text in enumerate(texts):
        if any(s in text for s in specials):
            parts = re.split("(" + "|".join(map(re.escape, specials)) + ")", text)
            plain = encode_texts(cache, parts[::2], keep_spaces, {}, normalise)
            marks = [np.array([specials[p]], np.uint32) for p in parts[1::2]]
            found[i] = np.concatenate([x for pair in zip(plain, [*marks, plain[0][:0]]) for x in pair])
    return found
