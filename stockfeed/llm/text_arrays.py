"""Vectorised views of many texts at once: code points, runs, and 64-bit hashes of runs.

A Spark task receives its rows in Arrow batches. These helpers join the texts of a few
hundred rows into one array of code points, find words in it with array operations, and
hash every word in a few passes, so no Python code runs per character or per word. Texts
are joined by a lone surrogate, which valid text can't contain.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

LETTER, NUMBER, SPACE, OTHER, BREAK = 1, 2, 3, 0, 4
SEPARATOR = "\ud800"
# Characters worked on at once. A task's arrays take about 100 bytes for each.
CHUNK_CHARS = 400_000

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

# Unicode's White_Space characters.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# The separators between words of the set-based operators: space, tab to carriage return.
BLANKS = [0x20, *range(0x09, 0x0E)]


@lru_cache(maxsize=1)
def unicode_classes() -> np.ndarray:
    """LETTER, NUMBER, SPACE or OTHER for each code point; BREAK for the separator."""
    table = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER)):
        for found in regex.finditer(pattern, every):
            table[ord(found[0][0]):ord(found[0][-1]) + 1] = kind
    table[WHITE_SPACE] = SPACE
    table[ord(SEPARATOR)] = BREAK
    return table


@lru_cache(maxsize=1)
def blank_classes() -> np.ndarray:
    """LETTER for every character of a word, SPACE for a blank, BREAK for the separator."""
    table = np.full(0x110000, LETTER, np.uint8)
    table[BLANKS] = SPACE
    table[ord(SEPARATOR)] = BREAK
    return table


@dataclass
class Chunk:
    """Some rows' texts as one array. Text ``i`` covers ``codes[bounds[i]:bounds[i + 1] - 1]``."""

    first: int
    joined: str
    codes: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def chunks(texts: list[str], most: int = CHUNK_CHARS) -> Iterator[Chunk]:
    """Cut a list of texts into chunks of about ``most`` characters; no text is ever cut."""
    start = 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and (end == start or size + len(texts[end]) < most):
            size += len(texts[end]) + 1
            end += 1
        part = texts[start:end]
        joined = SEPARATOR.join(part) + SEPARATOR
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        bounds = np.concatenate(([0], np.cumsum([len(t) + 1 for t in part])))
        yield Chunk(start, joined, codes, bounds)
        start = end


def return_freed_memory() -> None:
    """Give memory that is no longer used back to the system. Python workers outlive their tasks,
    and the C library would keep it for them beside the memory of the next stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """The batches in smaller ones, since what is made of a text takes several times its memory.
    What was freed meanwhile is returned after each."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
            return_freed_memory()


_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < count:
        steps = np.full(max(count, CHUNK_CHARS + 2), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``codes[start:end]``; equal runs have equal hashes."""
    terms = (codes + np.uint32(7)).astype(np.uint64)
    terms *= _powers_of(_BASE, len(codes))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(terms, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers_of(_BASE_INVERSE, len(codes) + 1)[starts])


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of True values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.view(np.int8), [0]))))
    return edges[::2], edges[1::2]


def blank_words(chunk: Chunk, fold: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words between blanks: starts, ends, hashes (A-Z lower-cased if ``fold``), and per text
    the number of its first word (one more entry than texts)."""
    starts, ends = runs(blank_classes()[chunk.codes] == LETTER)
    codes = chunk.codes
    if fold:
        codes = codes + np.uint32(32) * ((codes >= 65) & (codes <= 90))
    return starts, ends, run_hashes(codes, starts, ends), np.searchsorted(starts, chunk.bounds)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every ``size`` consecutive word hashes (one for each start that fits)."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = mix(total + words[k:k + count])
    return total


def pieces_of(lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Indices of the concatenated ranges ``start .. start + length``."""
    total = int(lengths.sum())
    offsets = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - offsets, lengths)
