"""Allows or blocks URLs by host and path rules kept in a sorted array of 64-bit digests.

The rules are written to one index file: sorted xxhash keys, then the rules' full strings.
Each task maps its copy of the file into memory, builds the keys a URL could match (every
parent domain, with every rule path length in use), probes them all in one binary search,
and compares the full string of each hit, so digest collisions can't decide anything.
"""

from __future__ import annotations

import mmap
import tempfile
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from stockfeed.llm.storage import corpus_table

#: The index is broadcast, so its number of rules is bounded.
MOST_RULES = 2_000_000


@dataclass(frozen=True)
class Rule:
    """A host with all its subdomains, limited to paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


# The default list: what the crawl policy blocks, and its exceptions.
CRAWL_RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"),
               Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow"))


def build_index(rules: Sequence[Rule]) -> bytes:
    """Header (number of rules), sorted keys, ends of the strings, then the strings, each a
    verdict letter and the rule. Of rules for the same host and path the last one counts."""
    if len(rules) > MOST_RULES:
        raise ValueError(f"{len(rules)} rules; the index holds at most {MOST_RULES}")
    own = {r.text: r for r in rules}
    keyed = sorted((xxhash.xxh64_intdigest(text), text) for text in own)
    strings = [(own[text].verdict[0] + text).encode() for _, text in keyed]
    return b"".join([np.array([len(keyed)], "<u8").tobytes(), np.array([k for k, _ in keyed], "<u8").tobytes(),
                     np.cumsum([len(s) for s in strings], dtype="<u8").tobytes(), *strings])


class DigestIndex:
    """An index mapped into memory from an unnamed temporary file of the task."""

    def __init__(self, content: bytes):
        with tempfile.TemporaryFile() as file:
            file.write(content)
            file.flush()
            self.map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        count = int(np.frombuffer(self.map, "<u8", 1)[0])
        self.keys = np.frombuffer(self.map, "<u8", count, 8)
        self.ends = np.frombuffer(self.map, "<u8", count, 8 + 8 * count)
        self.base = 8 + 16 * count
        hosts = [t.partition("/")[::2] for t in (self.string(i)[1:] for i in range(count))]
        self.path_lengths = sorted({1 + len(path) for _, path in hosts})
        self.longest_host = max((len(host) for host, _ in hosts), default=0)

    def string(self, i: int) -> str:
        start = int(self.ends[i - 1]) if i else 0
        return self.map[self.base + start:self.base + int(self.ends[i])].decode()

    def parents(self, host: str) -> list[str]:
        """The host and the domains above it, but none longer than any rule's."""
        return [host[i:] for i in range(max(0, len(host) - self.longest_host), len(host)) if not i or host[i - 1] == "."]

    def find(self, candidates: list[str]) -> list[str | None]:
        """For each candidate, verdict letter and rule if the very same string is a rule."""
        found: list[str | None] = [None] * len(candidates)
        if not len(self.keys) or not candidates:
            return found
        keys = np.fromiter(map(xxhash.xxh64_intdigest, candidates), np.uint64, len(candidates))
        first = np.searchsorted(self.keys, keys)
        for i in np.flatnonzero(self.keys[np.minimum(first, len(self.keys) - 1)] == keys).tolist():
            at = int(first[i])
            while at < len(self.keys) and self.keys[at] == keys[i]:
                if (text := self.string(at))[1:] == candidates[i]:
                    found[i] = text
                at += 1
        return found


def url_parts(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    for sign in "#?":
        rest = rest.partition(sign)[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = CRAWL_RULES, default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of every URL. The longest matching rule decides;
    without one the rule is null and the verdict is ``default``. Null URLs have no host."""
    index = pages.sparkSession.sparkContext.broadcast(build_index(rules))
    kind = pages.schema["page_id"].dataType.simpleString()
    names = {"a": "allow", "b": "block"}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = DigestIndex(index.value)
        for batch in batches:
            parts = [url_parts(u) for u in batch["url"].to_pylist()]
            owners, candidates = [], []
            for i, (host, path) in enumerate(parts):
                for parent in known.parents(host):
                    options = [parent + path[:n] for n in known.path_lengths if n <= len(path)]
                    candidates += options
                    owners += [i] * len(options)
            best: list[str | None] = [None] * len(parts)
            for i, text in zip(owners, known.find(candidates)):
                if text and len(text) > len(best[i] or ""):
                    best[i] = text
            columns = [*zip(*parts)] or [[], []]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], *(pa.array(c, pa.string()) for c in columns),
                 pa.array([b and b[1:] for b in best], pa.string()),
                 pa.array([names[b[0]] if b else default for b in best], pa.string())],
                names=["page_id", "host", "path", "rule", "verdict"])

    return pages.select("page_id", "url").mapInArrow(
        judge, f"page_id {kind}, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's URL judged by the crawl rules."""
    return judge_urls(corpus_table(spark, sf_dir, "pages"))
