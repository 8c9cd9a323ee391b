"""Finds credentials in texts: by pattern, and by decoding candidates and checking their structure.

Patterns report assignments (``token = ...``), access keys and long hex runs. Structural
confirmation adds encoded keys: a base64 or hex candidate counts only if its bytes parse, with
every nested length adding up, as a private key, or if it is a signed token whose header names
its algorithm. Keys are often wrapped, and inside JSON or source code their line ends are
written as backslash-n, so a key is followed over real and written line ends to the length
that its own first bytes state.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockfeed.llm.storage import corpus_table

# Base kinds in reporting order; the structural kinds follow.
KINDS = ["assign", "access", "hex", "pem", "key", "hexkey", "jwt"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
PEM = re.compile(r"""-----BEGIN ([A-Z0-9 ]*PRIVATE KEY)-----((?:[A-Za-z0-9+/=\s"']|\\+[nrt/])++)-----END \1-----""")
JWT = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")
# Where base64 of an ASN.1 sequence or of an OpenSSH key may begin: after no other such character,
# but perhaps after a written line end. The same for a sequence in hex.
ENCODED = re.compile(r"(?:M[A-I]|b3)(?:(?<![A-Za-z0-9+/_-]..)|(?<=\\[nrt]..))(?=(?:[A-Za-z0-9+/_-]|\\+/){14})")
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30(?=[0-9A-Fa-f]{14})")
# One line of an encoded key (JSON may write / as \/), and what stands between two lines.
BASE64_LINE = re.compile(r"(?:[A-Za-z0-9+/_-]|\\+/)++={0,2}")
HEX_LINE = re.compile(r"[0-9A-Fa-f]++")
LINE_END = re.compile(r"""[ \t"']*+(?:(?:[\r\n]|\\+[rn])[ \t"']*+)++""")
LAYOUT = re.compile(r"""\\+[nrt]|[\\\s"']""")

SEQUENCE, INTEGER, OCTETS, OBJECT_ID = 0x30, 0x02, 0x04, 0x06
# Object ids of the password-based encryption of keys begin like this (PKCS #5 and #12).
PASSWORD_BASED = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))
OPENSSH = b"openssh-key-v1\0"


def fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """The tag-length-value fields that fill ``data`` exactly; None if lengths don't add up."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size & 0x80:
            count = size & 0x7F
            if not 1 <= count <= 4 or at + count > len(data):
                return None
            size = int.from_bytes(data[at:at + count])
            at += count
        if at + size > len(data):
            return None
        found.append((tag, data[at:at + size]))
        at += size
    return found


def private_key(data: bytes) -> bool:
    """One ASN.1 sequence whose first field is a version of 0 to 3 and whose nested sequences
    parse too, an encrypted key that names its password-based method, or an OpenSSH key whose
    first string's length fits."""
    if data.startswith(OPENSSH):
        rest = data[len(OPENSSH):]
        return len(rest) > 4 and 0 < int.from_bytes(rest[:4]) <= len(rest) - 4
    outer = fields(data)
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return False
    inner = fields(outer[0][1])
    if inner and [tag for tag, _ in inner] == [SEQUENCE, OCTETS]:
        method = fields(inner[0][1])
        return bool(method) and method[0][0] == OBJECT_ID and method[0][1].startswith(PASSWORD_BASED)
    return (inner is not None and len(inner) >= 3 and inner[0][0] == INTEGER
            and len(inner[0][1]) == 1 and inner[0][1][0] <= 3
            and all(fields(value) is not None for tag, value in inner if tag == SEQUENCE))


def from_base64(text: str) -> bytes:
    """Decode either alphabet, with or without padding; nothing if it isn't base64."""
    text = LAYOUT.sub("", text).rstrip("=").translate({ord("-"): "+", ord("_"): "/"})
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def from_hex(text: str) -> bytes:
    return bytes.fromhex(text[:len(text) // 2 * 2])


def sequence_size(data: bytes) -> int:
    """How many bytes the ASN.1 key that begins with these 8 or more has by its own length; 0 if it is none."""
    if len(data) < 8 or data[0] != SEQUENCE:
        return 0
    count = data[1] & 0x7F if data[1] & 0x80 else 0
    if count > 4 or data[1] == 0x80 or data[2 + count] not in (INTEGER, SEQUENCE):
        return 0
    return 2 + count + (int.from_bytes(data[2:2 + count]) if count else data[1])


def openssh_size(read: Callable[[int], bytes]) -> int:
    """The same for an OpenSSH key. ``read`` returns the 4 bytes at a place, none past the end."""
    # Cipher, key derivation and its options; the number of keys; the public keys and the private part.
    at = len(OPENSSH)
    for _ in range(3):
        at += 4 + int.from_bytes(read(at))
    left, at = int.from_bytes(read(at)) + 1, at + 4
    while left and (length := read(at)):
        left, at = left - 1, at + 4 + int.from_bytes(length)
    return 0 if left else at


class Run:
    """Encoded lines that follow each other: all their digits, and where each line ends, counted
    in digits (from 0 before the first line) and in the text."""

    def __init__(self):
        self.digits, self.sizes, self.ends = "", [0], [0]


class EncodedLines:
    """The runs of encoded lines in a text. Each line is scanned once, however many keys seem to
    begin before it, so the time for a text grows with its length only."""

    def __init__(self, text: str, line: re.Pattern):
        self.text, self.line = text, line
        self.places: dict[int, tuple[Run, int]] = {}

    def after(self, end: int) -> tuple[Run, int]:
        """The run that goes on after the line that ends at ``end``, and how many of its lines come before."""
        gap = LINE_END.match(self.text, end)
        if not gap:
            return Run(), 0
        if gap.end() not in self.places:
            run, parts, found = Run(), [], self.line.match(self.text, gap.end())
            self.places[gap.end()] = (run, 0)
            while found:
                self.places[found.start()] = (run, len(parts))
                parts.append(LAYOUT.sub("", found[0]).rstrip("="))
                run.sizes.append(run.sizes[-1] + len(parts[-1]))
                run.ends.append(found.end())
                further = None if found[0].endswith("=") else LINE_END.match(self.text, found.end())
                found = further and self.line.match(self.text, further.end())
            run.digits = "".join(parts)
        return self.places[gap.end()]

    def key_end(self, start: int) -> int:
        """Where the encoded key that begins at ``start`` ends, perhaps some lines on; 0 if there is none."""
        in_hex = self.line is HEX_LINE
        decode, least = (from_hex, 64) if in_hex else (from_base64, 40)
        digits = lambda size: 2 * size if in_hex else -(-4 * size // 3)
        found = self.line.match(self.text, start)
        first = LAYOUT.sub("", found[0]).rstrip("=")
        opened = decode(first[:24]).startswith(OPENSSH)
        wanted = 0 if opened else digits(sequence_size(decode(first[:16])))
        if not opened and wanted < least:
            return 0
        run, before = (Run(), 0) if found[0].endswith("=") else self.after(found.end())
        # Places in the run's digits are as far from places in the key's.
        shift = run.sizes[before] - len(first)
        part = lambda a, b: first[a:b] + run.digits[max(a, len(first)) + shift:max(b, len(first)) + shift]

        def end_of(size: int) -> int:
            if size == len(first):
                return found.end()
            line = bisect_left(run.sizes, size + shift)
            return run.ends[line] if before < line < len(run.sizes) and run.sizes[line] == size + shift else 0

        if opened:  # one without all its parts still counts where its first line ends
            wanted = digits(openssh_size(lambda at: decode(part(at // 3 * 4, at // 3 * 4 + 8))[at % 3:at % 3 + 4]))
            wanted = wanted if end_of(wanted) else len(first)
        end = end_of(wanted)
        return end if end and private_key(decode(part(0, wanted))) else 0


def signed_token(header: str) -> bool:
    try:
        content = json.loads(from_base64(header))
    except (ValueError, RecursionError):
        return False
    return isinstance(content, dict) and isinstance(content.get("alg"), str)


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """All spans as (start, kind number, end) in code points, in that order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "PRIVATE KEY-----" in text:
        found += [(m.start(), 3, m.end()) for m in PEM.finditer(text) if private_key(from_base64(m[2]))]
    for kind, begin, line in ((4, ENCODED, BASE64_LINE), (5, HEX_KEY, HEX_LINE)):
        lines = EncodedLines(text, line)
        found += [(m.start(), kind, end) for m in begin.finditer(text) if (end := lines.key_end(m.start()))]
    if "eyJ" in text:
        found += [(m.start(), 6, m.end()) for m in JWT.finditer(text) if signed_token(m[1])]
    return sorted(found)


def masked(text: str, spans: list[tuple[int, int, int]], mask: str = "[secret]") -> str:
    """The text with each stretch covered by spans replaced by ``mask``."""
    parts, at, end = [], 0, -1
    for start, _, stop in spans:
        if start > end:
            parts += [text[max(at, end):start], mask]
        end = max(end, stop)
    return "".join([*parts, text[max(at, end):]]) if parts else text


SPANS = "array<struct<kind: string, start: int, end: int>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """doc_id, spans and masked text of every document; a null text has no spans and stays null.

    Spans are ordered by start, then kind. Other columns of ``docs`` are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            found = [find_secrets(t) if t else [] for t in texts]
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans] for spans in found]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(spans, _ARROW_SPANS),
                 pa.array([masked(t, s) if s else t for t, s in zip(texts, found)], pa.string())],
                names=["doc_id", "spans", "masked"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, spans {SPANS}, masked string")


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: counts of the pattern kinds, a digest of their spans, and all spans."""
    found = scan_secrets(corpus_table(spark, sf_dir, "documents")).drop("masked")
    base = F.filter("spans", lambda s: s["kind"].isin(KINDS[:3]))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in KINDS[:3]),
                        F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, with its secrets masked and ``n_chars`` brought up to date."""
    names = docs.columns
    rows = scan_secrets(docs.select(F.struct(*names).alias("doc_id"), "text"))
    new = {"text": F.col("masked"), "n_chars": F.char_length("masked").cast("long")}
    return rows.select(*(new.get(c, F.col("doc_id")[c]).alias(c) for c in names))
