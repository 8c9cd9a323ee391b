"""Row-wise corpus operators against the tokenizers library, plain Python and hand-made cases."""

from __future__ import annotations

import base64
import json
import os
import re
import time
import tracemalloc
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockfeed.llm import language_id, quality_rules, secrets, url_filter, word_bpe
from stockfeed.llm.packing import PackingSettings, document_pieces, pack_documents
from stockfeed.llm.pretokens import PieceCache, encode_texts

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string"
# Made-up texts with odd spacing, signs and scripts.
TEXTS = [None, "", " \n\t ", "it's we'll 'tis ''s x're", "a<|endoftext|>B  c", "ΑΣ é Å 12345 ½ 한국어 🎉🎉", "a" * 3000,
         "the cat sat on the mat\nthe cat sat on the mat\n\n#*$ &|", "Don't   stop!?  \n\n now ", "the cat sat on the mat"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "s", 0, "x") for i, t in enumerate(TEXTS)], DOCS)


def test_word_encoding_equals_the_library(docs):
    path = word_bpe.tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in word_bpe.encode_documents(docs, path).collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert [int.from_bytes(row.ids[i:i + 4], "little") for i in range(0, len(row.ids), 4)] == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_a_very_long_word_is_encoded_in_linear_time():
    path = word_bpe.tokenizer_path("word_bpe_49k.json")
    word = "abcdefghij" * 100_000
    start = time.process_time()
    found = word_bpe.WordEncoder(path).encode([word])[0]
    assert time.process_time() - start < 30
    assert found == Tokenizer.from_file(path).encode(word, add_special_tokens=False).ids


def test_pieces_cover_each_document_and_sequences_have_no_gaps(spark, docs):
    path, settings = word_bpe.tokenizer_path("byte_bpe_50k.json"), PackingSettings(capacity=16)
    library = Tokenizer.from_file(path)
    rows = pack_documents(docs, path, settings).collect()
    sizes, bins = Counter(), {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == sizes[r.doc_id] and (r.piece == 0 or r.length == 16)
        sizes[r.doc_id] += r.length
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sizes == {i: len(library.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(TEXTS)}
    for parts in bins.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 16
    assert len(bins) <= -(-sum(sizes.values()) // 16) + 1
    assert pack_documents(docs.limit(0), path, settings).count() == 0


def test_pieces_hold_the_ids_of_the_library(docs):
    tokenizer = word_bpe.tokenizer_path("byte_bpe_50k.json")
    library, settings = Tokenizer.from_file(tokenizer), PackingSettings(capacity=16)
    pieces = {(r.doc_id, r.start): (r.length, r.ids_crc32) for r in document_pieces(docs, tokenizer, settings).collect()}
    expected = {}
    for row in docs.select("doc_id", "text").collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids + [settings.end_id]
        edges = [0, *range((len(ids) - 1) % 16 + 1, len(ids) + 1, 16)]
        for a, b in zip(edges, edges[1:]):
            expected[row.doc_id, a] = (b - a, zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids[a:b])))
    assert pieces == expected


def test_a_cache_of_many_pieces_is_small():
    words = ["".join(chr(97 + int(digit)) for digit in str(i)) for i in range(100_000)]
    cache = PieceCache(lambda new: [[len(w), ord(w[0])] for w in new])
    encode_texts(cache, ["a b c"], False, {})  # makes the tables that all caches share
    texts = [" ".join(words[i:i + 10_000]) for i in range(0, len(words), 10_000)]
    tracemalloc.start()
    found = [i for ids in encode_texts(cache, [*texts, "a b"], False, {}) for i in ids.tolist()]
    assert found == [x for w in [*words, "a", "b"] for x in (len(w), ord(w[0]))]
    del found
    taken = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert cache.count >= len(words) and taken < 60 * len(words)


def test_a_full_cache_keeps_the_pieces_in_use():
    asked = []
    cache = PieceCache(lambda new: (asked.extend(new), [[len(w), ord(w[0])] for w in new])[1], most=50)
    for i in range(40):
        ids = encode_texts(cache, [f"often used {'x' * (i + 1)} " + " ".join("y" * (i * 9 + k + 1) for k in range(9))], False, {})[0]
        assert ids.tolist() == [5, ord("o"), 4, ord("u"), i + 1, ord("x"), *(n for k in range(9) for n in (i * 9 + k + 1, ord("y")))]
    assert asked.count("often") == asked.count("used") == 1


def test_languages_of_held_out_documents(spark, tables_dir):
    found = language_id.document_languages(spark, tables_dir).where("held_out")
    known = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang")
    right = found.join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_texts_without_letters_have_no_language(spark, docs):
    model = language_id.fit(docs)
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.predict(docs, model).collect()}
    assert found[0] == found[1] == found[2] == ("und", 0.0) and found[9][0] == "en"
    nothing = language_id.predict(docs, language_id.fit(docs.limit(0))).collect()
    assert {r.lang_pred for r in nothing} == {"und"}
    kept = language_id.with_language(spark, docs, "")
    assert kept.columns == docs.columns


def der(tag: int, body: bytes) -> bytes:
    return bytes([tag, 0x82]) + len(body).to_bytes(2) + body


# Made-up credentials: random-looking bytes in the structure of a key and of a signed token.
KEY = der(0x30, der(0x02, b"\0") + der(0x02, bytes(range(64))) + der(0x02, b"\1\0\1"))
TOKEN = ".".join(base64.urlsafe_b64encode(x).decode().rstrip("=") for x in (json.dumps({"alg": "none"}).encode(), b"{}", b"sig"))


def test_texts_are_sent_to_the_language_model_once(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "the cat sat on the mat", "en", 1) for i in range(8)], "doc_id long, text string, lang string, `a.b` int")
    seen, predict = [], language_id.predict
    monkeypatch.setattr(language_id, "predict", lambda rows, *args, **kw: seen.append(rows.schema) or predict(rows, *args, **kw))
    kept = language_id.with_language(spark, docs, "")
    assert seen[0].simpleString().count("text") == 1
    assert kept.columns == docs.columns and sorted(kept.collect()) == sorted(docs.collect())


@pytest.mark.parametrize("text, kinds", [
    ('API_KEY = "abcdef', ["assign"]), ("token: abc", []), ("ſecret=abcdef", []), ("AKIA" + "A" * 16, ["access"]), ("0f" * 12, ["hex"]),
    (base64.b64encode(KEY).decode(), ["key"]), (base64.b64encode(KEY[:-3]).decode(), []), (KEY.hex().upper(), ["hex", "hexkey"]),
    (TOKEN, ["jwt"]), (TOKEN.replace("eyJ", "eyK", 1), []),
    (f"-----BEGIN PRIVATE KEY-----\n{base64.b64encode(KEY).decode()}\n-----END PRIVATE KEY-----", ["pem", "key"])])
def test_secrets_need_the_right_structure(text, kinds):
    found = secrets.find_secrets(f"so é {text} is")
    assert [secrets.KINDS[k] for _, k, _ in found] == kinds
    assert (secrets.masked(f"so é {text} is", found) == "so é [secret] is") == bool(kinds)


def ssh_strings(*parts: bytes) -> bytes:
    return b"".join(len(p).to_bytes(4) + p for p in parts)


def lines_of(key: bytes, end: str) -> str:
    text = base64.b64encode(key).decode()
    return end.join(text[i:i + 64] for i in range(0, len(text), 64))


# Made up as well: a longer key, and one in the structure of OpenSSH.
LONG_KEY = der(0x30, der(0x02, b"\0") + der(0x02, bytes(range(256))) + der(0x02, b"\1\0\1"))
SSH_KEY = b"openssh-key-v1\0" + ssh_strings(b"none", b"none", b"") + (1).to_bytes(4) + ssh_strings(bytes(51), bytes(range(140)))


@pytest.mark.parametrize("key", [KEY, LONG_KEY, SSH_KEY])
@pytest.mark.parametrize("end", ["\n", "\r\n", "\\n", "\\r\\n", "\\\\n", '\\n"\n    "'])
def test_keys_are_found_over_line_ends(key, end):
    body = lines_of(key, end)
    pem = f"-----BEGIN PRIVATE KEY-----{end}{body}{end}-----END PRIVATE KEY-----"
    for text, kinds in ((pem, {"pem", "key"}), (pem.replace("/", "\\/"), {"pem", "key"}), (body, {"key"})):
        for before, after in (('{"k": "', '", "x": 1}'), (f"so{end}", f"{end}and so on")):
            found = secrets.find_secrets(before + text + after)
            assert {secrets.KINDS[k] for _, k, _ in found} == kinds
            assert secrets.masked(before + text + after, found) == before + "[secret]" + after
    cut = lines_of(key[:-9], end)
    assert key is SSH_KEY or not secrets.find_secrets(f"so{end}{cut}{end}")


# Made up: what begins each line looks like the start of a key that is longer than the text.
@pytest.mark.parametrize("begin", ["MIMP//8C" + "A" * 56, "MIIEowIBAAKCAQEA" + "A" * 48, "b3BlbnNzaC1rZXktdjEA" + "A" * 44, "30830fffff02" + "0" * 52])
def test_a_megabyte_of_key_starts_takes_seconds(begin):
    start = time.process_time()
    secrets.find_secrets(f"{begin}\n" * 16_000)
    assert time.process_time() - start < 10


def test_encrypted_keys_are_found():
    # Made up: a key encrypted by a password, and the same structure under another object id.
    method = lambda name: der(0x30, der(0x06, bytes.fromhex(name)) + der(0x30, b""))
    key, other = (der(0x30, method(n) + der(0x04, bytes(range(200)))) for n in ("2a864886f70d01050d", "2a864886f70d010101"))
    assert [secrets.KINDS[k] for _, k, _ in secrets.find_secrets(f"so {lines_of(key, chr(10))} is")] == ["key"]
    assert not secrets.find_secrets(f"so {lines_of(other, chr(10))} is")


def test_masking_keeps_rows_and_columns(spark, docs):
    found = secrets.without_secrets(spark, docs, "")
    assert found.columns == docs.columns
    # The long run of the letter a is a hex run.
    assert {r.doc_id: r.text for r in found.collect()} == {**dict(enumerate(TEXTS)), 6: "[secret]"}


URLS = [
    ("http://A.Net/x", "net/", "block"), ("http://a.example.net/en/1", "example.net/en/", "allow"), ("http://example.com/de/?q", "example.com/de/", "block"),
    ("http://net", None, "allow"), ("http://xnet/", None, "allow"), ("nothing", None, "allow"), (None, None, "allow"), ("http://b.org/fr/#t", "org/fr/", "allow"),
    ("http://" + "a." * 500_000 + "net/", "net/", "block"), ("http://net/" + "a/" * 500_000, "net/", "block"), ("http://net./", None, "allow")]


def test_the_longest_url_rule_decides(spark):
    pages = spark.createDataFrame([(i, u) for i, (u, _, _) in enumerate(URLS)], "page_id long, url string")
    assert {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages).select("page_id", "rule", "verdict").collect()} == {
        i: (rule, verdict) for i, (_, rule, verdict) in enumerate(URLS)}


def test_url_table(spark):
    pages = spark.createDataFrame([(1, "http://a.net/", "x"), (2, None, "x")], "page_id long, url string, host string")
    assert [tuple(r) for r in url_filter.judge_urls(pages).orderBy("page_id").collect()] == [
        (1, "a.net", "/", "net/", "block"), (2, "", "", None, "allow")]


def test_quality_counts_equal_plain_python(docs):
    for r in quality_rules.with_counts(docs).collect():
        text = TEXTS[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_the_cascade_keeps_what_no_rule_rejects(spark, docs):
    good = " ".join(f"word{i}" for i in range(60))
    rows = spark.createDataFrame([(1, good), (2, good + " ###" * 70), (3, "short"), (4, None)], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in quality_rules.judge_quality(rows).collect()} == {1: True, 2: False, 3: False, 4: False}
