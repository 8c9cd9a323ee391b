"""Source mixes, source audits and spelling variants against plain Python over small made-up tables."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import pandas as pd

from stockfeed.llm.source_divergence import AuditSettings, audit, skyband
from stockfeed.llm.source_mix import MixSettings, measured, mixed_documents, planned
from stockfeed.llm.spelling_variants import VariantSettings, corpus_words, variants

DOCS = "doc_id long, text string, source string, size string, plan string, key int"


def fair_targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, left, open_ = {}, sum(sizes.values()), set(names)
    while open_:
        rate = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * rate > most * sizes[s]}
        if not full:
            return targets | {s: weight[s] * rate for s in open_}
        for s in full:
            targets[s] = most * sizes[s]
            left -= targets[s]
        open_ -= full
    return targets


def test_each_source_gives_its_share(spark):
    dice = random.Random(1)
    rows = [(i, "\x85x " * dice.randrange(60), dice.choice(["b", "a", "é", "~", None, "z", "b", "b", "b"]), "s", "p", i)
            for i in range(400)]
    rows += [(None, None, "empty", None, None, None), (7, "", "a", None, None, None), (None, "one two\tthree", "tiny", None, None, None)]
    rows += [(8, "same text here", "b", None, None, None)] * 30
    docs = spark.createDataFrame(rows, DOCS)
    got = planned(measured(docs)).collect()
    sizes = defaultdict(int)
    for _, text, source, *_ in rows:
        sizes[source] += len((text or "").split(" ")) - 1 if text and "\x85" in text else len((text or "").split())
    targets, taken = fair_targets(sizes), Counter()
    for r in got:
        assert 0 <= r.taken <= 3 * r.size
        assert r.plan.source_size == sizes[r.doc.source] and abs(r.plan.target - targets[r.doc.source]) < 1e-6
        taken[r.doc.source] += r.taken
    assert len(got) == len(rows) and sum(r.size for r in got) == sum(sizes.values())
    assert all(-31 < taken[s] - targets[s] <= 1e-6 for s in targets)
    again = planned(measured(docs.repartition(5))).collect()
    assert Counter((r.doc, r.taken) for r in got) == Counter((r.doc, r.taken) for r in again)
    other = planned(measured(docs, MixSettings(seed=1)), MixSettings(seed=1)).collect()
    assert Counter((r.doc, r.taken) for r in got) != Counter((r.doc, r.taken) for r in other)

    mix = mixed_documents(docs)
    assert mix.columns == docs.columns
    words = Counter()
    for r in mix.collect():
        words[r.source] += sum(1 for w in r.text.replace("\x85", "_").split())
    assert words == +taken
    assert planned(measured(docs.limit(0))).count() == 0 and mixed_documents(docs.limit(0)).count() == 0


def plain_audit(rows: list[tuple], least_docs: int, ranks: int) -> set:
    terms = lambda t: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
    groups, langs, docs = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ((x or "" for x in r) for r in rows):
        found = Counter(terms(text))
        groups[lang, source] += found
        langs[lang] += found
        docs[lang].update(found.keys())
    result = set()
    for (lang, source), own in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        rate = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[t] for t in kept) + 2 * len(kept)) for t in kept}
        far = lambda p, q: (p - q) ** 2 // (p + q)
        p, q = rate(own), rate(langs[lang])
        pairs = [(-sum(far(p[t], r[t]) for t in kept), other) for (l, other), c in groups.items()
                 if l == lang and other != source for r in [rate(c)]]
        marks = [(-far(p[t], q[t]), t) for t in kept if own[t] and p[t] > q[t]]
        for part, found, most in (("pair", pairs, None), ("term", marks, ranks)):
            found.sort(key=lambda f: (f[0], f[1].encode()))
            result |= {(lang, source, part, item, -value, i + 1) for i, (value, item) in enumerate(found[:most])}
    return result


def test_audit_equals_plain_counts(spark):
    dice = random.Random(2)
    words = ["Straße", "ÉTÉ", "x", "I'm", "don_t", "￿", "\U0001f600", "a-b"] + [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(9) for j in range(9)]
    def text(source):
        start = sum(map(ord, source or "")) % 40
        return " ".join(words[min(len(words) - 1, start + int(dice.expovariate(0.08)))] for _ in range(dice.randrange(40)))
    rows = [(text(s), dice.choice(["en", "de", None, ""]), s) for s in dice.choices(["p", "q", "r", None, "ü"], k=500)]
    rows += [(None, "fr", "p"), ("rare", "fr", "q"), ("", "en", "empty"), ("1 2 3", "es", None)] + [("same same", "en", "p")] * 20
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, source string, term int, n int")
    got = [tuple(r) for r in audit(docs, AuditSettings(ranks=4)).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_audit(rows, 10, 4)
    assert audit(docs.limit(0)).count() == 0


def test_skyband_keeps_what_few_others_dominate():
    dice = random.Random(3)
    rows = [(f"t{i:04}", dice.randrange(1, 30), dice.randrange(1, 30)) for i in range(900)]
    got = set(skyband(pd.DataFrame(dice.sample(rows, 900), columns=["term", "n", "lang_n"]), 3)["term"])
    above = lambda r: sum(o is not r and o[0] < r[0] and o[1] >= r[1] and o[2] <= r[2] for o in rows)
    assert got == {r[0] for r in rows if above(r) < 3}


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[start:] == b[start + 1:] or a[start + 1:] == b[start + 1:])


def test_variants_equal_comparing_all_words(spark):
    dice = random.Random(4)
    words = {"".join(dice.choices("abcé", k=dice.randrange(6, 9))) for _ in range(400)}
    words |= {"a" * n for n in range(6, 30)} | {"x" * 5000 + t for t in ("", "y", "xz", "yy", "zz")}
    counts = {w: int(5 * 1.3 ** dice.randrange(30)) for w in words}
    rows = [(w, n, w, "p", 1) for w, n in counts.items()]
    got = {r.word: r for r in variants(spark.createDataFrame(rows, "word string, n long, other string, path string, id int")).collect()}
    assert set(got) == words
    forms = {}
    for w in words:
        near = [o for o in words if abs(len(o) - len(w)) < 2 and one_edit(w, o)]
        best = min(near, key=lambda o: (-counts[o], o), default=None)
        forms[w] = best if near and counts[best] >= 5 * counts[w] else None
        assert (got[w].n, got[w].n_near, got[w].form, got[w].form_n) == (counts[w], len(near), forms[w], counts.get(forms[w]))
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        assert got[w].root == root


def test_words_are_counted_with_known_slips(spark):
    # Texts made up for the test.
    texts = [(i, f"Étaient KÖNIGE-könige naïveté_{i} aujourd’hui straßen\xd7\xf7 日本letters " * 3) for i in range(300)]
    texts += [(None, "letters"), (None, "lEtters " * 9), (1, None), (2, ""), (3, "a1b2")]
    expected: Counter = Counter()
    for doc_id, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            expected[run if h % 7 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = dict(corpus_words(docs, VariantSettings(slip_rate=7)).collect())
    assert got == {w: n for w, n in expected.items() if len(w) >= 6 and n >= 5}
    assert variants(corpus_words(docs.limit(0))).count() == 0
