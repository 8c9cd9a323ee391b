"""Searches, joins and threads against brute force over small made-up tables."""

from __future__ import annotations

import random

import numpy as np

from stockfeed.llm.chat_format import link_quotations
from stockfeed.llm.components import components
from stockfeed.llm.jaccard_join import (JoinSettings, _not_ruled_out, signatures, similar_groups,
                                        without_near_duplicates)
from stockfeed.llm.substring_dedup import chain, shared_passages, without_repeats
from stockfeed.llm.topk_search import SearchSettings, scaled, top_k


def test_top_k_equals_brute_force_with_ties(spark):
    dice = random.Random(1)
    vectors = [(i, [float(dice.randint(-3, 3)) for _ in range(6)]) for i in range(300)]
    rows = vectors + [(900, None), (901, [1.0, None]), (902, [float("nan")]), (903, [float("inf")])]
    table = scaled(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 1)
    got = top_k(table.where("vec_id < 12"), table, SearchSettings(k=5, block_rows=100, query_rows=5)).collect()
    matrix = np.array([v for _, v in vectors], int)
    for q in range(12):
        scores = matrix @ matrix[q]
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != q)[:5]
        assert sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q) == [
            (k + 1, i, -s) for k, (s, i) in enumerate(best)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(100, i) for i in range(101, 110)] + [(200, 200)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(1, 21), 1), **dict.fromkeys(range(100, 110), 100)}


def edited(words: list[str], changes: int, dice: random.Random) -> str:
    words = words.copy()
    for i in dice.sample(range(len(words)), changes):
        words[i] = f"new{dice.random()}"
    return " ".join(words)


def test_near_copies_equal_brute_force(spark):
    dice = random.Random(2)
    bases = [[f"w{dice.randrange(400)}" for _ in range(120)] for _ in range(6)]
    texts = [edited(dice.choice(bases), dice.choice([0, 1, 2, 3, 4, 6]), dice) for _ in range(160)]
    texts += [None, "", " ", "one two", "ONE  two", "one"]
    settings = JoinSettings(common_docs=5, region_rows=4)
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 4]) for i in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} if w else set())
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    named = rows.selectExpr("*", "text as word", "doc_id as marks", "1 as n")  # names the join uses itself
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(named, settings).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in range(len(texts))}
    assert similar_groups(rows.limit(0)).count() == 0
    assert without_near_duplicates(spark, rows, "").columns == rows.columns


def test_sketches_of_large_sets_rule_out_unlike_ones_only(spark):
    def text(first: int, last: int) -> str:
        return " ".join(f"w{i}" for i in range(first, last))

    # Half of the n-grams of 1 and 2 are shared. 3 and 4 are similar, with sketches of unlike lengths.
    texts = {1: text(0, 9000), 2: text(3000, 12000), 3: text(0, 2000), 4: text(0, 2100)}
    signed = signatures(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), JoinSettings()).cache()
    size = {r["doc_id"]: r["n_shingles"] for r in signed.collect()}
    pairs = spark.createDataFrame([(a, b, size[a], size[b]) for a, b in ((1, 2), (3, 4), (1, 3))], "a long, b long, n long, m long")
    assert [tuple(r)[:2] for r in _not_ruled_out(pairs, signed, JoinSettings()).collect()] == [(3, 4)]


def test_missing_and_repeated_ids_lose_no_document_and_keep_no_copy(spark):
    dice = random.Random(4)
    a, b, c, d, shared = (" ".join(f"y{dice.randrange(10**6)}" for _ in range(90)) for _ in range(5))
    rows = spark.createDataFrame([(None, a), (None, b), (1, c), (1, c), (2, d), (2, "short"), (None, d), (None, None)],
                                 "doc_id long, text string")
    left = without_near_duplicates(spark, rows, "").collect()
    assert sorted(map(str, map(tuple, left))) == sorted(map(str, [(None, a), (None, b), (1, c), (2, d), (2, "short"), (None, None)]))
    rows = spark.createDataFrame([(1, f"{a} {shared}"), (3, f"{shared} {b}"), (3, c), (None, f"{d} {shared}")], "doc_id long, text string")
    left = [(r.doc_id, r.text.strip()) for r in without_repeats(spark, rows, "").collect()]
    assert sorted(left, key=str) == sorted([(1, f"{a} {shared}"), (3, b), (3, c), (None, d)], key=str)


def test_matches_chain_in_order():
    own, other = np.array([0, 10, 20, 300, 310]), np.array([5, 15, 25, 2, 12])
    assert sorted(chain(own, other, 0.03)) == [[0, 1, 2], [3, 4]]


def test_repeated_passages_are_found_and_cut(spark):
    dice = random.Random(3)
    text = lambda n: [f"x{dice.randrange(10**6)}" for _ in range(n)]
    passage, tail = text(80), text(30)
    first, second = text(40) + passage, text(90) + passage + tail
    third = " ".join(text(20)) + " " + edited(passage, 3, dice)
    rows = spark.createDataFrame([(1, " ".join(first)), (2, " ".join(second)), (3, third), (4, " ".join(text(200))),
                                  (5, None), (6, ""), (7, " ".join(first))], "doc_id long, text string")
    found = {r.doc_id: r for r in shared_passages(rows).collect()}
    assert set(found) == {2, 3, 7} and {r.copy_of for r in found.values()} == {1}
    assert (found[2].start, found[2].end, found[2].copy_start, found[2].copy_end, found[2].identity) == (90, 170, 40, 120, 1.0)
    left = {r.doc_id: r.text for r in without_repeats(spark, rows, "").collect()}
    assert left[2].split() == second[:90] + tail and left[1].split() == first and left[5] is None and 7 not in left
    assert shared_passages(rows.limit(0)).count() == 0


def test_every_copy_of_an_earlier_passage_is_found(spark):
    dice = random.Random(5)
    text = lambda n: " ".join(f"z{dice.randrange(10**6)}" for _ in range(n))
    passage = text(60)
    rows = [(1, f"{text(30)} {passage}"), (2, " ".join([text(20), passage, text(15), passage, text(10), passage]))]
    found = shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.start, r.end, r.copy_of, r.copy_start, r.copy_end) for r in found) == [
        (2, start, start + 60, 1, 30, 90) for start in (20, 95, 165)]


def test_a_passage_whose_parts_come_first_elsewhere_is_found(spark):
    dice = random.Random(6)
    text = lambda n: " ".join(f"v{dice.randrange(10**6)}" for _ in range(n))
    passage = text(60).split()
    part = lambda a, b: " ".join([text(40), *passage[a:b], text(40)])
    rows = [(1, part(0, 35)), (2, part(25, 60)), (3, part(0, 60)), (4, part(0, 60)), (5, part(20, 40)), (6, part(0, 50))]
    found = shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.start, r.end, r.copy_of, r.copy_start, r.copy_end) for r in found) == [
        (4, 40, 100, 3, 40, 100), (6, 40, 90, 3, 40, 90)]


def test_exact_repeats_of_fifty_words_equal_brute_force(spark):
    dice = random.Random(7)
    source = [f"u{dice.randrange(10**6)}" for _ in range(400)]
    texts = []
    for _ in range(80):  # pieces of one source, many too short to count, between fresh words
        words = []
        for _ in range(dice.randint(1, 4)):
            start = dice.randrange(340)
            words += source[start:start + dice.randint(10, 60)] + [f"n{dice.random()}" for _ in range(60)]
        texts.append(words)
    expected, seen = set(), set()
    for i, words in enumerate(texts):
        runs = {tuple(words[k:k + 50]): k for k in range(len(words) - 49)}
        expected |= {(i, k) for run, k in runs.items() if run in seen}
        seen |= set(runs)
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    covered = {(r.doc_id, k) for r in shared_passages(rows).collect() for k in range(r.start, r.end)}
    missed = [(i, k) for i, k in expected if not {(i, k + j) for j in range(50)} <= covered]
    assert expected and not missed


def test_quoted_replies_become_threads(spark):
    # Made-up chat turns.
    turns = [(1, 0, "user", "How are you?"), (1, 1, "user", "Other topic"), (1, 2, "bot", "> how are  you\nFine"),
             (1, 3, "user", ">> How are you?\n> Fine\nGood"), (1, 4, None, None), (None, 5, "user", "> Fine\nx"), (2, 6, "bot", "> Fine\nlost")]
    got = {r.turn: r for r in link_quotations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert {t: (r.thread, r.reply_to, r.text) for t, r in got.items()} == {
        0: (0, None, "How are you?"), 1: (1, None, "Other topic"), 2: (0, 0, "Fine"), 3: (0, 2, "Good"),
        4: (4, None, None), 5: (5, None, "x"), 6: (6, None, "lost")}
    assert got[3].quoted_turns == [2, 0]


def test_every_message_quoted_in_turn_is_found(spark):
    # Made-up chat turns.
    turns = [(1, 0, "a", "Is it red?"), (1, 1, "b", "Is it large?\nOr small?"), (1, 2, "a", "Who asks?"),
             (1, 3, "c", "> Is it red?\nYes.\n> Is it large?\n> Or small?\nNo.\n> Who asks?\nMe."),
             (1, 4, "a", "> Yes.\n>> Who asks?\n> No.\n> Me.\nGood.")]
    got = {r.turn: r for r in link_quotations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert (got[3].quoted_turns, got[3].reply_to, got[3].text) == ([0, 1, 2], 0, "Yes.\nNo.\nMe.")
    assert (got[4].quoted_turns, got[4].reply_to, got[4].text) == ([3, 2], 3, "Good.")


def test_a_quote_links_to_the_nearest_earlier_message(spark):
    # Made-up chat turns.
    turns = [(1, 0, "a", "Thanks!"), (1, 1, "b", "Sure."), (1, 2, "a", "Thanks!"), (1, 3, "b", "> Thanks!\nWelcome."),
             (1, 4, "a", "Thanks!"), (1, 3000, "b", "> thanks\nAgain."), (1, 3001, "b", "> Later\nNo."), (1, 3002, "b", "Later"), (1, None, "a", "> Sure.\nx")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.turn: (r.thread, r.reply_to) for r in link_quotations(rows).collect()}
    assert got == {0: (0, None), 1: (1, None), 2: (2, None), 3: (2, 2), 4: (4, None), 3000: (4, 4), 3001: (3001, None), 3002: (3002, None), None: (None, None)}
