"""All stages of the corpus pipeline over a small made-up table with clashing column names."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from stockfeed.llm import storage
from stockfeed.llm.substring_dedup import without_repeats

EXTRA = {"row": 7, "word": 8, "marks": 9, "number": 10, "spans": 11}


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    dice = random.Random(8)
    words = {"en": "the river runs under old bridges and people walk along its banks every warm evening".split(),
             "de": "der alte Fluss zieht unter den Bruecken hindurch und viele Leute gehen abends am Ufer entlang".split()}
    text = lambda lang, n: " ".join(dice.choice(words[lang]) for _ in range(n))
    rows = [(i, text(lang, 120), lang, "s", 0) for i, lang in enumerate(["en", "de"] * 20)]
    passage = text("en", 70)
    secret = "token = abcdef123456"  # made up for the test
    rows += [(100, rows[0][1], "en", "s", 0), (101, f"{text('en', 90)} {passage}", "en", "s", 0),
             (102, f"{text('en', 90)} {passage}", "en", "s", 0), (103, f"{text('en', 60)} {secret}", "en", "s", 0),
             (104, None, None, None, None), (105, "12 34", "en", "s", 5)]
    docs = spark.createDataFrame([(*r, *EXTRA.values()) for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} int" for c in EXTRA))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found, left = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = corpus_pipeline.saved(stage(spark, found, str(tmp_path)), name)
        assert found.columns == docs.columns
        left[name] = {r.doc_id: r for r in found.collect()}
        assert all(r[c] == v for r in left[name].values() for c, v in EXTRA.items())
    clean = set(range(40))
    assert set(left["language"]) == clean | {100, 101, 102, 103}
    assert set(left["near_duplicates"]) == clean | {101, 102, 103}
    assert passage in left["repeated_passages"][101].text and passage not in left["repeated_passages"][102].text
    assert left["secrets"][103].text.endswith(" [secret]")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(left["secrets"])


def test_only_the_result_stays_of_a_step_with_intermediate_tables(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(storage, "work_path", lambda spark, *parts: str(tmp_path / parts[-1]))

    def total():
        part = storage.saved(spark.range(10).repartition(3, "id"), "part")
        return storage.saved_alone(lambda: storage.saved(part.where("id > 4"), "inner"), "outer").groupBy().sum("id")

    assert storage.saved_alone(total, "total").first()[0] == 35
    assert os.listdir(tmp_path) == ["total"]


def test_cutting_repeats_leaves_no_copies_of_words(spark, monkeypatch, tmp_path):
    folders = []
    monkeypatch.setattr(storage, "work_path", lambda spark, *parts: folders.append(tmp_path / f"{len(folders)}-{parts[-1]}") or str(folders[-1]))
    passage = " ".join(f"word{k}" for k in range(80))
    docs = spark.createDataFrame([(1, passage, 0), (2, f"{passage} more", 0)], "doc_id long, text string, n_chars long")
    left = without_repeats(spark, docs, str(tmp_path)).collect()
    assert {r.doc_id: r.text for r in left} == {1: passage, 2: "more"}
    assert {f.name.split("-")[1] for f in folders if f.exists()} == {"numbered", "shared_passages"}
