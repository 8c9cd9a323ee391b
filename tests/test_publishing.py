"""Published versions and folded stock sums: what stays, what goes, and what an interruption leaves."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import as_multiset, make_table
from stockfeed.operators.rollup import stock_sums
from stockfeed.plans.republish import feed_retention
from stockfeed.session import work_path
from stockfeed.sources.tables import Tables
from stockfeed.streaming.stock_sums import FoldedSums, folded_stock

BRANCHES = ("A", "G")


def log_rows(spark, days):
    rows = [{"row_no": i, "published_at": dt.datetime(2026, 2, day), "sku": sku, "qty": 1}
            for i, (day, sku) in enumerate((d, s) for d in days for s in ("AAAAAA001001", "AAAAAA001", None, "001"))]
    return make_table(spark, "publish_log", rows)


def test_retention_reads_back_what_it_keeps(spark, tables_dir):
    got = feed_retention(spark, tables_dir, keep=3).collect()
    assert Counter(r.state for r in got) == {"current": 1, "kept": 2, "removed": 5}
    assert all(r.readable_rows == (0 if r.state == "removed" else r.published_rows) for r in got)


def stock(spark, *rows):
    return make_table(spark, "branch_stock", [dict(zip(("REF", "COLOUR", "BRANCH", "Q11", "LY12"), r)) for r in rows])


def test_interrupted_batches_and_folds_count_once(spark, monkeypatch):
    root = work_path(spark, "sums")
    drops = [stock(spark, ("A1 ", "001", "A", n, None), ("A1", "001 ", "G ", 10, 1), (None, "001", "A", 5, None), ("A1", "001", "B", 99, 9))
             for n in range(1, 6)]
    sums = FoldedSums(spark, root, BRANCHES, fold_every=100)
    none = [None] * 12
    expected = lambda n: Counter({("A1", "001", 10 * n + n * (n + 1) // 2, *none, None, n, *none[1:], 2 * n): 1,
                                  (None, "001", 5 * n, *none, None, *none, n): 1})

    def held(store):
        with store.reading() as table:
            return as_multiset(table.collect())

    stop = lambda *_: (_ for _ in ()).throw(OSError("stopped"))
    assert sums.land(drops[0], 0) and sums.land(drops[1], 1) and not sums.land(drops[1], 1)
    with monkeypatch.context() as broken:
        broken.setattr(sums.files, "replace", stop)
        with pytest.raises(OSError):
            sums.land(drops[2], 2)
        with pytest.raises(OSError):
            sums.fold()
    assert held(sums) == expected(2)

    again = FoldedSums(spark, root, BRANCHES, fold_every=100)  # after a restart
    assert not again.land(drops[1], 1) and again.land(drops[2], 2)
    again.fold()
    assert held(again) == expected(3) and again.live().batches == []

    # A batch that lands while a fold writes, and a reader that started before it.
    again.land(drops[3], 3)
    with again.reading() as table:
        merged = again._sums
        def landing(paths):
            monkeypatch.undo()
            again.land(drops[4], 4)
            return merged(paths)
        monkeypatch.setattr(again, "_sums", landing)
        again.fold()
        assert len(again.live().batches) == 1
        assert as_multiset(table.collect()) == expected(4)
    assert held(again) == expected(5)
    with monkeypatch.context() as broken:  # stopped after the switch, before the removal
        broken.setattr(again.files, "remove", stop)
        with pytest.raises(OSError):
            again.fold()
    assert held(again) == expected(5)
    own = [again.live().folded, *again.live().batches]
    assert all(again.files.exists(path) for path in own)


def test_a_stream_of_drops_gives_the_sums_of_the_table(spark, tables_dir):
    table = Tables(spark, tables_dir).branch_stock
    source, root = work_path(spark, "drops"), work_path(spark, "stream")
    half = F.pmod(F.xxhash64("REF", "landed_at"), F.lit(2))
    table.where(half == 0).repartition(4).write.parquet(source)
    folded_stock(spark, source, root, BRANCHES, fold_every=2, max_files=1)
    table.where(half == 1).repartition(3).write.mode("append").parquet(source)
    got = folded_stock(spark, source, root, BRANCHES, fold_every=3, max_files=1)
    assert as_multiset(got.collect()) == as_multiset(stock_sums(table, BRANCHES).collect())
