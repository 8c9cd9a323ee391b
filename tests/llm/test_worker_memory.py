"""How much memory the workers of corpus operators hold, and how much they get at once."""

from __future__ import annotations

import ctypes
from pathlib import Path

import pyarrow as pa
import pytest

from stockfeed.llm.jaccard_join import JoinSettings, similar_groups
from stockfeed.llm.storage import BATCH_SETTING, saved
from stockfeed.llm.text_arrays import slices


def resident_mb() -> float:
    return int(Path("/proc/self/statm").read_text().split()[1]) * 4096 / 1e6


@pytest.mark.skipif(not hasattr(ctypes.CDLL(None), "malloc_trim"), reason="the C library can't return memory")
def test_memory_freed_between_slices_is_returned():
    kept, before = [], resident_mb()
    for _ in slices(iter([pa.record_batch({"n": [1, 2]})]), rows=1):
        blocks = [b"x" * 50_000 + b"y" for _ in range(6000)]
        kept.append(b"x" * 50_000 + b"y")  # lies behind them, so the heap can't just end earlier
        del blocks
    assert resident_mb() - before < 100


def test_large_rows_reach_functions_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"rows": pa.array([len(batch)], pa.int64())})

    before = spark.conf.get(BATCH_SETTING)
    counts = spark.range(0, 100, 1, 1).mapInArrow(sizes, "rows long")
    assert [r["rows"] for r in saved(counts, "sizes").collect()] == [100]
    assert [r["rows"] for r in saved(counts, "sizes", batch_rows=40).collect()] == [40, 40, 20]
    assert spark.conf.get(BATCH_SETTING) == before


def test_groups_do_not_depend_on_the_batches(spark):
    texts = [" ".join(f"w{i % 7}x{k}" for k in range(60)) for i in range(40)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in similar_groups(rows, JoinSettings(batch_rows=3)).collect()}
    assert got == {i: i % 7 for i in range(40)}
