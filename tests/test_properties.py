"""Laws the jobs must keep, checked on the smallest tables."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import as_multiset
from stockfeed.operators.expand import emits_rows, feed_ready
from stockfeed.plans import audits, jobs, parts
from stockfeed.plans import feed as fp
from stockfeed.session import work_path
from stockfeed.settings import PARENT_SLOT, FeedSettings
from stockfeed.sources.tables import Tables
from stockfeed.streaming.feed_refresh import FeedRefresher
from stockfeed.streaming.whitelist_stream import WhitelistGrowth


def test_input_partitioning_does_not_change_the_feed(spark, tables_dir):
    t = Tables(spark, tables_dir)
    one = fp.stock_feed(t.replace(branch_stock=t.branch_stock.coalesce(1)))
    many = fp.stock_feed(t.replace(branch_stock=t.branch_stock.repartition(13)))
    assert as_multiset(one.collect()) == as_multiset(many.collect())


def test_corrected_feed_laws(spark, tables_dir):
    rows = fp.feed_rows(Tables(spark, tables_dir), FeedSettings().corrected(), carry=())
    got = rows.collect()
    assert all(r.qty >= 0 for r in got)
    assert all(r.sku for r in got)
    parents = {}
    for r in got:
        if r.slot == PARENT_SLOT:
            parents.setdefault((r.REF, r.sku, r.sort_date, r.price, r.REM, r.REM2, r.season), []).append(r)
    for r in got:
        if r.slot != PARENT_SLOT:
            assert r.sku[:-3] and r.sku[-3:].isdigit()
    sizes_in_stock = Counter((r.REF, r.sku[:-3], r.sort_date, r.price, r.REM, r.REM2, r.season)
                             for r in got if r.slot != PARENT_SLOT and r.is_in_stock == 1)
    for key, ps in parents.items():
        for p in ps:
            assert (p.is_in_stock == 1) == (sizes_in_stock[key] > 0)


def test_chunk_assignment_counts(spark, tables_dir):
    chunks = parts.chunk_assignment(spark, tables_dir, chunk_size=5).groupBy("chunk").count() \
        .orderBy("chunk").collect()
    assert [r.chunk for r in chunks] == list(range(len(chunks)))
    assert all(r["count"] == 5 for r in chunks[:-1])


def test_approx_distinct_within_five_percent(spark, tables_dir):
    approx = {r.export_id: r.approx_styles for r in audits.approx_distinct_web_styles(spark, tables_dir).collect()}
    codes = parts.web_style_codes(spark, tables_dir)
    exact = {r.export_id: r.n for r in codes.groupBy("export_id").agg(F.countDistinct("SKU").alias("n")).collect()}
    exact[None] = codes.select("SKU").distinct().count()
    for export_id, a in approx.items():
        e = exact.get(export_id, 0)
        assert abs(a - e) <= 0.05 * e


def test_feed_delta_is_the_multiset_difference(spark, tables_dir):
    cutoff = "2026-03-16 00:00:00"
    t = Tables(spark, tables_dir)
    at = F.lit(cutoff).cast("timestamp_ntz")
    before = t.replace(branch_stock=t.branch_stock.where(F.col("landed_at") < at),
                       web_export=t.web_export.where(F.col("fetched_at") < at))
    old = as_multiset(fp.stock_feed(before).collect())
    new = as_multiset(fp.stock_feed(t).collect())
    delta = audits.feed_delta(spark, tables_dir, cutoff).collect()
    added = as_multiset(r[:-1] for r in delta if r.change == "added")
    removed = as_multiset(r[:-1] for r in delta if r.change == "removed")
    assert added == new - old and removed == old - new


def _drops(tables_dir: str, name: str, folder, parts_n: int = 3) -> list:
    """Split one table into ``parts_n`` Parquet drops; returns (path, table) pairs."""
    table = pq.read_table(f"{tables_dir}/{name}.parquet")
    step = -(-table.num_rows // parts_n)
    return [(f"{folder}/{name}-{i}.parquet", table.slice(i * step, step)) for i in range(parts_n)]


def _land(drops) -> None:
    for path, table in drops:
        pq.write_table(table, path)


def test_streamed_feed_equals_batch_after_a_restart(spark, tables_dir, tmp_path):
    stock_dir, lines_dir = tmp_path / "stock", tmp_path / "lines"
    stock_dir.mkdir()
    lines_dir.mkdir()
    stock = _drops(tables_dir, "branch_stock", stock_dir)
    lines = _drops(tables_dir, "web_export", lines_dir)
    _land(stock[:2] + lines[:2])
    root = work_path(spark, "stream_feed")
    t = Tables(spark, tables_dir)
    first = FeedRefresher(spark, t, root)
    for q in first.start(str(stock_dir), str(lines_dir), max_files=1):
        q.awaitTermination()
    _land(stock[2:] + lines[2:])
    again = FeedRefresher(spark, t, root)
    for q in again.start(str(stock_dir), str(lines_dir), max_files=1):
        q.awaitTermination()
    assert as_multiset(again.feed().collect()) == as_multiset(fp.stock_feed(t).collect())


def test_streamed_whitelist_adds_each_style_once(spark, tables_dir, tmp_path):
    lines_dir = tmp_path / "lines"
    lines_dir.mkdir()
    drops = _drops(tables_dir, "web_export", lines_dir, parts_n=4)
    t = Tables(spark, tables_dir)
    root = work_path(spark, "stream_whitelist")
    for landed in [drops[:2], drops[2:]]:
        _land(landed)
        WhitelistGrowth(spark, root, t.listed_styles).start(str(lines_dir), max_files=1).awaitTermination()
    added = [r.SKU for r in WhitelistGrowth(spark, root, t.listed_styles).added().collect()]
    assert len(added) == len(set(added))
    assert sorted(added) == sorted(r.SKU for r in parts.new_styles(spark, tables_dir).collect())


def test_flagship_plan_stays_in_the_jvm(spark, tables_dir):
    plan = fp.stock_feed(Tables(spark, tables_dir))._jdf.queryExecution().executedPlan().toString()
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in plan
    groups = fp.rollup(Tables(spark, tables_dir), FeedSettings())
    assert groups.where(feed_ready(True) & emits_rows(True)).count() > 0


def test_published_feed_equals_lazy_feed(spark, tables_dir):
    published = jobs.stock_feed(spark, tables_dir)
    lazy = fp.stock_feed(Tables(spark, tables_dir))
    assert as_multiset(published.collect()) == as_multiset(lazy.collect())


def test_lenient_rollup_ignores_the_case_of_codes(spark, tables_dir):
    from stockfeed.operators.rollup import LENIENT
    t = Tables(spark, tables_dir)

    def recased(change, line):
        return t.replace(
            branch_stock=t.branch_stock.withColumns({c: change(c) for c in ("REF", "COLOUR", "BRANCH")}),
            styles=t.styles.withColumn("REF", change("REF")), lookups=t.lookups.withColumn("KEY", change("KEY")),
            listed_styles=t.listed_styles.withColumn("SKU", change("SKU")),
            web_export=t.web_export.withColumn("line", line("line")))

    groups = lambda tables: as_multiset(fp.rollup(tables, FeedSettings(), mode=LENIENT).collect())
    assert groups(t) == groups(recased(F.lower, F.lower)) == groups(recased(F.upper, F.upper))


def test_style_codes_scan_the_export_once_and_shuffle_no_text(spark, tables_dir):
    codes = parts.web_style_codes(spark, tables_dir)
    codes.collect()
    plan = codes._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan") == 1
    exchanged = [line for line in plan.splitlines() if "HashAggregate" in line or "Sort" in line]
    assert not any("line#" in line for line in exchanged)
