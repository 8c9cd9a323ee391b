"""Inputs that must fail instead of losing data, and writes that later runs must see."""

from __future__ import annotations

import struct

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import make_table
from stockfeed.plans import audits, jobs
from stockfeed.plans.feed import feed_rejects, group_id
from stockfeed.schemas import LY_COLUMNS, QTY_COLUMNS
from stockfeed.session import work_path
from stockfeed.sources.dbf import read_dbf
from stockfeed.sources.tables import conform
from stockfeed.streaming.whitelist_stream import WhitelistGrowth

STOCK = T.StructType([T.StructField("REF", T.StringType()), T.StructField("Q11", T.IntegerType())])


def dbf(path, quantities, declared=None):
    """Write a small dBASE III file of REF (6 characters) and Q11 (6 digits)."""
    records = b"".join(b" " + b"ABC123" + q.encode().rjust(6) for q in quantities)
    fields = b"".join(struct.pack("<11sc4xBB14x", n, k, 6, 0) for n, k in ((b"REF", b"C"), (b"Q11", b"N")))
    head = struct.pack("<BBBBIHH20x", 3, 126, 1, 10, declared or len(quantities), 32 + len(fields) + 1, 13)
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(head + fields + b"\r" + records)


def test_whole_decimals_are_read_and_other_text_is_null(spark, tmp_path):
    dbf(tmp_path / "a" / "stock.dbf", ["3.00", "7", "", "x"])
    dbf(tmp_path / "b" / "stock.dbf", ["9"])
    got = read_dbf(spark, f"{tmp_path}/*/stock.dbf", STOCK).collect()
    assert sorted((r.file, r.row_no, r.Q11) for r in got if r.Q11) == [
        ("stock.dbf", 1, 3), ("stock.dbf", 1, 9), ("stock.dbf", 2, 7)]
    assert len(got) == 5


def test_numbers_are_read_in_every_form(spark, tmp_path):
    forms = {"12": 12, "-7": -7, "-0": 0, "007": 7, "999999": 999999, "+5": 5, "4     ": 4, "-8  ": -8, "6.0": 6,
             "1e2": 100, "-": None, "1-2": None, "- 3": None, "1 2": None, "--1": None, "": None}
    dbf(tmp_path / "a" / "stock.dbf", list(forms))
    got = {r.row_no: r.Q11 for r in read_dbf(spark, f"{tmp_path}/a", STOCK).collect()}
    assert [got[i + 1] for i in range(len(forms))] == list(forms.values())
    # Casts of every number of a wide table cost more than all else.
    assert "cast" not in read_dbf(spark, f"{tmp_path}/a", STOCK)._jdf.queryExecution().optimizedPlan().toString().split("MapInArrow")[0]


@pytest.mark.parametrize("quantities, declared, message", [(["2.5"], None, "whole numbers"), (["1"], 3, "cut short")])
def test_fractions_and_short_files_fail(spark, tmp_path, quantities, declared, message):
    dbf(tmp_path / "a" / "stock.dbf", quantities, declared)
    with pytest.raises(Exception, match=message):
        read_dbf(spark, f"{tmp_path}/a", STOCK).collect()


def test_a_table_with_fractions_fails(spark):
    rows = spark.createDataFrame([("ABC123", 2.0)], "REF string, Q11 double")
    assert conform(rows, STOCK).first().Q11 == 2
    with pytest.raises(Exception, match="whole numbers"):
        conform(rows.withColumn("Q11", F.lit(2.5)), STOCK).collect()


def test_a_streamed_drop_without_a_declared_column_fails(spark, tmp_path):
    source = f"{tmp_path}/landed drops"
    lines = make_table(spark, "web_export", [{"export_id": 1, "line_no": 0, "line": "a\tNEW001-001"}])
    lines.write.parquet(f"{source}/whole")  # its fetch time is NULL, which is no fault
    growth = WhitelistGrowth(spark, work_path(spark, "drops"), make_table(spark, "listed_styles", []))
    growth.start(f"{source}/*").awaitTermination()
    lines.drop("line").write.parquet(f"{source}/partial")
    with pytest.raises(Exception, match="lacks column.*line"):
        growth.start(f"{source}/*").awaitTermination()


def test_groups_that_differ_in_which_remark_is_missing_stay_apart(spark):
    schema = "new_style string, REF string, LASTDELV date, SELL decimal(10,2), REM string, REM2 string, USER1 string"
    rows = spark.createDataFrame([("A", "A", None, None, "1", None, "S"), ("A", "A", None, None, None, "1", "S")], schema)
    assert rows.select(group_id()).distinct().count() == 2


def test_corrected_rejects_hold_groups_without_parent_and_sizes(spark):
    sizes = [*QTY_COLUMNS, *LY_COLUMNS]
    groups = spark.sql("SELECT cast(null as string) new_style, 'A' REF, date'2026-01-01' LASTDELV, 1.0 SELL, '' REM, '' REM2, '' USER1, "
                       + ", ".join(f"cast(null as bigint) {c}" for c in sizes))
    assert [r.reason for r in feed_rejects(groups, legacy=False).collect()] == ["no_parent_sku"]


def test_the_total_of_distinct_styles_is_there_without_any_code(spark, tmp_path):
    import datetime as dt
    lines = make_table(spark, "web_export", [{"export_id": 1, "line_no": 0, "fetched_at": dt.datetime(2026, 2, 2), "line": "name"}])
    lines.write.parquet(f"{tmp_path}/web_export.parquet")
    got = {r.export_id: r.approx_styles for r in audits.approx_distinct_web_styles(spark, str(tmp_path)).collect()}
    assert got == {None: 0.0, 1: 0.0}


def test_rejected_export_lines_are_written(spark, tables_dir):
    assert "web_export_rejects" in jobs.web_export_rejects(spark, tables_dir).inputFiles()[0]


def test_a_price_is_compared_with_the_latest_version_that_has_one(spark, tmp_path):
    import datetime as dt
    from decimal import Decimal
    day = lambda d: dt.datetime(2026, 2, d)
    log = [(1, "AAAAAA001", "10"), (2, "AAAAAA001", None), (3, "AAAAAA002", "12"), (3, "AAAAAA001", "10"), (3, "001", "9"),
           (4, "AAAAAA001", "10"), (4, "AAAAAA002", "12"), (4, None, "1")]
    rows = [{"row_no": i, "published_at": day(d), "sku": sku, "price": p and Decimal(p)} for i, (d, sku, p) in enumerate(log)]
    make_table(spark, "publish_log", rows).write.parquet(f"{tmp_path}/publish_log.parquet")
    assert [tuple(r) for r in audits.feed_price_changes(spark, str(tmp_path)).collect()] == [
        ("AAAAAA", day(3), day(1), [Decimal(10)], [Decimal(10), Decimal(12)])]
