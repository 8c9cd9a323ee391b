"""Stock cover and restocking, worked by hand over small made-up tables."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import functions as F

from conftest import make_table
from stockfeed.plans import feed as fp
from stockfeed.plans.replenishment import restock_candidates, sales_rates
from stockfeed.settings import FeedSettings
from stockfeed.sources.tables import Tables

SHOE, BOOT, HAT = "AAAAAA001001", "AAAAAA001002", "AAAAAA001003"


def test_rates_count_only_time_in_stock(spark):
    at = lambda day, hour=0: dt.datetime(2026, 3, day, hour)
    log = [(at(1), SHOE, 10), (at(3), SHOE, 4), (at(3), SHOE, 3), (at(3), SHOE, None), (at(5), SHOE, -2), (at(9), SHOE, 8), (at(9, 12), SHOE, 6),
           (at(1), BOOT, 5), (at(3), BOOT, None), (at(5), BOOT, 7),  # only delivered
           (at(1), HAT, 2), (at(5), HAT, 0),  # sold out
           (at(1), "AAAAAA001", 3), (at(3), "AAAAAA001", 1), (at(1), "001", 3), (at(3), "001", 1), (at(1), None, 3), (at(3), None, 1),
           (at(1), "AAAAAA001009", 4), (at(1), "AAAAAA001009", 2), (at(1), "AAAAAA001008", None), (at(3), "AAAAAA001008", None)]
    rows = [{"row_no": i, "published_at": when, "sku": sku, "qty": qty} for i, (when, sku, qty) in enumerate(log + log[:4])]
    got = {r.sku: tuple(r)[1:] for r in sales_rates(make_table(spark, "publish_log", rows)).collect()}
    # The shoe sells 6, 4 and 2 in 2 + 2 + 0.5 days with stock; the four days at zero don't count.
    assert got == {SHOE: (at(9, 12), 6, 12, 4.5, 6 * 4.5 / 12), BOOT: (at(5), 7, 0, 4.0, None), HAT: (at(5), 0, 2, 4.0, 0.0)}


def write_shop(spark, folder, stock):
    tables = {
        "branch_stock": [dict(zip(("REF", "COLOUR", "BRANCH", "Q11", "LY11", "Q12", "LY12"), r)) for r in stock],
        "styles": [{"REF": "AAAAAA", "LASTDELV": dt.date(2026, 1, 1), "REM": "1"}, {"REF": "AAAAAA", "LASTDELV": dt.date(2026, 1, 1), "REM": "1"},
                   {"REF": "AAAAAA", "LASTDELV": dt.date(2026, 2, 1)}, {"REF": "BBBBBB"}],
        "lookups": [{"KEY": "COL001", "F7": "R01"}, {"KEY": "COL001 ", "F7": "R01"}, {"KEY": "COL002", "F7": "R01"}, {"KEY": "COL003"}],
        "listed_styles": [{"SKU": "AAAAAA"}, {"SKU": "AAAAAA "}, {"SKU": "BBBBBB"}],
        "barcodes": [], "remarks": [], "web_export": []}
    for name, rows in tables.items():
        make_table(spark, name, rows).write.parquet(f"{folder}/{name}.parquet")


def test_other_branches_fill_sold_out_sizes(spark, tmp_path):
    write_shop(spark, tmp_path, [
        ("AAAAAA", "001", "A", 2, 2, 5, None),               # size 1 is sold out, size 2 is not
        ("AAAAAA", "001", " b ", 3, None, 9, None), ("AAAAAA", "001", "B", 3, None, None, None),
        ("AAAAAA ", "002", "B", 4, 6, None, None),            # another colour of the same group
        ("AAAAAA", "001", "C", 1, 1, 1, None), ("AAAAAA", "001", "D", -4, None, None, None),
        ("AAAAAA", "001", None, 7, None, None, None), ("AAAAAA", "001", "  ", 7, None, None, None), ("AAAAAA", "001", "g", 7, None, None, None),
        ("AAAAAA", "003", "B", 7, None, None, None), ("AAAAAA", "009", "B", 7, None, None, None), (None, "001", "B", 7, None, None, None),
        ("BBBBBB", "001", "A", 0, None, None, None), ("BBBBBB", "001", "B", 7, None, None, None)])  # has no delivery date
    assert [tuple(r) for r in restock_candidates(spark, str(tmp_path)).collect()] == [("AAAAAAR01001", "B", 4)]


def test_units_are_what_the_feed_would_show_for_the_branch_alone(spark, tables_dir):
    tables, settings = Tables(spark, tables_dir), FeedSettings().corrected()
    got = {(r.sku, r.branch): r.units for r in restock_candidates(spark, tables_dir).collect()}
    feed = fp.stock_feed(tables, settings).where(F.length("sku") == 12)
    sold_out = {r.sku for r in feed.groupBy("sku").agg(F.max("is_in_stock").alias("s")).where("s = 0").collect()}
    branch = sorted({b for _, b in got})[0]
    one = tables.replace(branch_stock=tables.branch_stock.withColumn("BRANCH", F.upper(F.trim("BRANCH"))))
    alone = fp.stock_feed(one, replace(settings, branches=(branch,))).where("qty > 0").select("sku", "qty").distinct()
    assert {s: n for (s, b), n in got.items() if b == branch} == {r.sku: r.qty for r in alone.collect() if r.sku in sold_out}
