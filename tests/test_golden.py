"""A hand-worked case: every legacy quirk of the feed on a handful of rows.

The rows are made up for the test; the expected lines were worked out by hand from the
feed's rules.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import make_table
from stockfeed.functions.text import feed_line, price_text
from stockfeed.operators.listing import new_styles, web_style_codes
from stockfeed.plans import feed as fp
from stockfeed.schemas import FEED_COLUMNS
from stockfeed.settings import FeedSettings
from stockfeed.sources.tables import Tables

D = Decimal
T0 = dt.datetime(2026, 2, 2, 9, 0)

STOCK = [
    dict(REF="100001", COLOUR="001", BRANCH="A", Q11=3, Q12=2, Q13=1, Q14=-2, Q23=7, LY11=1, LY12=2, LY13=4, LY14=1),
    dict(REF="100001", COLOUR="002", BRANCH="G", Q11=2),
    dict(REF="100001", COLOUR="001", BRANCH="B", Q11=50),
    dict(REF="100002", COLOUR="003", BRANCH="A", Q11=2, LY11=2),
    dict(REF="100002", COLOUR="009", BRANCH="A", Q11=8),
    dict(REF="100003", COLOUR="001", BRANCH="A"),
    dict(REF="100003", COLOUR="004", BRANCH="G", Q11=4),
    dict(REF="100004", COLOUR="001", BRANCH="A", Q11=9),
]
STYLES = [
    dict(REF="100001", LASTDELV=dt.date(2016, 2, 29), SELL=D("49.99"), REM="1", REM2="2", USER1="s19"),
    dict(REF="100002", LASTDELV=dt.date(2018, 9, 1), SELL=D("30.00"), REM="9", USER1="W18"),
    dict(REF="100003", LASTDELV=dt.date(2018, 10, 5), SELL=D("12.50"), REM2="1"),
    dict(REF="100004", LASTDELV=dt.date(2018, 1, 1), SELL=D("20.00"), REM="1", REM2="1", USER1="S19"),
]
LOOKUPS = [
    dict(KEY="COL001", F1="Black", F7="010"), dict(KEY="COL002", F1="Charcoal", F7="010"),
    dict(KEY="COL003", F1="Tan", F7="020"), dict(KEY="COL004", F1="Unmapped"),
    dict(KEY="SIZ001", F1="Small", F7="999"),
]
BARCODES = [
    dict(row_no=1, T2T_CODE="100001010001", EAN_CODE="5000000000099\r\n"),
    dict(row_no=2, T2T_CODE="100001010001", EAN_CODE="5000000000011"),
    dict(row_no=3, T2T_CODE="100001010002"),
    dict(row_no=4, T2T_CODE="100002020001", EAN_CODE="5000000000028"),
]
REMARKS = [
    dict(row_no=1, REM="REM1", Id="1", Name="Leather", Property="material"),
    dict(row_no=2, REM="REM1", Id="2", Name="Suede", Property="material"),
    dict(row_no=3, REM="REM2", Id="1", Name="Wide", Property="fit"),
    dict(row_no=4, REM="REM2", Id="2", Name="Narrow", Property="fit"),
]
EXPORT_LINES = ["name\tsku", "boot\t100001010001", "boot\t100001010002", "shoe\t100002020",
                "sock\t100004", "hat\t100005010"]

EXPECTED_LINES = [
    '"100001010001","4","1","2017/02/28","5000000000099","49.99","Leather","Suede","s19"',
    '"100001010002","0","0","2017/02/28","","49.99","Leather","Suede","s19"',
    '"100001010003","-3","1","2017/02/28","","49.99","Leather","Suede","s19"',
    '"100001010004","0","0","2017/02/28","","49.99","Leather","Suede","s19"',
    '"100001010013","7","1","2017/02/28","","49.99","Leather","Suede","s19"',
    '"100001010","0","1","2017/02/28","","49.99","Leather","Suede","s19"',
    '"100002020001","0","0","2018/09/01","5000000000028","30","","","W18"',
    '"100002020","0","1","2018/09/01","","30","","","W18"',
    '"","0","0","2018/10/05","","12.5","","Leather",""',
    '"001","4","1","2018/10/05","","12.5","","Leather",""',
]


@pytest.fixture()
def shop(spark):
    export = [dict(export_id=1, line_no=i, fetched_at=T0, line=text) for i, text in enumerate(EXPORT_LINES)]
    return Tables(spark, frames={
        "branch_stock": make_table(spark, "branch_stock", [{**r, "landed_at": T0} for r in STOCK]),
        "styles": make_table(spark, "styles", STYLES),
        "lookups": make_table(spark, "lookups", LOOKUPS),
        "barcodes": make_table(spark, "barcodes", BARCODES),
        "remarks": make_table(spark, "remarks", REMARKS),
        "listed_styles": make_table(spark, "listed_styles", [dict(SKU="100003")]),
        "web_export": make_table(spark, "web_export", export),
    })


def _lines(feed):
    texts = [price_text(F.col(c)) if c == "price" else F.col(c) for c in FEED_COLUMNS]
    return sorted(r[0] for r in feed.select(feed_line(texts)).collect())


def test_export_styles_follow_the_legacy_reader(shop):
    codes = web_style_codes(shop.web_export)
    assert sorted(r.SKU for r in codes.collect()) == ["100001", "100001", "100002"]
    assert sorted(r.SKU for r in new_styles(codes, shop.listed_styles).collect()) == ["100001", "100002"]


def test_legacy_feed_lines(shop):
    assert _lines(fp.stock_feed(shop, FeedSettings())) == sorted(EXPECTED_LINES)


def test_corrected_feed_fixes_the_quirks(shop):
    feed = fp.stock_feed(shop, FeedSettings().corrected()).collect()
    by_sku = {r.sku: r for r in feed}
    assert min(r.qty for r in feed) >= 0
    assert all(r.sku for r in feed)
    assert by_sku["100001010003"].qty == 0 and by_sku["100001010003"].is_in_stock == 0
    assert by_sku["100001010001"].REM2 == "Narrow"
    assert by_sku["100002020"].is_in_stock == 0
    assert "001" not in by_sku
