"""Declared schemas of the input tables and of what the jobs produce.

Inputs are read with these schemas: a missing column fails the read instead of turning
into a column of NULLs, and every column is cast to its declared type.
"""

from __future__ import annotations

from pyspark.sql import types as T

from stockfeed.settings import SIZE_SLOTS

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
PRICE = T.DecimalType(10, 2)

# Input columns of the gross and reserved quantity per size slot: Q11..Q23, LY11..LY23.
GROSS_COLUMNS = [f"Q{10 + i}" for i in range(1, SIZE_SLOTS + 1)]
RESERVED_COLUMNS = [f"LY{10 + i}" for i in range(1, SIZE_SLOTS + 1)]

# Rolled-up columns: qty1..qty13 sum Q11..Q23, ly1..ly13 sum LY11..LY23.
QTY_COLUMNS = [f"qty{i}" for i in range(1, SIZE_SLOTS + 1)]
LY_COLUMNS = [f"ly{i}" for i in range(1, SIZE_SLOTS + 1)]


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BRANCH_STOCK = _struct(
    ("REF", S), ("COLOUR", S), ("BRANCH", S),
    *[(c, I) for c in GROSS_COLUMNS],
    *[(c, I) for c in RESERVED_COLUMNS],
    ("landed_at", T.TimestampNTZType()),
)

STYLES = _struct(
    ("REF", S), ("LASTDELV", T.DateType()), ("SELL", PRICE),
    ("REM", S), ("REM2", S), ("USER1", S),
)

LOOKUPS = _struct(("KEY", S), ("F1", S), ("F7", S))

BARCODES = _struct(("row_no", L), ("T2T_CODE", S), ("EAN_CODE", S))

REMARKS = _struct(("row_no", L), ("REM", S), ("Id", S), ("Name", S), ("Property", S))

LISTED_STYLES = _struct(("SKU", S))

WEB_EXPORT = _struct(
    ("export_id", L), ("line_no", I), ("fetched_at", T.TimestampNTZType()), ("line", S),
)

PRODUCT_COPY = _struct(
    ("T2TREF", S), ("TITLE", S), ("DESCRIPTION", S),
    *[(f"BULLET{n}", S) for n in range(1, 8)],
)

PUBLISH_LOG = _struct(
    ("row_no", L), ("published_at", T.TimestampNTZType()), ("sku", S), ("qty", L), ("is_in_stock", I),
    ("price", PRICE),
)

TABLES: dict[str, T.StructType] = {
    "branch_stock": BRANCH_STOCK,
    "styles": STYLES,
    "lookups": LOOKUPS,
    "barcodes": BARCODES,
    "remarks": REMARKS,
    "listed_styles": LISTED_STYLES,
    "web_export": WEB_EXPORT,
    "product_copy": PRODUCT_COPY,
    "publish_log": PUBLISH_LOG,
}

# Columns that identify one rolled-up style-colour group.
GROUP_KEY = ["new_style", "REF", "LASTDELV", "SELL", "REM", "REM2", "USER1"]

FEED_COLUMNS = ["sku", "qty", "is_in_stock", "sort_date", "ean", "price", "REM", "REM2", "season"]

FEED = _struct(
    ("sku", S), ("qty", L), ("is_in_stock", I), ("sort_date", S), ("ean", S),
    ("price", PRICE), ("REM", S), ("REM2", S), ("season", S),
)

FEED_HEADER = ",".join(FEED_COLUMNS)
