"""Shared fixtures: one local Spark session, the test tables, and DuckDB views of them."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from stockfeed.schemas import TABLES
from stockfeed.session import local_session

SHOP_TABLES = ["branch_stock", "styles", "lookups", "barcodes", "remarks", "listed_styles",
               "web_export", "product_copy", "publish_log"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def tables_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    return folder


@pytest.fixture(scope="session")
def spark():
    session = local_session("stockfeed-tests", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="stockfeed-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SHOP_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def make_table(spark, name: str, rows: list[dict]):
    """A shop table from a few dicts; missing columns are NULL."""
    schema = TABLES[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
