"""File sources on small files the tests write themselves."""

from __future__ import annotations

import struct

import pytest

from stockfeed.sources.dbf import MissingFieldError, read_dbf
from stockfeed.sources.product_copy import load_product_copy
from stockfeed.sources.statements import reporting_dates, parameterised_query
from stockfeed.sources.web_text import scan_export_files
from pyspark.sql import types as T

import datetime as dt


def _dbf(path, fields, records):
    """A dBASE III file; records are (deleted, [values as text])."""
    record_len = 1 + sum(n for _, _, n in fields)
    head = struct.pack("<BBBBIHH20x", 3, 126, 1, 1, len(records), 32 + 32 * len(fields) + 1, record_len)
    for name, kind, n in fields:
        head += struct.pack("<11sc4xBB14x", name.encode(), kind.encode(), n, 0)
    body = b"".join((b"*" if deleted else b" ") + b"".join(
        v.encode("latin-1").ljust(n) if kind == "C" else v.encode("latin-1").rjust(n)
        for v, (_, kind, n) in zip(values, fields)) for deleted, values in records)
    path.write_bytes(head + b"\r" + body + b"\x1a")


SCHEMA = T.StructType([T.StructField("REF", T.StringType()), T.StructField("Q11", T.IntegerType())])


def test_dbf_records_deleted_blank_and_bad_numbers(spark, tmp_path):
    fields = [("REF", "C", 8), ("NOTE", "C", 6), ("Q11", "N", 5)]
    _dbf(tmp_path / "a.dbf", fields, [
        (False, ["100001", "café", "3"]),
        (True, ["GONE", "", "1"]),
        (False, ["", "", ""]),
        (False, ["100002  ", "", "x1"]),
        (False, ["100003", "", "-7"]),
    ])
    _dbf(tmp_path / "empty.dbf", fields, [])
    rows = sorted(read_dbf(spark, str(tmp_path), SCHEMA).collect(), key=lambda r: (r.file, r.row_no))
    assert [(r.file, r.row_no, r.REF, r.Q11) for r in rows] == [
        ("a.dbf", 1, "100001", 3), ("a.dbf", 3, None, None), ("a.dbf", 4, "100002", None),
        ("a.dbf", 5, "100003", -7)]


def test_several_tasks_share_a_dbf_file(spark, tmp_path):
    folder = tmp_path / "two words"
    folder.mkdir()
    _dbf(folder / "big.dbf", [("Q11", "N", 5), ("REF", "C", 8)], [(i % 5 == 0, [str(i), f"é{i}"]) for i in range(100)])
    rows = read_dbf(spark, str(folder), SCHEMA, range_bytes=14 * 7)
    assert rows.rdd.getNumPartitions() == 15
    assert sorted(tuple(r)[1:] for r in rows.collect()) == [(i + 1, f"é{i}", i) for i in range(100) if i % 5]


def test_dbf_missing_field_fails(spark, tmp_path):
    _dbf(tmp_path / "b.dbf", [("REF", "C", 8)], [(False, ["1"])])
    with pytest.raises(MissingFieldError):
        read_dbf(spark, str(tmp_path), SCHEMA)


def test_export_scan_is_the_same_however_files_are_split(spark, tmp_path):
    bodies = {7: "name\tsku\nboot\t100001010001\r\nhat\t\t100005\t", 8: "a\tb\nc", 9: "\t", 10: "", 11: "\n"}
    for export_id, body in bodies.items():
        (tmp_path / f"{export_id}.txt").write_text(body, encoding="utf-8", newline="")
    want = sorted((e, i + 1, tok) for e, body in bodies.items() for i, tok in enumerate(body.split("\t")))
    for split_bytes in ["128MB", "7"]:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        try:
            got = sorted(tuple(r) for r in scan_export_files(spark, str(tmp_path)).collect())
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
            spark.conf.unset("spark.sql.files.openCostInBytes")
        assert got == want


def test_product_copy_load_keeps_values(spark, tmp_path):
    text = ('T2TREF,TITLE,DESCRIPTION,BULLET1,BULLET2,BULLET3,BULLET4,BULLET5,BULLET6,BULLET7\n'
            ' 100001,"Boot, ""tall""","Line one\nLine two",a,,,,,,\n')
    (tmp_path / "copy.csv").write_text(text, encoding="utf-8")
    rows = load_product_copy(spark, str(tmp_path)).collect()
    assert rows[0].T2TRef == " 100001" and rows[0].Descriptio == 'Boot, "tall"'
    assert rows[0].Description == "Line one\nLine two" and rows[0].Bullet2 is None
    (tmp_path / "copy.csv").write_text(text.replace("BULLET7", "OTHER"), encoding="utf-8")
    with pytest.raises(Exception):
        load_product_copy(spark, str(tmp_path)).collect()


def test_reporting_dates():
    assert reporting_dates(dt.date(2026, 3, 31)) == (dt.date(2026, 2, 28), dt.date(2026, 3, 24), dt.date(2026, 3, 30))
    assert reporting_dates(dt.date(2026, 1, 15))[0] == dt.date(2025, 12, 15)


def test_parameterised_statement_binds_in_order(spark, tables_dir):
    rows = parameterised_query(spark, tables_dir, "REM2", dt.date(2026, 3, 31)).collect()
    assert rows and all(r.REM == "REM2" and r.yesterday == dt.date(2026, 3, 30) for r in rows)
