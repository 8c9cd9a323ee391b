"""Ingest dBASE III table files into typed Parquet tables.

A dBASE III file is a 32-byte header (record count, header length and record length as
little-endian integers), one 32-byte descriptor per field (name, type, length), a 0x0D
terminator, then fixed-width records that start with a deletion flag ('*' = deleted).

Spark lists the files. Tasks read their headers first, then ranges of their records, so that
several tasks share a large file and none holds more than one range. Array operations cut records
into fields and read whole numbers; Spark's functions turn the rest into values. Character fields lose trailing blanks and
read as NULL when blank; numeric fields read as NULL when blank or not a number, and a
fraction in a whole-number field fails the read, as does a file shorter than its header
says; date fields are YYYYMMDD. Bytes decode as ISO-8859-1.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockfeed.schemas import GROSS_COLUMNS, RESERVED_COLUMNS

ENCODING = "ISO-8859-1"
DELETED_FLAG = "*"

# Columns read from branch stock files, with their types.
BRANCH_STOCK_FIELDS = T.StructType(
    [T.StructField(c, T.StringType()) for c in ["REF", "COLOUR", "BRANCH"]]
    + [T.StructField(c, T.IntegerType()) for c in [*GROSS_COLUMNS, *RESERVED_COLUMNS]])


class MissingFieldError(ValueError):
    """A file lacks a declared field."""


# Bytes of records that a task reads at once.
RANGE_BYTES = 32 << 20
# More tasks than this only wait for each other.
MOST_TASKS = 10_000


def _open(path: str) -> pa.NativeFile:
    if path.startswith("file:"):
        return fs.LocalFileSystem().open_input_file("/" + path.removeprefix("file:").lstrip("/"))
    store, place = fs.FileSystem.from_uri(path)
    return store.open_input_file(place)


def _read_layouts(names: list[str]) -> Callable:
    """Per file: records, header and record length, and where the declared fields lie in a record.

    A field the file lacks has the width -1.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path in batch["path"].to_pylist():
                with _open(path) as file:
                    records, header, width = struct.unpack("<IHH", file.read(12)[4:])
                    file.seek(32)
                    fields = file.read((header - 33) // 32 * 32)
                places, start = {}, 1
                for name, length in struct.iter_unpack("<11s5xB15x", fields):
                    places[name.split(b"\0")[0].decode(ENCODING)] = (start, length)
                    start += length
                found = [places.get(name, (0, -1)) for name in names]
                rows.append({"path": path, "records": records, "header": header, "width": width,
                             "starts": [s for s, _ in found], "widths": [w for _, w in found]})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("path", pa.string()), ("records", pa.int64()), ("header", pa.int64()), ("width", pa.int64()),
                ("starts", pa.list_(pa.int32())), ("widths", pa.list_(pa.int32()))]))
    return read


def file_layouts(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """path, records, header, width, starts and widths for every file under ``path``."""
    files = spark.read.format("binaryFile").load(path).select("path")
    return files.mapInArrow(_read_layouts(names), "path string, records long, header long, width long, "
                                                  "starts array<int>, widths array<int>")


def check_fields(layouts: DataFrame, names: list[str]) -> None:
    """Fail when a file lacks a declared field."""
    bad = layouts.where(F.array_contains("widths", -1)).select("path", "widths").limit(5).collect()
    if bad:
        lacking = [(r["path"], [n for n, width in zip(names, r["widths"]) if width < 0]) for r in bad]
        raise MissingFieldError("dBASE file(s) lack declared field(s): "
                                + "; ".join(f"{path}: {', '.join(missing)}" for path, missing in lacking))


WHOLE_NUMBERS = {T.ByteType(): np.int8, T.ShortType(): np.int16, T.IntegerType(): np.int32, T.LongType(): np.int64}


# What Java's decimals read, apart from blanks and control characters around it.
NUMBER = re.compile(r"[\x00-\x20]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]{1,9})?)[\x00-\x20]*")


def _whole_number(text: str, name: str, limits: np.iinfo) -> int | None:
    """A number in any form, or None for other text; fails when it has a fraction or is too large."""
    found = NUMBER.fullmatch(text)
    number = Decimal(found[1]) if found else None
    if number is None or number.adjusted() >= 32 and number:
        return None
    number = round(number, 6) if number.adjusted() > -8 else Decimal(0)
    if number != int(number):
        raise ValueError(f"{name} takes whole numbers, not {number}")
    if not limits.min <= number <= limits.max:
        raise ValueError(f"{name} can't hold {number}")
    return int(number)


def _whole_numbers(field: np.ndarray, name: str, kind: type) -> pa.Array:
    """The numbers of a field, whose n-th characters are in row n of ``field``. Digits after blanks
    and perhaps a minus are read all at once, other forms one by one."""
    size, limits = field.shape[1], np.iinfo(kind)
    value, plain = np.zeros(size, np.int64), np.full(size, len(field) <= 18)
    begun, minus, digits = np.zeros(size, bool), np.zeros(size, bool), np.zeros(size, bool)
    for character in field:
        digit = character - np.uint8(ord("0"))
        is_digit, is_minus = digit < 10, character == ord("-")
        plain &= is_digit | (~begun & (is_minus | (character == ord(" "))))
        value = np.where(is_digit, value * 10 + digit, value)
        minus |= is_minus
        digits |= is_digit
        begun |= is_digit | is_minus
    value = np.where(minus, -value, value)
    plain &= digits & (value >= limits.min) & (value <= limits.max)
    for i in np.flatnonzero(~plain & (field != ord(" ")).any(axis=0)).tolist():
        number = _whole_number(field[:, i].tobytes().decode(ENCODING), name, limits)
        if number is not None:
            value[i], plain[i] = number, True
    return pa.array(np.where(plain, value, 0).astype(kind), mask=~plain)


def _read_ranges(schema: T.StructType) -> Callable:
    """The undeleted records of each range: file, position and each declared field, whole numbers as
    such and all else as bytes."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r in (row for batch in batches for row in batch.to_pylist()):
            size = r["count"] * r["width"]
            with _open(r["path"]) as file:
                content = file.read_at(size, r["header"] + r["first"] * r["width"])
            if len(content) < size:
                raise ValueError(f"{r['path']} is cut short: its header promises {r['records']} records")
            records = np.frombuffer(content, np.uint8).reshape(r["count"], r["width"])
            kept = np.flatnonzero(records[:, 0] != ord(DELETED_FLAG))
            columns = np.ascontiguousarray(records[kept].T)
            found = {"file": pa.array([r["path"].rsplit("/", 1)[-1]] * len(kept), pa.string()),
                     "row_no": pa.array(r["first"] + kept + 1, pa.int64())}
            for f, start, width in zip(schema.fields, r["starts"], r["widths"]):
                field = columns[start:start + width]
                if f.dataType in WHOLE_NUMBERS:
                    found[f.name] = _whole_numbers(field, f.name, WHOLE_NUMBERS[f.dataType])
                else:
                    found[f.name] = pa.FixedSizeBinaryArray.from_buffers(
                        pa.binary(width), len(kept), [None, pa.py_buffer(field.T.tobytes())]).cast(pa.binary())
            yield pa.RecordBatch.from_pydict(found)
    return read


def _value(f: T.StructField) -> Column:
    if f.dataType in WHOLE_NUMBERS:
        return F.col(f"`{f.name}`")
    raw = F.decode(F.col(f"`{f.name}`"), ENCODING)
    if isinstance(f.dataType, T.StringType):
        text = F.rtrim(raw)
        return F.when(F.length(text) > 0, text).alias(f.name)
    if isinstance(f.dataType, T.DateType):
        return F.to_date(F.nullif(F.trim(raw), F.lit("")), "yyyyMMdd").alias(f.name)
    return F.trim(raw).try_cast("decimal(38,6)").cast(f.dataType).alias(f.name)


def read_dbf(spark: SparkSession, path: str, schema: T.StructType = BRANCH_STOCK_FIELDS,
             range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Records of every dBASE III file under ``path`` (a folder or glob), deleted ones
    skipped: ``file`` (file name), ``row_no`` (1-based record position in its file) and the
    declared columns. A file without a declared field fails the read."""
    names = schema.fieldNames()
    layouts = file_layouts(spark, path, names)
    check_fields(layouts, names)
    step = F.greatest(F.lit(1), F.expr(f"{range_bytes} div width"))
    ranges = (layouts.where("records > 0").withColumn("step", step)
              .withColumn("first", F.explode(F.expr("sequence(0L, records - 1, step)")))
              .withColumn("count", F.least("step", F.col("records") - F.col("first"))).drop("step"))
    tasks = min(max(1, ranges.count()), MOST_TASKS)
    raw = ", ".join(f"`{f.name}` {f.dataType.simpleString() if f.dataType in WHOLE_NUMBERS else 'binary'}"
                    for f in schema.fields)
    return (ranges.repartition(tasks).mapInArrow(_read_ranges(schema), f"file string, row_no long, {raw}")
            .select("file", "row_no", *[_value(f) for f in schema.fields]))


def ingest_dbf_tables(spark: SparkSession, sources: dict[str, str], out_root: str,
                      schemas: dict[str, T.StructType] | None = None) -> dict[str, str]:
    """Ingest each source table (name -> folder or glob of its .dbf files) into
    ``out_root/<name>`` as Parquet; returns the written paths."""
    written = {}
    for name, path in sources.items():
        schema = (schemas or {}).get(name, BRANCH_STOCK_FIELDS)
        target = f"{out_root.rstrip('/')}/{name}"
        read_dbf(spark, path, schema).write.mode("errorifexists").parquet(target)
        written[name] = target
    return written
