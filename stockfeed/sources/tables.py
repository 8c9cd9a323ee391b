"""Read the shop system's tables from a folder of Parquet tables, with declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockfeed.schemas import TABLES


class MissingColumnsError(ValueError):
    """An input lacks a declared column."""


def whole(value: Column, name: str) -> Column:
    """The number itself; fails the query when it has a fraction."""
    return F.when(value.isNull() | (value == F.floor(value)), value).otherwise(
        F.raise_error(F.concat(F.lit(f"{name} takes whole numbers, not "), value.cast("string"))))


def conform(df: DataFrame, schema: T.StructType, name: str = "input") -> DataFrame:
    """Select the declared columns in declared order and types; fail on a missing one,
    and on a fraction where a whole number is declared."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnsError(f"{name} lacks column(s): {', '.join(missing)}")
    fractional = {f.name for f in df.schema.fields if isinstance(f.dataType, T.FractionalType)}
    return df.select([(whole(F.col(f.name), f.name) if f.name in fractional and isinstance(f.dataType, T.IntegralType)
                       else F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table, checked against its declared schema. Only the used columns are scanned."""
    schema = TABLES[name]
    return conform(spark.read.parquet(table_path(tables_dir, name)), schema, name)


class Tables:
    """The inputs of one run: loaded lazily, each at most once, replaceable one by one.

    ``Tables(spark, folder)`` reads ``folder/<name>.parquet``; ``replace(name=df)`` swaps
    in another DataFrame (a filtered snapshot, a landed stream, a lenient whitelist).
    """

    def __init__(self, spark: SparkSession, tables_dir: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.tables_dir is None:
                raise KeyError(f"no table {name!r} and no folder to read it from")
            self._frames[name] = read_table(self.spark, self.tables_dir, name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        for name, df in frames.items():
            merged[name] = conform(df, TABLES[name], name) if name in TABLES else df
        return Tables(self.spark, self.tables_dir, merged)

    branch_stock = property(lambda self: self.get("branch_stock"))
    styles = property(lambda self: self.get("styles"))
    lookups = property(lambda self: self.get("lookups"))
    barcodes = property(lambda self: self.get("barcodes"))
    remarks = property(lambda self: self.get("remarks"))
    listed_styles = property(lambda self: self.get("listed_styles"))
    web_export = property(lambda self: self.get("web_export"))
    product_copy = property(lambda self: self.get("product_copy"))
    publish_log = property(lambda self: self.get("publish_log"))
