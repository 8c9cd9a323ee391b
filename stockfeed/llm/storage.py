"""Reads corpus tables and writes intermediate ones to the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockfeed.session import work_path
from stockfeed.sinks.shared_files import SharedFiles

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The tables saved on the way to the one that ``saved_alone`` is making.
_passing: ContextVar[list[tuple[SharedFiles, str]] | None] = ContextVar("passing", default=None)


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Meanwhile the session has another value for a setting."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def saved(df: DataFrame, name: str, batch_rows: int | None = None) -> DataFrame:
    """Write a table to the shared folder and read it back: later steps start from files that
    every executor can reach, so a lost executor costs only its running tasks. ``batch_rows``
    bounds how many rows a Python function gets at once, where each row takes some KB: a batch
    is held several times, by Spark and by the worker. What was shuffled for the table goes when it
    is written, since nothing reads it again."""
    spark, files = df.sparkSession, SharedFiles(df.sparkSession)
    path = files.making(work_path(spark, "llm", name))
    passing = _passing.get()
    if passing is not None:
        passing.append((files, path))
    with ExitStack() as settings:
        settings.enter_context(_setting(spark, CLEANUP_SETTING, "true"))
        if batch_rows and not 0 < int(spark.conf.get(BATCH_SETTING)) <= batch_rows:
            settings.enter_context(_setting(spark, BATCH_SETTING, str(batch_rows)))
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def saved_alone(make: Callable[[], DataFrame], name: str, batch_rows: int | None = None) -> DataFrame:
    """Save the table that ``make`` returns, and remove all tables that ``make`` saved on the way.
    Only the result may be used afterwards."""
    made: list[tuple[SharedFiles, str]] = []
    outer = _passing.set(made)
    try:
        try:
            table = make()
        finally:
            _passing.reset(outer)
        return saved(table, name, batch_rows)
    finally:
        for files, path in made:
            files.remove(path)


def numbered_rows(docs: DataFrame) -> DataFrame:
    """The documents in a written table, each whole in the column ``doc``, with a number of its own
    in ``row`` that grows with doc_id, nulls last. It tells rows apart whose doc_id is missing or
    repeated, and no column of the documents can clash with it."""
    ordered = docs.select(F.struct("*").alias("doc")).orderBy(F.col("doc.doc_id").asc_nulls_last(), F.xxhash64("doc.text"))
    return saved(ordered.withColumn("row", F.monotonically_increasing_id()), "numbered")


def _marked(docs: DataFrame, ids: DataFrame, bits: int, how: str) -> tuple[DataFrame, Column]:
    """``docs`` (as ``d``) joined with a map of ``ids``, and whether a row's doc_id is marked there.

    The ids set bits in a map of fixed size, which is broadcast as at most 2^(bits - 6) words.
    """
    slot = f"pmod(xxhash64({{}}), {1 << bits}L)"
    marks = (ids.toDF("id").selectExpr(slot.format("id") + " as slot")
             .selectExpr("slot div 64 as word", "shiftleft(1L, cast(slot % 64 as int)) as bit")
             .groupBy("word").agg(F.bit_or("bit").alias("marks")))
    here = slot.format("doc_id")
    found = docs.alias("d").join(F.broadcast(marks), F.expr(f"{here} div 64 = word"), how)
    return found, F.expr(f"getbit(marks, cast({here} % 64 as int)) = 1")


def likely_rows(docs: DataFrame, ids: DataFrame, bits: int = 26) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids`` (one column), and perhaps a few more. The
    texts of all other documents needn't be shuffled to be left out."""
    found, marked = _marked(docs, ids, bits, "inner")
    return found.where(marked).select("d.*")


def other_rows(docs: DataFrame, ids: DataFrame, bits: int = 26) -> DataFrame:
    """The rows that ``likely_rows`` leaves out: none has its doc_id in ``ids``."""
    found, marked = _marked(docs, ids, bits, "left")
    return found.where(~F.coalesce(marked, F.lit(False))).select("d.*")
