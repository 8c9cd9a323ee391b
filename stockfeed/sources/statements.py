"""Stored SQL statements run with positional parameters.

The shop system ran its statements with ``?`` placeholders filled in order. Spark SQL
binds positional parameters the same way (``spark.sql(text, args=[...])``), so the
statements stay declarative and Catalyst plans them like any query. The dated form
fills three dates derived from a reference day: the same day a month earlier, a week
earlier, and the day before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stockfeed.schemas import TABLES
from stockfeed.sources.tables import Tables

# Statements; a table's name in braces stands for the table.
STATEMENTS = {
    # One remark family, as the shop's remark lookup asked for it.
    "remark_family": "SELECT * FROM {remarks} WHERE REM = ?",
    # A remark family with the reporting dates of a daily run attached.
    "dated_remarks": (
        "SELECT REM, Id, Name, Property, CAST(? AS DATE) AS last_month, CAST(? AS DATE) AS last_week, "
        "CAST(? AS DATE) AS yesterday FROM {remarks} WHERE REM = ?"),
}


def reporting_dates(day: dt.date) -> tuple[dt.date, dt.date, dt.date]:
    """(a month earlier, a week earlier, the day before) for a reference day; a month
    earlier than 31 March is the last day of February."""
    year, month = (day.year, day.month - 1) if day.month > 1 else (day.year - 1, 12)
    last = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    month_ago = dt.date(year, month, min(day.day, last))
    return month_ago, day - dt.timedelta(days=7), day - dt.timedelta(days=1)


def run_statement(spark: SparkSession, tables: Tables, name: str, args: list) -> DataFrame:
    """Run a statement with ``args`` over the tables it names."""
    text = STATEMENTS[name]
    used = {table: tables.get(table) for table in TABLES if f"{{{table}}}" in text}
    return spark.sql(text, args=list(args), **used)


def run_dated(spark: SparkSession, tables: Tables, name: str, day: dt.date, *args) -> DataFrame:
    """Run a statement whose first three parameters are the reporting dates of ``day``."""
    return run_statement(spark, tables, name, [*reporting_dates(day), *args])


def parameterised_query(spark: SparkSession, tables_dir: str, family: str = "REM1",
                        day: dt.date = dt.date(2026, 3, 31)) -> DataFrame:
    """The dated remark statement for one family and reference day."""
    return run_dated(spark, Tables(spark, tables_dir), "dated_remarks", day, family)
