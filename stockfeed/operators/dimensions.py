"""Lookup dimensions: colours, barcodes and remark names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockfeed.functions.codes import code_key, lenient_key
from stockfeed.functions.text import strip_line_endings

# Family prefix of colour keys in the shared code table.
COLOUR_FAMILY = "COL"


def colour_dimension(lookups: DataFrame, lenient: bool = False) -> DataFrame:
    """(code, colour_name, F7) for every colour row of the shared code table.

    A colour key is a trimmed KEY starting with COL; its code is the last three
    characters. Repeated keys give repeated rows. ``lenient`` also accepts 'col...' keys.
    """
    key = code_key("KEY")
    family = lenient_key("KEY") if lenient else key
    return (lookups.where(family.startswith(COLOUR_FAMILY))
            .select(F.substring(key, -3, 3).alias("code"),
                    F.col("F1").alias("colour_name"), F.col("F7")))


def valid_barcodes(barcodes: DataFrame) -> DataFrame:
    """Barcode records that carry a barcode (an empty or blank one counts)."""
    return barcodes.where(F.col("EAN_CODE").isNotNull())


def first_per_key(df: DataFrame, keys: Sequence[str], order_col: str,
                  values: Sequence[str]) -> DataFrame:
    """The values of the first record per key in ``order_col`` order, plus that order value.

    ``min_by`` aggregates partially on each task, so a key with many records costs one
    row per task in the shuffle.
    """
    first = F.min_by(F.struct(*[F.col(v) for v in values]), F.col(order_col)).alias("_first")
    return (df.groupBy(*keys).agg(first, F.min(order_col).alias(order_col))
            .select(*keys, *[F.col(f"_first.{v}").alias(v) for v in values], order_col))


def barcode_lookup(barcodes: DataFrame) -> DataFrame:
    """(sku, ean): the first present barcode of each size SKU in record order, cleaned
    of line endings. SKUs compare after removing trailing blanks."""
    present = valid_barcodes(barcodes).select(
        code_key("T2T_CODE").alias("sku"), "EAN_CODE", "row_no")
    first = first_per_key(present, ["sku"], "row_no", ["EAN_CODE"])
    return first.select("sku", strip_line_endings(F.col("EAN_CODE")).alias("ean"))


def remark_family(remarks: DataFrame, family: str) -> DataFrame:
    """One remark family as (row_no, name, id, property, family), NULL text as ''."""
    return (remarks.where(F.col("REM") == F.lit(family))
            .select("row_no",
                    F.coalesce("Name", F.lit("")).alias("name"),
                    F.coalesce("Id", F.lit("")).alias("id"),
                    F.coalesce("Property", F.lit("")).alias("property"),
                    F.lit(family).alias("family")))


def first_remark_per_id(remarks: DataFrame) -> DataFrame:
    """(family, id, name, row_no): the first record of each family and exact id."""
    keyed = remarks.select(F.col("REM").alias("family"),
                           F.coalesce("Id", F.lit("")).alias("id"), "Name", "row_no")
    return first_per_key(keyed, ["family", "id"], "row_no", ["Name"]).select(
        "family", "id", F.col("Name").alias("name"), "row_no")


def remark_names(remarks: DataFrame, family: str) -> DataFrame:
    """(id, name) of one family: the first record per exact id, a NULL name as ''."""
    rows = remarks.where(F.col("REM") == F.lit(family)).select(
        F.coalesce("Id", F.lit("")).alias("id"), "Name", "row_no")
    return first_per_key(rows, ["id"], "row_no", ["Name"]).select(
        "id", F.coalesce("Name", F.lit("")).alias("name"))


def remark_lookup(styles: DataFrame, remarks: DataFrame, column: str, family: str,
                  id_name: str) -> DataFrame:
    """Name every distinct remark id of ``styles[column]`` (NULL as '') from ``family``;
    '' when the family has no such id."""
    ids = styles.select(F.coalesce(column, F.lit("")).alias(id_name)).distinct()
    names = remark_names(remarks, family)
    return (ids.join(names, ids[id_name] == names["id"], "left")
            .select(id_name, F.coalesce(names["name"], F.lit("")).alias("name")))
