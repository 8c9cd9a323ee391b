"""Load the product-copy export: ten text columns per style, renamed to the
product-description model.

The export is CSV with a header; quoted fields may hold line feeds, commas and doubled
quotes, so it is parsed with ``multiLine`` (each file is read by one task; an export
written as many part files is read in parallel). The header is checked against the
declared columns, so a missing or renamed column fails the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockfeed.schemas import PRODUCT_COPY

# Export column -> product-description field.
RENAMES = {
    "T2TREF": "T2TRef",
    "TITLE": "Descriptio",
    "DESCRIPTION": "Description",
    **{f"BULLET{n}": f"Bullet{n}" for n in range(1, 8)},
}


def rename_product_copy(df: DataFrame) -> DataFrame:
    """Rename export columns to the product-description fields; values unchanged."""
    return df.select([F.col(src).alias(dst) for src, dst in RENAMES.items()])


def load_product_copy(spark: SparkSession, path: str) -> DataFrame:
    """Read product-copy CSV files (a folder or glob) and rename their columns."""
    df = (spark.read.schema(PRODUCT_COPY)
          .option("header", True).option("enforceSchema", False)
          .option("multiLine", True).option("quote", '"').option("escape", '"')
          .option("mode", "FAILFAST")
          .csv(path))
    return rename_product_copy(df)
