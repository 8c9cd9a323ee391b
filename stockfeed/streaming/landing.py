"""File-stream sources for the shop tables, and the export lines that have landed from them."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockfeed.operators.listing import LINE_CODES, codes_of_lines, line_codes
from stockfeed.schemas import TABLES
from stockfeed.sources.tables import conform

SOURCE_FILE = "source_file"


def table_stream(spark: SparkSession, source: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream of one shop table with its declared schema, and the file of each row.

    ``source`` is a folder that drops of the table land in, or a glob of files. Micro-batches
    go through ``whole_drops`` first.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source).select("*", F.col("_metadata.file_path").alias(SOURCE_FILE))


def whole_drops(batch: DataFrame, name: str) -> DataFrame:
    """The rows of a micro-batch; fails when one of its files lacks a declared column.

    A stream reads a missing column as NULL in every row of the file, so only the files with
    such a column are opened to see whether it is there.
    """
    schema = TABLES[name]
    filled = F.array_min(F.array(*(F.count(c) for c in schema.fieldNames())))
    doubtful = batch.groupBy(SOURCE_FILE).agg(filled.alias("filled")).where("filled = 0")
    for row in doubtful.toLocalIterator():
        path = unquote(row[SOURCE_FILE])  # Spark reports paths as URLs
        conform(batch.sparkSession.read.parquet(path), schema, path)
    return batch.drop(SOURCE_FILE)


def single_file_glob(tables_dir: str, name: str) -> str:
    """A glob that matches exactly ``<tables_dir>/<name>.parquet``, for streaming one file."""
    return f"{tables_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


class LandedLines:
    """Export lines that have landed under ``root``, reduced to their style codes.

    Lines lie in one folder per export, so a batch reads only the exports that it adds to. Copies
    of a line count once however often they land, so a batch that is tried again changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = f"{root.rstrip('/')}/web_export"

    def land(self, batch: DataFrame) -> DataFrame:
        """Add a batch of export lines; returns the codes of all exports that it touches, as
        ``web_style_codes`` does. The body starts at line 0, so a code once found stays found."""
        batch = batch.where("export_id is not null")
        (line_codes(batch).repartition("export_id").write.mode("append")
         .partitionBy("export_id").parquet(self.root))
        # A batch holds the exports of one trigger, however many have landed before.
        exports = [r["export_id"] for r in batch.select("export_id").distinct().collect()]
        if not exports:
            return codes_of_lines(self.spark.createDataFrame([], LINE_CODES), body_start_line=0)
        lines = (self.spark.read.schema(LINE_CODES).option("basePath", self.root)
                 .parquet(*(f"{self.root}/export_id={e}" for e in exports)))
        return codes_of_lines(lines.select(*LINE_CODES.fieldNames()), body_start_line=0)
