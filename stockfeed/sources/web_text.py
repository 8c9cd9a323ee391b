"""Scan landed web-export files as tab-separated tokens.

Each file holds one export's body and is named by its export id (``<export_id>.txt``).
The text source splits at every tab (``lineSep='\\t'``), so a token keeps its line feeds
and carriage returns, and Hadoop's record reader hands a token that crosses a split
boundary to exactly one split. A token's number is its split's offset in the file plus
its position in the split: splits are read one by one in a task, so positions inside a
split are consecutive row ids, and the offsets come from one count per split. No file has
to be read by one task.

The reader drops an empty token after a final tab. Such a file is recognised by size: its
tokens' bytes plus one tab per token fill the whole file, and the empty last token is
restored. Spark's text reader skips files without a byte; these are listed by themselves and give
the one empty token that an empty body holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TAB = "\t"


def empty_files(spark: SparkSession, path: str) -> DataFrame:
    """(file) for every file without a byte under ``path``, a folder or a glob.

    Hadoop's file system lists them, since Spark's readers leave them out.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    where = hadoop.Path(path)
    system = where.getFileSystem(spark._jsc.hadoopConfiguration())
    found = []
    for place in system.globStatus(where) or []:
        files = system.listStatusIterator(place.getPath()) if place.isDirectory() else None
        if files is None:
            found += [place] if place.getLen() == 0 else []
        while files is not None and files.hasNext():
            file = files.next()
            if file.isFile() and file.getLen() == 0 and file.getPath().getName()[0] not in "_.":
                found.append(file)
    return spark.createDataFrame([(f.getPath().toString(),) for f in found], "file string")


def scan_export_files(spark: SparkSession, path: str) -> DataFrame:
    """(export_id, token_no, token) for every tab-separated token of every file."""
    raw = (spark.read.option("lineSep", TAB).text(path)
           .select(F.col("_metadata.file_path").alias("file"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.col("_metadata.file_size").alias("size"),
                   F.monotonically_increasing_id().alias("_rid"),
                   F.col("value").alias("token")))
    splits = raw.groupBy("file", "block", "size").agg(
        F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"),
        F.sum(F.octet_length("token")).alias("_bytes"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    tokens = (raw.join(splits.select("file", "block", "_first", "_offset"), ["file", "block"])
              .select("file", (F.col("_offset") + F.col("_rid") - F.col("_first") + 1).alias("token_no"),
                      "token"))
    per_file = splits.groupBy("file", "size").agg(F.sum("_n").alias("n"), F.sum("_bytes").alias("bytes"))
    trailing = (per_file.where(F.col("bytes") + F.col("n") == F.col("size"))
                .select("file", (F.col("n") + 1).alias("token_no"), F.lit("").alias("token")))
    empty = empty_files(spark, path).select("file", F.lit(1).alias("token_no"), F.lit("").alias("token"))
    export_id = F.regexp_extract(F.element_at(F.split("file", "/"), -1), "^([^.]+)", 1).cast("bigint")
    return tokens.unionByName(trailing).unionByName(empty).select(
        export_id.alias("export_id"), F.col("token_no").cast("bigint"), "token")
