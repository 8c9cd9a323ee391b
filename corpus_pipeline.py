"""Prepares a training corpus: from raw documents to packed token sequences.

Each stage takes the documents the stage before it left, and writes its own result to the shared
folder, so a failed run loses one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockfeed.llm.jaccard_join import without_near_duplicates
from stockfeed.llm.language_id import with_language
from stockfeed.llm.packing import packed_corpus
from stockfeed.llm.secrets import without_secrets
from stockfeed.llm.storage import corpus_table, saved
from stockfeed.llm.substring_dedup import without_repeats

# Each function takes (spark, docs, sf_dir); all but the last return the columns of documents.
STAGES = [
    ("language", with_language),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeats),
    ("secrets", without_secrets),
    ("packing", packed_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the result places every piece in a sequence."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
