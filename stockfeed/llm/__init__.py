"""Training-data preparation on Spark: search, packing, tokenizing, filtering, deduplication.

Each module holds one operator with a general ``DataFrame -> DataFrame`` interface and a
query of ``(spark, sf_dir)`` that applies it to a whole table. ``text_arrays`` holds the
vectorised text helpers they share.
"""
