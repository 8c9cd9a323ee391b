"""Retail stock-feed engine on Spark.

Builds a web shop's stock feed from an old shop system's tables: it keeps the list of
styles on sale in step with the shop's product export, rolls branch stock up per style
and colour group, expands every group into size and parent SKU rows with net quantity,
stock flag, barcode, season-aware sort date, price and remark names, and publishes the
result as whole or chunked CSV, in batch or as Structured Streaming jobs.

Every step is a ``DataFrame -> DataFrame`` function, so Catalyst plans the whole job.
"""

from stockfeed.settings import FeedSettings, SIZE_SLOTS

__all__ = ["FeedSettings", "SIZE_SLOTS"]
