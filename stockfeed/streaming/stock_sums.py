"""Stock sums of landed batches, folded into one table now and then.

Each micro-batch of stock rows is landed as its sums per style and colour. The sums add up, so
folding replaces the sums of many batches by one table, and a feed refresh reads that table and
the few batches since.

One small file names the tables that count and the last batch among them. It is replaced whole,
after what it names is complete. So a batch or a fold that is interrupted leaves tables that
nobody reads, a batch that is tried again counts once, and a reader sees each batch either in the
folded table or by itself. Folded tables are removed once no reader of this run uses them; those
of earlier runs are left to the operator.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from stockfeed.operators.rollup import STOCK_SUMS, merge_stock_sums, stock_sums
from stockfeed.sinks.shared_files import SharedFiles
from stockfeed.streaming.landing import table_stream, whole_drops


@dataclass(frozen=True)
class LiveTables:
    """What counts at one moment: the folded table, the batches since, and the last batch id."""

    folded: str | None = None
    batches: list[str] = field(default_factory=list)
    last_batch: int = -1

    @property
    def paths(self) -> list[str]:
        return ([self.folded] if self.folded else []) + self.batches


class FoldedSums:
    """Stock sums under ``root``, fed by one stream. ``fold_every`` batches are folded at a time."""

    def __init__(self, spark: SparkSession, root: str, branches: Sequence[str], fold_every: int = 20):
        self.spark = spark
        self.root = root.rstrip("/")
        self.branches = branches
        self.fold_every = fold_every
        self.files = SharedFiles(spark)
        self._switching = threading.Lock()
        self._folding = threading.Lock()
        self._readers: list[LiveTables] = []
        self._replaced: list[str] = []

    @property
    def list_path(self) -> str:
        return f"{self.root}/live_tables.json"

    def live(self) -> LiveTables:
        text = self.files.read(self.list_path)
        return LiveTables(**json.loads(text)) if text else LiveTables()

    def _new_table(self, kind: str) -> str:
        return self.files.making(f"{self.root}/{kind}-{uuid.uuid4().hex}")

    def _sums(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], STOCK_SUMS)
        return merge_stock_sums(self.spark.read.schema(STOCK_SUMS).parquet(*paths))

    def land(self, stock: DataFrame, batch_id: int) -> bool:
        """Add the sums of a batch of stock rows; returns False when it was landed before."""
        if batch_id <= self.live().last_batch:
            return False
        path = self._new_table("batch")
        stock_sums(stock, self.branches).write.parquet(path)
        with self._switching:
            live = self.live()
            self.files.replace(self.list_path, json.dumps(asdict(
                replace(live, batches=[*live.batches, path], last_batch=batch_id))))
        if len(live.batches) + 1 >= self.fold_every:
            self.fold()
        return True

    def fold(self) -> None:
        """Put the folded table and all batches since into a new folded table."""
        with self._folding:
            old = self.live()
            if not old.batches:
                return
            path = self._new_table("folded")
            self._sums(old.paths).write.parquet(path)
            with self._switching:
                live = self.live()
                since = [b for b in live.batches if b not in old.batches]
                self.files.replace(self.list_path, json.dumps(asdict(replace(live, folded=path, batches=since))))
                self._replaced += old.paths
                self._sweep()

    def _sweep(self) -> None:
        used = {path for live in self._readers for path in live.paths}
        for path in self._replaced:
            if path not in used:
                self.files.remove(path)
        self._replaced = [path for path in self._replaced if path in used]

    @contextmanager
    def reading(self) -> Iterator[DataFrame]:
        """The sums of all batches landed so far. Their tables stay until the block ends."""
        with self._switching:
            live = self.live()
            self._readers.append(live)
        try:
            yield self._sums(live.paths)
        finally:
            with self._switching:
                self._readers.remove(live)
                self._sweep()


def folded_stock(spark: SparkSession, source: str, root: str, branches: Sequence[str],
                 fold_every: int = 20, max_files: int | None = None) -> DataFrame:
    """Land all stock drops that lie in ``source`` and are new since the last call, and fold them.

    Returns the folded table: REF, COLOUR, the sums qty1..qty13 and ly1..ly13, and stock_rows.
    """
    sums = FoldedSums(spark, f"{root}/stock_sums", branches, fold_every)
    (table_stream(spark, source, "branch_stock", max_files).writeStream
     .foreachBatch(lambda batch, batch_id: sums.land(whole_drops(batch, "branch_stock"), batch_id) and None)
     .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start().awaitTermination())
    sums.fold()
    folded = sums.live().folded
    return spark.read.schema(STOCK_SUMS).parquet(folded) if folded else spark.createDataFrame([], STOCK_SUMS)
