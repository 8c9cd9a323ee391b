"""Small files that are replaced whole, large files joined from parts, and removal of what this
run made, in the shared folder.

All but the joining goes through Hadoop's file systems, so it works on every storage that Spark
reaches. Parts are joined in mounted folders only.
"""

from __future__ import annotations

import os
import shutil
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import SparkSession

COPY_BYTES = 1 << 20


def _copy_to(target: str):
    """Copy each part (path, start) to its place in ``target``. A copy made twice changes nothing."""
    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                with open(part["path"], "rb") as source, open(target, "r+b") as out:
                    out.seek(part["start"])
                    shutil.copyfileobj(source, out, COPY_BYTES)
            yield batch
    return copy


class SharedFiles:
    """Files of one run. It removes only paths it was told that the run made itself."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark._jsc.hadoopConfiguration()
        self._made: set[str] = set()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def making(self, path: str) -> str:
        """Note that the run is about to make ``path``, a new name of its own; returns it."""
        self._made.add(path)
        return path

    def made(self, path: str) -> bool:
        """Whether this run made ``path`` and has not removed it."""
        return path in self._made

    def remove(self, path: str) -> bool:
        """Remove ``path`` with all it holds, if this run made it; says whether it did."""
        if path not in self._made:
            return False
        where = self._path(path)
        where.getFileSystem(self._conf).delete(where, True)
        self._made.discard(path)
        return True

    def exists(self, path: str) -> bool:
        where = self._path(path)
        return where.getFileSystem(self._conf).exists(where)

    def read(self, path: str) -> str | None:
        """The text of a small file, or None when there is none."""
        if not self.exists(path):
            return None
        where = self._path(path)
        stream = where.getFileSystem(self._conf).open(where)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def mounted(self, path: str) -> str | None:
        """Where ``path`` lies in the machines' own folders, or None on other storage."""
        where = self._path(path)
        system = where.getFileSystem(self._conf)
        return system.makeQualified(where).toUri().getPath() if system.getUri().getScheme() == "file" else None

    def join_parts(self, folder: str, path: str) -> None:
        """Join the files that Spark wrote to ``folder``, in name order, to the new file ``path``.

        Both must be mounted. Tasks copy one part each; only names and sizes reach this process.
        """
        target = self.mounted(path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        open(target, "xb").close()
        where = self._path(folder)
        found = sorted((f.getPath().toUri().getPath(), f.getLen()) for f in where.getFileSystem(self._conf).listStatus(where)
                       if f.getPath().getName().startswith("part-"))
        starts = accumulate((size for _, size in found), initial=0)
        parts = [(name, start) for (name, _), start in zip(found, starts)]
        (self._spark.createDataFrame(parts, "path string, start long").repartition(len(parts))
         .mapInArrow(_copy_to(target), "path string, start long").write.format("noop").mode("overwrite").save())

    def replace(self, path: str, text: str) -> None:
        """Give a small file a new text. Readers see the old text or the new one, never a part."""
        draft = self._path(f"{path}.draft")
        stream = draft.getFileSystem(self._conf).create(draft, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        rename = self._jvm.org.apache.hadoop.fs.Options.Rename
        options = self._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        where = draft.getFileSystem(self._conf).getUri()
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(where, self._conf)
        context.rename(draft, self._path(path), options)
