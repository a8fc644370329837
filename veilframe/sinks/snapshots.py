"""Tables that are merged batch by batch, so that readers see either the old or the new table.

A table is kept in one of two ways.  ``commit`` writes all rows to a new snapshot folder and
then atomically repoints ``CURRENT`` at it; a stopped merge leaves the previous snapshot
current.  ``upsert`` writes only the batch's own keys, as a further part of the table, so a
merge costs as much as its batch, however large the table has grown.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.sinks.storage import open_store


class SnapshotTable:
    """A set of named Parquet tables replaced together at each commit."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self._store, folder = open_store(self.base)
        self._store.create_dir(folder)
        self._folder = folder
        self._pointer = f"{folder}/CURRENT"

    def _text(self, pointer: str) -> str | None:
        try:
            with self._store.open_input_stream(pointer) as source:
                return source.read().decode().strip() or None
        except FileNotFoundError:
            return None

    def _point(self, pointer: str, text: str) -> None:
        waiting = f"{pointer}.{uuid.uuid4().hex[:8]}"
        with self._store.open_output_stream(waiting) as out:
            out.write(text.encode())
        self._store.move(waiting, pointer)

    def current(self) -> str | None:
        return self._text(self._pointer)

    def read(self, name: str) -> DataFrame | None:
        parts = self.parts(name)
        if parts:
            return self._newest(name, parts).select(F.inline("rows"))
        snap = self.current()
        if snap is None:
            return None
        return self.spark.read.parquet(f"{self.base}/{snap}/{name}")

    def commit(self, tables: dict[str, DataFrame]) -> None:
        snap = f"snapshot-{uuid.uuid4().hex[:16]}"
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{self.base}/{snap}/{name}")
        self._point(self._pointer, snap)

    def parts(self, name: str) -> list[str]:
        """Folders of a table kept by :meth:`upsert`: all keys merged so far, then later batches."""
        return (self._text(f"{self._folder}/{name}.parts") or "").split()

    def _newest(self, name: str, parts: list[str]) -> DataFrame:
        records = self.spark.read.parquet(*(f"{self.base}/{part}" for part in parts))
        return records.groupBy("key").agg(F.max("version").alias("version"), F.max_by("rows", "version").alias("rows"))

    def _bytes(self, parts: list[str]) -> int:
        return sum(info.size or 0 for part in parts for info in self._store.get_file_info(fs.FileSelector(f"{self._folder}/{part}", recursive=True)))

    def upsert(self, name: str, records: DataFrame) -> None:
        """Replace the rows of the batch's keys, unless the table has a newer version of them.

        ``records`` has ``key``, ``version`` (unique within a key) and ``rows``, an array of the
        table's rows, which may be empty.  Replaced rows are deleted once later batches are as
        large as what was merged before, so all merges together write a few times their input.
        """
        parts = [*self.parts(name), f"{name}-{uuid.uuid4().hex[:16]}"]
        records.select("key", "version", "rows").write.mode("errorifexists").parquet(f"{self.base}/{parts[-1]}")
        if len(parts) > 1 and self._bytes(parts[1:]) >= self._bytes(parts[:1]):
            merged = f"{name}-{uuid.uuid4().hex[:16]}"
            self._newest(name, parts).write.mode("errorifexists").parquet(f"{self.base}/{merged}")
            parts = [merged]
        self._point(f"{self._folder}/{name}.parts", "\n".join(parts))
