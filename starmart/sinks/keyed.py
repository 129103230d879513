"""A Parquet table kept current by key: later merges replace older rows, insert new keys.

Every merge writes its rows to a folder of its own, named by the merge's
number, and touches no other. The row that counts for each key is chosen when
the table is read. A merge that stopped half-way has no success marker and
does not count; run again under its number, it replaces only its own folder.
So no stop, wherever it comes, can lose a row of another merge. Merges write
with as many tasks as their input has.

Reading costs more with every merge; :meth:`KeyedTable.compact` writes the
current rows to one new folder, which takes the place of the merges before it
once it is finished. Older folders stay until the owner of the storage
removes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.sinks.folders import children, is_finished

MERGE, COMPACTED = "merge", "compacted"


class KeyedTable:
    """``winners`` picks one row per key, the same one however the rows are ordered or repeated."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, winners: Callable[[DataFrame], DataFrame]) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.winners = winners

    def _finished(self, kind: str) -> list[int]:
        """Numbers of the finished folders of one kind, in order."""
        names = [n.split("-") for n in children(self.spark, self.path)]
        return sorted(int(n) for k, n in (x for x in names if len(x) == 2) if k == kind and is_finished(self.spark, f"{self.path}/{kind}-{n}"))

    def _folders(self) -> list[str]:
        """The newest compaction and the merges after it."""
        compacted = self._finished(COMPACTED)[-1:]
        merges = [n for n in self._finished(MERGE) if not compacted or n > compacted[0]]
        return [f"{self.path}/{COMPACTED}-{n}" for n in compacted] + [f"{self.path}/{MERGE}-{n}" for n in merges]

    def read(self) -> DataFrame:
        """The current rows (one per key)."""
        folders = self._folders()
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.winners(self.spark.read.schema(self.schema).parquet(*folders)).select(*self.schema.names)

    def merge(self, updates: DataFrame, number: int | None = None) -> None:
        """Merge rows into the table. A merge run again must come with the ``number`` it had; by default it is the next one."""
        if number is None:
            number = max([-1, *self._finished(MERGE), *self._finished(COMPACTED)]) + 1
        self.winners(updates.select(*self.schema.names)).write.mode("overwrite").parquet(f"{self.path}/{MERGE}-{number}")

    def compact(self) -> None:
        """Write the current rows to one folder, which then stands for all merges so far."""
        if merges := self._finished(MERGE):
            self.read().write.mode("overwrite").parquet(f"{self.path}/{COMPACTED}-{merges[-1]}")
