"""Stored tables that grow by batches and are merged from time to time.

A batch adds a folder of Parquet files, its *part*.  The file ``contents.json``
names the parts that count, and is replaced in one step after a part is complete.
So a run that stops part way changes nothing, and a batch delivered again is
skipped.  Many batches leave many small files; :meth:`PartStore.compact` merges
them.  One job at a time may write to a store; any number may read.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources import storage

MIB = 1 << 20


class PartStore:
    """The parts under ``path``.

    ``order`` names the columns by which merged files are sorted, so that readers
    can skip files.  ``merge`` combines rows of the same key, for tables that hold
    one row per key; without it parts are simply put together.  ``bundle`` turns many
    small rows into few large ones, which have the columns of ``order``, and
    ``unbundle`` turns them back: merging then moves and sorts bundles."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        order: tuple[str, ...],
        merge: Callable[[DataFrame], DataFrame] | None = None,
        bundle: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        unbundle: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.order = order
        self.merge = merge
        self.bundle, self.unbundle = bundle, unbundle
        self._written: list[str] = []

    def _contents(self) -> dict:
        text = storage.read_text(self.spark, posixpath.join(self.path, "contents.json"))
        return json.loads(text) if text else {"parts": [], "batches": []}

    def _replace_contents(self, parts: list[str], batches: list[str]) -> None:
        text = json.dumps({"parts": parts, "batches": batches})
        storage.replace_text(self.spark, posixpath.join(self.path, "contents.json"), text)

    def _write(self, rows: DataFrame) -> str:
        part = f"part-{uuid.uuid4().hex}"
        self._written.append(part)
        rows.write.parquet(posixpath.join(self.path, part))
        return part

    def _read(self, parts: list[str]) -> DataFrame:
        rows = self.spark.read.parquet(*[posixpath.join(self.path, p) for p in parts])
        return self.merge(rows) if self.merge and len(parts) > 1 else rows

    def _size(self, part: str) -> tuple[int, int]:
        """Number of data files in a part, and their bytes."""
        sizes = [s for name, s, _ in storage.file_states(self.spark, posixpath.join(self.path, part)) if name.endswith(".parquet")]
        return len(sizes), sum(sizes)

    def add(self, rows: DataFrame, batch: str) -> str | None:
        """Store a batch and return the folder of its part; None when the batch is already in."""
        now = self._contents()
        if batch in now["batches"]:
            return None
        part = self._write(rows)
        self._replace_contents([*now["parts"], part], [*now["batches"], batch])
        return posixpath.join(self.path, part)

    def read(self) -> DataFrame:
        """The current contents.  They stay readable until :meth:`remove_replaced`."""
        parts = self._contents()["parts"]
        if not parts:
            raise RuntimeError(f"nothing has been stored in {self.path}")
        return self._read(parts)

    def size(self) -> tuple[int, int]:
        """Number of data files that a reader opens, and their bytes."""
        sizes = [self._size(p) for p in self._contents()["parts"]]
        return sum(n for n, _ in sizes), sum(b for _, b in sizes)

    def compact(self, file_mb: int = 64) -> None:
        """Merge parts until files hold at least half of ``file_mb`` on average.

        Parts that are well filled stay as they are, so the work follows what has
        come since the last time, not the size of the table.  With ``merge`` all parts
        become one, and readers need not combine keys any more."""
        now, target = self._contents(), file_mb * MIB
        sizes = {p: self._size(p) for p in now["parts"]}
        thin = [p for p, (files, size) in sizes.items() if self.merge or files * target > 2 * size]
        files, size = sum(sizes[p][0] for p in thin), sum(sizes[p][1] for p in thin)
        if files <= 1 and len(thin) <= 1:
            return
        kept, part = [p for p in now["parts"] if p not in thin], None
        # Merged rows may take far less space than before; then fewer files are enough.
        while part is None or files > 1 + 2 * size / target:
            rows = self.bundle(self._read(thin if part is None else [part]))
            dealt = rows.repartitionByRange(max(1, size // target), *self.order)
            part = self._write(self.unbundle(dealt.sortWithinPartitions(*self.order)))
            files, size = self._size(part)
        self._replace_contents([*kept, part], now["batches"])

    def remove_replaced(self) -> None:
        """Delete parts that no longer count, among those written through this object.

        Call it when results read before the last compaction are no longer in use."""
        current = set(self._contents()["parts"])
        for part in [p for p in self._written if p not in current]:
            storage.remove_own(self.spark, posixpath.join(self.path, part))
            self._written.remove(part)
