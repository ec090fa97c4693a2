"""A thread-safe cache that opens each table only once."""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame


class LazyTableCache(dict[str, DataFrame]):
    """DataFrames keyed by table name, opened on first access. Concurrent jobs share one file listing per table."""

    def __init__(self, open_table: Callable[[str], DataFrame]) -> None:
        super().__init__()
        self._open_table = open_table
        self._locks: dict[str, Lock] = {}

    def __missing__(self, table: str) -> DataFrame:
        with self._locks.setdefault(table, Lock()):
            if table not in self:
                self[table] = self._open_table(table)
            return self[table]
