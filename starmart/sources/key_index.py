"""A bucketed copy of a table's key column, similar to a primary key index in a database.

Identifying the new rows in a batch requires a join against all stored keys. Joining the table itself shuffles every
stored key for every batch. Joining the bucketed index shuffles only the batch.
"""

from pyspark.sql import DataFrame

from starmart.sources.buckets import Buckets
from starmart.sources.store import Change


class KeyIndex:
    """An index of the keys in ``table``, stored as ``<table>_keys`` and refreshed as part of ``change``.

    If ``buckets`` is omitted, an existing index keeps its bucket count and a new one is sized for the table.
    """

    def __init__(
        self, change: Change, table: str, key: str, buckets: int | None = None
    ):
        self._change = change
        self._table = table
        self.name = f"{table}_keys"
        existing = change.buckets(self.name)
        self._buckets = (
            Buckets(key, buckets)
            if buckets
            else existing or Buckets.fitting(change.read(table), key)
        )
        indexed_paths = set(change.marks(self.name).get("covers", []))
        table_paths = set(change.paths(table))
        # Rebuild if the bucketing changed or indexed files were rewritten, since a rewrite may have removed keys.
        if existing != self._buckets or not indexed_paths <= table_paths:
            change.replace(
                self.name,
                self._buckets.deal(change.read(table).select(key)),
                self._buckets,
            )
            change.mark(self.name, covers=change.paths(table))
        elif indexed_paths != table_paths:
            self.add(
                change.scan(change.schema(table), sorted(table_paths - indexed_paths))
            )
        self._keys = change.read_bucketed(self.name)

    def join(self, df: DataFrame, how: str) -> DataFrame:
        """Semi or anti join ``df``, which has one row per key, against the index as it was when opened."""
        return self._buckets.deal(df).join(self._keys, self._buckets.key, how)

    def add(self, df: DataFrame) -> None:
        """Index the keys of rows appended to the table since the last index update."""
        self._change.append(
            self.name, self._buckets.deal(df.select(self._buckets.key)), self._buckets
        )
        self._change.mark(self.name, covers=self._change.paths(self._table))
