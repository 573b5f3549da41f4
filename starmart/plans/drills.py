"""Fault injection for recovery drills: interrupt a load at a critical point to verify that the next run recovers.

As in a real crash, any data the load has already written is left behind unpublished.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from starmart.sources.scratch import PartitionSpec
from starmart.sources.store import Change, Store, WriteResult

Job = Callable[[Store], object]


class _InjectedFailure(Exception):
    pass


def stop_before_publishing(
    job: Job, store: Store, should_fail: Callable[[Change], bool]
) -> bool:
    """Run ``job``, failing before it publishes a change matching ``should_fail``. Return whether it was interrupted."""

    class FailingStore(Store):
        def publish(self, change: Change) -> None:
            if should_fail(change):
                raise _InjectedFailure
            super().publish(change)

    return _run_until_stopped(job, FailingStore(store.spark, store.location))


def stop_before_writing(job: Job, store: Store, tables: Collection[str]) -> bool:
    """Run ``job``, failing before it appends to any of ``tables``. Return whether it was interrupted."""

    class FailingChange(Change):
        def append(
            self, table: str, rows: DataFrame, split_by: PartitionSpec = None
        ) -> WriteResult:
            if table in tables:
                raise _InjectedFailure
            return super().append(table, rows, split_by)

        def discard(self) -> None:
            """Skip cleanup to simulate a crash."""

    class FailingStore(Store):
        def begin(self) -> Change:
            return FailingChange(self, self.snapshot().base)

    return _run_until_stopped(job, FailingStore(store.spark, store.location))


def _run_until_stopped(job: Job, store: Store) -> bool:
    try:
        job(store)
    except _InjectedFailure:
        return True
    return False
