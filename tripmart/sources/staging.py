"""Staged table writes that the next run can recover after an interruption at any point.

Parquet directories can't be swapped atomically, and a partition is briefly missing while it is overwritten. A writer
therefore stages all the new data, writes a ready marker, and only then modifies a table. Publishing must be
idempotent. A run interrupted before the marker is written has changed nothing; after that, the next run republishes
the same rows.
"""

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import TypeVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources.filesystem import Location, OwnedFolder
from tripmart.sources.literals import to_json_line
from tripmart.sources.tables import UnpartitionedTable, PartitionedTable

_READY_MARKER = "ready.json"
_PUBLISHED_MARKER = "published.json"

Outcome = TypeVar("Outcome")


class StagingArea:
    """The directory in which a single writer stages its changes."""

    def __init__(self, spark: SparkSession, path: str):
        self._location = Location(spark, path)

    @contextmanager
    def new_folder(self) -> Iterator[Location]:
        """Yield a staging directory for one change. It is deleted on exit, unless publishing was interrupted."""
        folder = OwnedFolder(
            self._location.spark, f"{self._location.path}/{uuid4().hex}"
        )
        try:
            yield folder
        except Exception:
            if not _is_ready(folder):
                folder.remove()
            raise
        # Clear the ready marker first: a partially deleted directory must never appear ready.
        if _is_ready(folder):
            _mark_published(folder)
        folder.remove()

    def finish_stopped_run(
        self, publish: Callable[[Location, dict], Outcome]
    ) -> Outcome | None:
        """Recover a ready but unpublished change, if any, by calling ``publish`` with its directory and metadata.

        The staged data is then marked as published but not deleted, because the interrupted run owns it.
        """
        folder = next(
            filter(
                _is_ready,
                (self._location / name for name in self._location.child_names()),
            ),
            None,
        )
        if folder is None:
            return None
        result = publish(folder, json.loads((folder / _READY_MARKER).read_text()))
        _mark_published(folder)
        return result


def mark_ready(folder: Location, metadata: Mapping | None = None) -> None:
    """Commit to publishing the data staged in ``folder``. The ready marker stores ``metadata`` for recovery."""
    (folder / _READY_MARKER).create_text(to_json_line(metadata or {}))


def _is_ready(folder: Location) -> bool:
    return (folder / _READY_MARKER).exists()


def _mark_published(folder: Location) -> None:
    (folder / _READY_MARKER).move_to(folder / _PUBLISHED_MARKER)


class StagedWriter:
    """Overwrites a table's partitions with rows derived from that table, via a sibling staging directory."""

    def __init__(self, table: PartitionedTable):
        self._table = table
        self._staging = StagingArea(table.spark, f"{table.path.rstrip('/')}_staging")

    def finish_stopped_run(self) -> None:
        """Recover an interrupted overwrite. Call this before reading the table."""
        self._staging.finish_stopped_run(lambda folder, _: self._publish(folder))

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``."""
        with self._staging.new_folder() as folder:
            self._staged(folder).append(self._table.rebalanced(df))
            mark_ready(folder)
            self._publish(folder)

    def _publish(self, folder: Location) -> None:
        self._table.overwrite_partitions(self._staged(folder).read())

    def _staged(self, folder: Location) -> UnpartitionedTable:
        return UnpartitionedTable(
            self._table.spark, f"{folder.path}/rows", self._table.schema
        )
