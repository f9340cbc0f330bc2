"""Idempotent batch appends to a directory of plain files that any tool can read.

Each batch is staged next to the output directory, committed with a marker, then moved into place::

    <location>/by_abbr=EL/part-....parquet
    <location>.batches/<stream>-<number>

Replaying a committed batch writes nothing and only moves staged files left by a crash, so after
every batch the output contains each row exactly once. Supports concurrent readers, but only one
writer at a time.
"""

import json
import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from itertools import count, groupby
from posixpath import dirname
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tagatlas.files import StorageDirectory
from tagatlas.sinks.layout import BatchId, partition_label, write_files


def is_batch_log(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is managed by a :class:`BatchLog`."""
    return StorageDirectory(spark, f"{location.rstrip('/')}.batches").has("")


class BatchLog:
    """An append sink at ``location``, with one partition level per entry in ``partition_by``."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        *,
        format: str = "parquet",
        partition_by: Mapping[str, Column] | None = None,
        sort_by: Sequence[Column | str] = (),
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self.format = format
        self._files = StorageDirectory(spark, location)
        self._ledger = StorageDirectory(spark, f"{self.location}.batches")
        self._partition_by = partition_by or {}
        self._sort_by = sort_by
        self._own_writes: set[str] = set()

    def read(self, **labels: Collection[str]) -> DataFrame:
        """Read all rows, or prune to partitions matching ``labels`` without listing the others."""
        if labels:
            return self.read_files(self._files.matching(self._folders(labels)))
        return self.read_files([""] if self._files.has("") else [])

    def files(self, **labels: Collection[str]) -> list[str]:
        """List the relative paths of the data files that :meth:`read` scans."""
        return self._files.matching(f"{self._folders(labels)}part-*")

    def files_holding(self, keys: DataFrame, **labels: Collection[str]) -> list[str]:
        """Return the :meth:`files` that contain at least one row matching ``keys``."""
        if not all(labels.values()):
            return []
        df = self.read(**labels).select(*keys.columns, "_metadata.file_path")
        paths = df.join(keys, keys.columns, "left_semi").select("file_path").distinct()
        depth = len(self._partition_by) + 1
        return sorted(
            "/".join(unquote(path).split("/")[-depth:]) for (path,) in paths.collect()
        )

    def read_files(self, paths: Sequence[str]) -> DataFrame:
        """Read the given files or subdirectories, relative to ``location``."""
        reader = self.spark.read.format(self.format).schema(self.schema)
        df = reader.load(
            [self._files / path for path in paths], recursiveFileLookup=True
        )
        return df if paths else df.limit(0)

    def resume(self, batch_id: BatchId) -> bool:
        """Return whether a batch is already committed, completing any pending file moves if so."""
        if is_committed := self._ledger.has(marker := _batch_marker_name(batch_id)):
            self._move_in(**json.loads(self._ledger.read_text(marker)))
        return is_committed

    def append(
        self, df: DataFrame, batch_id: BatchId, replaced_files: Sequence[str] = ()
    ) -> None:
        """Idempotently append a batch, replacing the :meth:`files` listed in ``replaced_files``.

        Replaced files from other runs are archived under ``.batches/replaced`` rather than deleted.
        """
        if self.resume(batch_id):
            return
        labels = {
            f"by_{name}": partition_label(value)
            for name, value in self._partition_by.items()
        }
        output_df = df.withColumns(labels).select(
            *StructType.fromDDL(self.schema).names, *labels
        )
        staging_dir = f"draft-{uuid.uuid4().hex}"
        write_files(
            output_df,
            self._ledger / staging_dir,
            self.format,
            list(labels),
            self._sort_by,
        )
        self._own_writes.update(_parse_write_ids(self._first_file(staging_dir)))
        commit = {"draft": staging_dir, "replaced": list(replaced_files)}
        self._ledger.create(_batch_marker_name(batch_id), json.dumps(commit).encode())
        self._move_in(**commit)
        self._ledger.remove(staging_dir)

    def merge_files(self, small_file_bytes: int = 32 << 20) -> None:
        """Compact the small files in each partition that has several, leaving the rows unchanged.

        An interrupted compaction is completed by the next call. Requires exclusive access. Do not
        compact a streaming source directory, as the stream would ingest the compacted files as
        new data.
        """
        batch_ids = (BatchId("merge", number) for number in count())
        batch_id = next(
            candidate for candidate in batch_ids if not self.resume(candidate)
        )
        small_files = [
            path for path in self.files() if self._files.size(path) < small_file_bytes
        ]
        file_groups = (list(paths) for _, paths in groupby(small_files, dirname))
        if files_to_compact := [
            path for paths in file_groups if len(paths) > 1 for path in paths
        ]:
            self.append(self.read_files(files_to_compact), batch_id, files_to_compact)

    def _folders(self, labels: Mapping[str, Collection[str]]) -> str:
        """Build a glob for partitions matching ``labels``, with wildcards for unspecified levels."""
        patterns = {
            name: "{" + ",".join(values) + "}" for name, values in labels.items()
        }
        return "".join(
            f"by_{name}={patterns.get(name, '*')}/" for name in self._partition_by
        )

    def _first_file(self, path: str) -> str:
        for _ in range(len(self._partition_by) + 1):
            path = "/".join([path, *self._ledger.names(path)[:1]])
        return path

    def _move_in(self, draft: str, replaced: Sequence[str]) -> None:
        pending = self._ledger.names(draft)
        while pending:
            if self._files.has(path := pending.pop()):
                pending += [
                    f"{path}/{entry}" for entry in self._ledger.names(f"{draft}/{path}")
                ]
            else:
                self._ledger.move(f"{draft}/{path}", self._files / path)
        for path in filter(self._files.has, replaced):
            if self._own_writes.intersection(_parse_write_ids(path)):
                self._files.remove(path)
            else:
                self._files.move(path, self._ledger / f"replaced/{path}")


def _parse_write_ids(path: str) -> list[str]:
    """Extract the UUID that Spark embeds in every part file name of a write, if present."""
    return re.findall(r"part-\d+-([0-9a-f-]{36})", path)


def _batch_marker_name(batch_id: BatchId) -> str:
    return f"{batch_id.stream}-{batch_id.number}"
