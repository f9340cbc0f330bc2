"""Versioned output tables with atomic commits.

Spark's overwrite mode deletes before it writes, so readers can see a partial table and a failed job
loses the existing data. Here every write goes to a new directory and becomes visible only once a
small version file listing the active directories is committed::

    <location>/data/write=<id>/by_abbr=EL/part-....parquet
    <location>/_versions/0000000007.json

Each version also records the last committed micro-batch, which makes replays idempotent.
A table supports concurrent readers, but only one writer at a time.
"""

import json
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.files import StorageDirectory
from tagatlas.scratch import materialize_with_metrics
from tagatlas.sinks.layout import (
    BatchId,
    partition_label,
    collect_partition_labels,
    write_files,
)

# Combines existing and incoming rows into the new contents of the affected partitions.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class _TableVersion:
    """Snapshot metadata describing a table's contents and file layout."""

    number: int
    schema: str | None
    format: str
    partition_by: str | None
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    note: str = ""


def _version_file(number: int) -> str:
    return f"_versions/{number:010d}.json"


def _parse_partition_label(folder: str) -> str:
    return folder.rpartition("=")[2]


class Table:
    """A versioned table at ``location``. An existing table retains its original layout.

    ``schema`` is only needed to read a table before its first write. Rows are partitioned by the
    ``partition_by`` column, or by the ``partition_value`` expression under that name. If a
    ``subfolder`` column is given, both partition columns are stored only in the path, not in the
    data files. Replaced files are retained for ``keep`` more versions, then deleted only if this
    instance wrote them.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str | None = None,
        *,
        format: str = "parquet",
        partition_by: str | None = None,
        partition_value: Column | None = None,
        subfolder: str | None = None,
        sort_by: Sequence[Column | str] = (),
        rebalance: bool = True,
        keep: int = 12,
    ):
        self.spark = spark
        self._root = StorageDirectory(spark, location)
        self._partition_value = partition_value
        self._subfolder = subfolder
        self._sort_by = sort_by
        self._rebalance = rebalance
        self._unwritten = _TableVersion(0, schema, format, partition_by)
        self._own_files: set[str] = set()
        self._recent_files: deque[set[str]] = deque(maxlen=keep + 1)

    @property
    def version(self) -> int:
        """The current version number, equal to the number of commits."""
        return self._current().number

    @property
    def note(self) -> str:
        """The commit note of the latest version."""
        return self._current().note

    def holds(self, batch_id: BatchId | None) -> bool:
        """Return whether a micro-batch has already been committed to this table."""
        return (
            batch_id is not None
            and self._current().batches.get(batch_id.stream, -1) >= batch_id.number
        )

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        return self._rows(self._current())

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the rows with the given partition values, pruning all other partitions."""
        version = self._current()
        labels = [partition_label(F.lit(value)) for value in values]
        return self._rows(
            version, F.coalesce(f"by_{version.partition_by}", F.lit("")).isin(labels)
        )

    def read_raw_lines(self) -> DataFrame:
        """Read a partitioned table as raw text: partition columns, ``file_name`` and ``value``."""
        version = replace(self._current(), format="text")
        partition_value = F.url_decode(
            F.coalesce(f"by_{version.partition_by}", F.lit(""))
        )
        lines = self._scan(version).select(
            partition_value.alias(version.partition_by), "_metadata.file_name", "*"
        )
        return lines.drop("write", f"by_{version.partition_by}")

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not already exist."""
        if not self.version:
            self.replace(df)

    def append(
        self, df: DataFrame, batch_id: BatchId | None = None, note: str = ""
    ) -> None:
        """Append ``df`` to the table."""
        if not self.holds(batch_id):
            base = replace(self._current(), note=note)
            self._commit(base, [*base.folders, *self._write(base, df)], df, batch_id)

    def replace(
        self, df: DataFrame, batch_id: BatchId | None = None, note: str = ""
    ) -> None:
        """Overwrite the entire table with ``df``."""
        if not self.holds(batch_id):
            base = replace(self._current(), note=note)
            self._commit(base, self._write(base, df), df, batch_id)

    def replace_partitions(
        self, df: DataFrame, batch_id: BatchId | None = None
    ) -> list[str]:
        """Overwrite the partitions present in ``df`` and return their labels."""
        if self.holds(batch_id):
            return []
        base = self._current()
        if not base.partition_by:
            raise ValueError(f"the table at {self._root.location} has no partitions")
        new_dirs = self._write(base, df)
        labels = set(map(_parse_partition_label, new_dirs))
        unchanged_dirs = [
            path for path in base.folders if _parse_partition_label(path) not in labels
        ]
        self._commit(base, unchanged_dirs + new_dirs, df, batch_id)
        return sorted(labels)

    def merge(
        self,
        updates: DataFrame,
        merge_fn: MergeFunction,
        batch_id: BatchId | None = None,
    ) -> None:
        """Merge ``updates`` into the table, reading and rewriting only the affected partitions."""
        if self.holds(batch_id):
            return
        base = self._current()
        if base.folders:
            updates, metrics = materialize_with_metrics(
                updates, labels=collect_partition_labels(self._value(base))
            )
            labels = set(metrics["labels"].split())
            affected_dirs = [
                path for path in base.folders if _parse_partition_label(path) in labels
            ]
            updates = merge_fn(
                self._rows(replace(base, folders=affected_dirs)), updates
            ).select(updates.columns)
        self.replace_partitions(updates, batch_id)

    def drop_partitions(self, labels: Sequence[str]) -> None:
        """Drop the partitions with the given labels."""
        if labels:
            base = self._current()
            self._commit(
                base,
                [
                    path
                    for path in base.folders
                    if _parse_partition_label(path) not in labels
                ],
            )

    def _current(self) -> _TableVersion:
        if version_files := self._root.names("_versions"):
            return _TableVersion(
                **json.loads(self._root.read_text(f"_versions/{version_files[-1]}"))
            )
        return self._unwritten

    def _value(self, version: _TableVersion) -> Column:
        partition_expr = self._partition_value
        return F.col(version.partition_by) if partition_expr is None else partition_expr

    def _scan(self, version: _TableVersion) -> DataFrame:
        columns = [
            "value STRING" if version.format == "text" else version.schema,
            "write STRING",
        ]
        if version.partition_by:
            columns.append(f"by_{version.partition_by} STRING")
        if self._subfolder and version.format == "text":
            columns.append(f"{self._subfolder} STRING")
        reader = self.spark.read.format(version.format).schema(", ".join(columns))
        if not version.folders:
            return reader.load([]).limit(0)
        paths = [self._root / path for path in version.folders]
        return reader.option("basePath", self._root / "data").load(paths)

    def _rows(
        self, version: _TableVersion, predicate: Column | None = None
    ) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(
                f"nothing has been written to {self._root.location}"
            )
        df = (
            self._scan(version)
            if predicate is None
            else self._scan(version).filter(predicate)
        )
        return df.drop("write", f"by_{version.partition_by}")

    def _write(self, version: _TableVersion, df: DataFrame) -> list[str]:
        partition_cols = []
        if version.partition_by:
            partition_cols = [f"by_{version.partition_by}"]
            df = df.withColumn(*partition_cols, partition_label(self._value(version)))
        if self._subfolder:
            df = df.drop(version.partition_by)
            partition_cols = [*partition_cols, self._subfolder]
        if version.format == "text":
            df = df.select("value", *partition_cols)
        write_dir = f"data/write={uuid.uuid4().hex}"
        self._own_files.add(write_dir)
        location = self._root / write_dir
        write_files(
            df, location, version.format, partition_cols, self._sort_by, self._rebalance
        )
        new_dirs = (
            [f"{write_dir}/{name}" for name in self._root.names(write_dir)]
            if partition_cols
            else [write_dir]
        )
        self._own_files.update(new_dirs)
        return new_dirs

    def _commit(
        self,
        base: _TableVersion,
        folders: list[str],
        df: DataFrame | None = None,
        batch_id: BatchId | None = None,
    ) -> None:
        version = replace(
            base,
            number=base.number + 1,
            schema=base.schema if df is None else df.schema.toNullable().toDDL(),
            folders=folders,
            batches=(
                {**base.batches, batch_id.stream: batch_id.number}
                if batch_id
                else base.batches
            ),
        )
        version_path = _version_file(version.number)
        self._root.create(version_path, json.dumps(asdict(version)).encode())
        self._own_files.add(version_path)
        self._recent_files.append(
            {version_path, *folders, *(path.rpartition("/")[0] for path in folders)}
        )
        for expired_path in self._own_files.difference(*self._recent_files):
            self._root.remove(expired_path)
            self._own_files.remove(expired_path)


def merge_by_sum(*measures: str) -> MergeFunction:
    """Return a merge function that sums ``measures``, grouping by all other columns."""

    def sum_measures(existing: DataFrame, updates: DataFrame) -> DataFrame:
        keys = [name for name in updates.columns if name not in measures]
        sums = (F.sum(name).alias(name) for name in measures)
        return existing.unionByName(updates).groupBy(*keys).agg(*sums)

    return sum_measures


def merge_by_upsert(*keys: str) -> MergeFunction:
    """Return a merge function that upserts incoming rows on ``keys``."""
    return lambda existing, updates: existing.join(
        updates, list(keys), "left_anti"
    ).unionByName(updates)
