"""Tests for output tables: atomic writes, batch replays, merges and file cleanup."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from tagatlas.files import StorageDirectory
from tagatlas.sinks.layout import BatchId
from tagatlas.sinks.log import BatchLog
from tagatlas.sinks.table import Table, merge_by_sum, merge_by_upsert
from tests.support import frame, get_physical_plan, rows

SCHEMA = "abbr STRING, n BIGINT"


@pytest.fixture
def counts(spark):
    return lambda *records: frame(spark, SCHEMA, records)


def count_write_dirs(table_path: Path) -> int:
    return len(list(table_path.glob("data/write=*")))


def test_new_table_reads_as_empty_only_with_schema(spark, tmp_path):
    assert rows(Table(spark, str(tmp_path), SCHEMA, partition_by="abbr").read()) == []
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_failed_write_leaves_table_unchanged(spark, tmp_path, counts):
    table = Table(spark, str(tmp_path))
    table.replace(counts(("EL", 1)))
    failing_df = counts(("EL", 2)).withColumn(
        "n", F.raise_error("made to fail").cast("long")
    )
    with pytest.raises(Exception, match="made to fail"):
        table.replace(failing_df)
    assert rows(Table(spark, str(tmp_path)).read()) == [("EL", 1)]


def test_self_overwrite_preserves_reader_snapshot(spark, tmp_path, counts):
    writer = Table(spark, str(tmp_path))
    reader = Table(spark, str(tmp_path))
    writer.create(counts(("EL", 1)))
    snapshot_df = reader.read()
    writer.replace(writer.read().withColumn("n", F.col("n") + 1))
    writer.create(counts(("EL", 99)))
    assert rows(snapshot_df) == [("EL", 1)]
    assert rows(reader.read()) == [("EL", 2)]


def test_partitions_are_replaced_and_dropped_independently(spark, tmp_path, counts):
    table = Table(spark, str(tmp_path), partition_by="abbr")
    table.replace(counts(("EL", 1), ("", 2), ("E*", 3), ("../é", 4), ("07", 5)))
    replaced_partitions = table.replace_partitions(
        counts(("EL", 6), ("EL", 6), ("new", 7))
    )
    unchanged_rows = [("", 2), ("../é", 4), ("07", 5), ("E*", 3)]
    assert rows(table.read()) == [*unchanged_rows, ("EL", 6), ("EL", 6), ("new", 7)]
    assert table.replace_partitions(counts()) == []
    table.drop_partitions(replaced_partitions)
    assert rows(table.read()) == unchanged_rows


def test_read_partitions_prunes_other_partitions(spark, tmp_path, counts):
    table = Table(spark, str(tmp_path), partition_by="abbr")
    table.replace(counts(("07", 1), ("7", 2), ("", 3)))
    for pruned_file in tmp_path.glob("data/*/by_abbr=7/*.parquet"):
        pruned_file.write_text("damaged on purpose: this file must not be opened")
    assert rows(table.read_partitions(["07", ""])) == [("", 3), ("07", 1)]
    assert "PartitionFilters: []" not in get_physical_plan(
        table.read_partitions(["07"])
    )


def test_replayed_batch_is_written_once_per_stream(spark, tmp_path, counts):
    for batch_id in (BatchId("first", 0), BatchId("first", 0), BatchId("second", 0)):
        Table(spark, str(tmp_path)).append(counts(("EL", 1)), batch_id)
    assert rows(Table(spark, str(tmp_path)).read()) == [("EL", 1)] * 2


def test_merge_accumulates_sums_and_bounds_file_count(spark, tmp_path, counts):
    table = Table(spark, str(tmp_path), SCHEMA, partition_by="abbr", keep=0)
    for batch_number in range(7):
        batch_df = counts(("EL", batch_number), (f"R{batch_number % 2}", 1))
        table.merge(batch_df, merge_by_sum("n"), BatchId("stream", batch_number))
    assert rows(table.read()) == [("EL", 21), ("R0", 4), ("R1", 3)]
    assert len(list(tmp_path.glob("data/*/*/*.parquet"))) == 3
    assert table.holds(BatchId("stream", 6))


def test_upsert_replaces_only_matching_keys(spark, tmp_path, counts):
    table = Table(spark, str(tmp_path), SCHEMA, partition_by="abbr")
    for updates in (
        [("_É *", 9), ("", 1), ("YE", 2)],
        [("_É *", None), ("", 5), ("ZO", 3)],
    ):
        table.merge(counts(*updates), merge_by_upsert("abbr"))
    assert rows(table.read()) == [("", 5), ("YE", 2), ("ZO", 3), ("_É *", None)]


def test_older_handle_reads_and_appends_to_latest_version(spark, tmp_path, counts):
    old_handle = Table(spark, str(tmp_path))
    new_handle = Table(spark, str(tmp_path), keep=0)
    old_handle.replace(counts(("EL", 1)))
    for n in (2, 3):
        new_handle.replace(counts(("EL", n)))
    assert rows(old_handle.read()) == [("EL", 3)]
    old_handle.append(counts(("YE", 4)))
    assert rows(new_handle.read()) == [("EL", 3), ("YE", 4)]


def sum_with_duckdb(directory: Path) -> int:
    return duckdb.sql(f"SELECT sum(n) FROM '{directory}/**/*.parquet'").fetchall()[0][0]


def test_external_readers_see_correct_log_totals_after_crashes_and_compaction(
    spark, tmp_path, counts, monkeypatch
):
    def open_log() -> BatchLog:
        return BatchLog(
            spark, f"{tmp_path}/log", SCHEMA, partition_by={"abbr": F.col("abbr")}
        )

    def crash_after_first_move(operation, original_move=StorageDirectory.move) -> None:
        def move_and_fail(*args):
            original_move(*args)
            raise OSError("made to fail")

        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="made to fail"
        ):
            patch.setattr(StorageDirectory, "move", move_and_fail)
            operation()

    for i in range(9):
        batch_df, batch_id = counts(("EL", 1), ("", 2), (f"R{i}", 4)), BatchId(
            "stream", i
        )
        if i == 3:
            crash_after_first_move(lambda: open_log().append(batch_df, batch_id))
        open_log().append(batch_df, batch_id)
        open_log().append(batch_df, batch_id)
        assert sum_with_duckdb(tmp_path / "log") == 7 * (i + 1)

    expected_rows = rows(open_log().read())
    crash_after_first_move(open_log().merge_files)
    open_log().merge_files()
    assert (
        rows(open_log().read()) == expected_rows
        and sum_with_duckdb(tmp_path / "log") == 63
    )
    assert len(open_log().files()) == 11
    assert sum_with_duckdb(tmp_path / "log.batches/replaced") == 27


def test_writer_deletes_only_its_own_superseded_files(spark, tmp_path, counts):
    Table(spark, str(tmp_path)).replace(counts(("EL", 1)))
    (tmp_path / "notes.txt").write_text("someone else's")
    existing_paths = set(tmp_path.rglob("*"))
    table = Table(spark, str(tmp_path), keep=0)
    for n in (2, 3, 4):
        table.replace(counts(("EL", n)))
    assert existing_paths <= set(tmp_path.rglob("*"))
    assert count_write_dirs(tmp_path) == 2
    assert rows(table.read()) == [("EL", 4)]
