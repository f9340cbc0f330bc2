"""Tests that streaming results are unaffected by batching, input order, restarts and crashes."""

import json
import os
import time
from collections import Counter
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tagatlas.files import StorageDirectory
from tagatlas.jobs.counts import get_region_partitioned_table
from tagatlas.operators.tags import explode_tags
from tagatlas.plans.catalog import QUERIES
from tagatlas.plans.files import relay_feed, watch_folder
from tagatlas.sources.tables import DataFolder, stream_table
from tagatlas.sources.text import stream_socket_lines
from tagatlas.streaming.job import Schedule
from tagatlas.streaming.snapshots import RegionSnapshots, TimedCollection
from tagatlas.streaming.totals import HeavyTags
from tagatlas.streaming.windows import OnTimeTrends, watermarked_counts
from tests.awkward import REGIONS, generate_edge_case_tables
from tests.support import (
    FAR_TIME_ZONE,
    assert_matches_sql,
    assert_rows,
    timestamp_at,
    frame,
    reference_clean_tags,
    post,
    rows,
    write_tables,
)
from tests.test_statements import STATEMENTS, STREAMING_QUERIES

STREAMED_TABLES = {
    "refresh_report": ["stored_counts", "posts", "case_reports"],
    "live_case_totals": ["case_reports"],
}
LIVE_TABLES = ["feed_messages", "posts", "text_lines", "page_requests"]


@pytest.fixture
def doomed_outputs(monkeypatch) -> set[str]:
    """Return a set of path prefixes under which streams fail between table commit and checkpoint."""
    failing_prefixes = set()
    original_create = StorageDirectory.create

    def commit_and_crash(folder, *args):
        original_create(folder, *args)
        if folder.location.startswith(tuple(failing_prefixes)):
            raise RuntimeError("made to crash")

    monkeypatch.setattr(StorageDirectory, "create", commit_and_crash)
    return failing_prefixes


def make_text_line_rows(*records: tuple[str, float, str]) -> list[tuple]:
    return [(0, abbr, timestamp_at(second), text) for abbr, second, text in records]


def count_stored_rows(spark, path) -> int:
    """Count the rows in the Parquet files at the given path."""
    return spark.read.parquet(str(path)).count()


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_out_of_order_input_matches_sql_after_restart_and_crash(
    concurrently, tmp_path, doomed_outputs, name
):
    def check(spark, name: str) -> None:
        tables = generate_edge_case_tables()
        data_dir = tmp_path / name
        output_dir = f"{tmp_path}/{name}/output"
        streamed_tables = {
            table: tables.pop(table) for table in STREAMED_TABLES.get(name, LIVE_TABLES)
        }
        folder = write_tables(data_dir, **tables)

        def append_and_run(batch_index: int):
            write_tables(
                data_dir,
                **{
                    table: records[batch_index::3]
                    for table, records in streamed_tables.items()
                },
            )
            return QUERIES[name](spark, folder, output_dir)

        append_and_run(0)
        doomed_outputs.add(output_dir)
        with pytest.raises(StreamingQueryException, match="made to crash"):
            append_and_run(1)
        doomed_outputs.remove(output_dir)
        assert assert_matches_sql(append_and_run(2), STATEMENTS[name], folder) > 0

    concurrently(check, FAR_TIME_ZONE)


def test_restart_processes_pending_input_exactly_once(spark, tmp_path):
    for second in (0, 10, 5):
        late_post = (
            9,
            timestamp_at(second),
            timestamp_at(second + 10.001),
            1,
            "#late",
            "en",
            0.5,
            1.5,
        )
        write_tables(
            tmp_path, posts=[post(second, "#a #a", (0.5, 1.5), second), late_post]
        )
    stream = stream_table(
        spark, f"{tmp_path}/posts.parquet", "posts", files_per_batch=1
    )
    regions_df = frame(spark, "regions", REGIONS[:1])
    checkpoint_dir = f"{tmp_path}/checkpoint"

    job = OnTimeTrends(regions_df, str(tmp_path))
    assert [
        n
        for *_, n in rows(job.run(stream, checkpoint_dir, Schedule(86_400, batches=1)))
    ] == [2]
    job = OnTimeTrends(regions_df, str(tmp_path))
    assert rows(job.run(stream, checkpoint_dir)) == [
        ("EL", timestamp_at(0), "#a", 4),
        ("EL", timestamp_at(10), "#a", 2),
    ]
    assert job.late.read().count() == 3


def test_relay_feed_quarantines_malformed_messages(spark, tmp_path):
    # Synthetic messages; the last one is intentionally truncated.
    common_fields = {"lang": "de", "coordinates": {"coordinates": [2, 1]}}
    payloads = [
        json.dumps({"text": text, **common_fields})
        for text in ("Regen!\nviel", "Sonne")
    ]
    payloads += [json.dumps({"text": "regen", "lang": "de"}), '{"text": "Reg']
    write_tables(
        tmp_path,
        feed_messages=[(n, timestamp_at(0), text) for n, text in enumerate(payloads)],
    )
    source_path = f"{tmp_path}/feed_messages.parquet"
    output_dir = f"{tmp_path}/output"

    forwarded_df = relay_feed(
        spark, source_path, output_dir, ("regen",), ("de",), "0,0,1,2", mode="all"
    )
    assert rows(forwarded_df) == [(0, "Regen!\nviel", True, True)]
    assert rows(spark.read.parquet(f"{output_dir}/rejects")) == [
        (3, timestamp_at(0), "malformed", payloads[3])
    ]


def test_redelivered_posts_are_deduplicated_across_restarts(spark, tmp_path):
    for batch_index, post_ids in enumerate(["ab", "bc"]):
        payloads = [
            json.dumps({"id_str": post_id, "text": f"delivery {batch_index}"})
            for post_id in post_ids
        ]
        messages = [
            (2 * batch_index + n, timestamp_at(batch_index * 10**6), text)
            for n, text in enumerate(payloads)
        ]
        folder = write_tables(tmp_path, feed_messages=messages)
        result_df = QUERIES["drop_redelivered_posts"](
            spark, folder, f"{tmp_path}/output"
        )
    assert [row[-1][-1] for row in rows(result_df)] == ["0", "0", "1"]
    assert count_stored_rows(spark, tmp_path / "output/posts") == 3
    state_df = spark.read.format("statestore").load(f"{tmp_path}/output/checkpoint")
    assert "string" not in state_df.schema["value"].simpleString()


def test_deleted_post_is_purged_from_archive_and_not_restored_on_redelivery(
    spark, tmp_path
):
    def append_and_run(first_id: int, *messages: dict):
        records = [
            (first_id + n, timestamp_at(first_id), json.dumps(message))
            for n, message in enumerate(messages)
        ]
        folder = write_tables(tmp_path, feed_messages=records)
        return rows(
            QUERIES["apply_delete_notices"](spark, folder, f"{tmp_path}/output")
        )

    # Synthetic messages.
    post_a, post_b, post_c = (
        {"id_str": post_id, "text": f"#all #{post_id} #all"} for post_id in "abc"
    )
    delete_b, delete_c = (
        {"delete": {"status": {"id_str": post_id}}} for post_id in "bc"
    )
    assert append_and_run(0, post_a, post_b, delete_c) == [
        ("#a", 1, 0, "a"),
        ("#all", 4, 0, "b"),
        ("#b", 1, 0, "b"),
    ]
    assert append_and_run(10, delete_b, post_b, post_c) == [
        ("#a", 1, 0, "a"),
        ("#all", 2, 4, "a"),
        ("#b", 0, 1, None),
        ("#c", 0, 1, None),
    ]
    texts_df = spark.read.parquet(f"{tmp_path}/output/posts").select("text").dropna()
    assert rows(texts_df) == [(post_a["text"],)]


def test_late_post_in_old_file_rewrites_only_its_hourly_partition(spark, tmp_path):
    folder = write_tables(tmp_path, posts=[post(1, "#a"), post(2, "#a", second=7200)])
    QUERIES["late_corrected_counts"](spark, folder, f"{tmp_path}/output")
    existing_files = set(tmp_path.glob("posts.parquet/*"))
    write_tables(
        tmp_path,
        posts=[(3, timestamp_at(1), timestamp_at(9000), 1, "#a", "en", None, None)],
    )
    os.utime(
        *set(tmp_path.glob("posts.parquet/*")) - existing_files,
        (0, time.time() - 8 * 86_400),
    )
    counts_df = QUERIES["late_corrected_counts"](spark, folder, f"{tmp_path}/output")
    assert rows(counts_df) == [
        (timestamp_at(0), "#a", 2, 1),
        (timestamp_at(7200), "#a", 1, 0),
    ]
    assert len(list(tmp_path.glob("output/counts/data/*/by_hour=*"))) == 3


def test_alert_is_written_once_and_retracted_when_late_data_raises_baseline(
    spark, tmp_path
):
    def append_and_run(*posts):
        folder = write_tables(tmp_path, posts=posts)
        return rows(QUERIES["tag_burst_alerts"](spark, folder, f"{tmp_path}/output"))

    alert = ("#a", timestamp_at(60), 6, 8)
    assert append_and_run(post(1, "#a " * 4, second=-60), post(2, "#a " * 4)) == []
    assert append_and_run(post(3, "#a " * 5, second=60)) == [
        ("#a", timestamp_at(60), 5, 8)
    ]
    assert append_and_run(post(6, "#a", second=61)) == [alert]
    assert not list(tmp_path.glob("output/alerts/*/*.parquet"))
    assert append_and_run(post(4, "no tag", second=200)) == [alert]
    assert count_stored_rows(spark, tmp_path / "output/alerts") == 1
    assert append_and_run(post(5, "#a #a", second=-240)) == []
    assert not list(tmp_path.glob("output/alerts/*/*.parquet"))


def test_each_window_is_appended_to_history_once_sorted_by_count(spark, tmp_path):
    second_batch = make_text_line_rows(
        ("EL", 9, "#b"), ("EL", 10, "none"), ("EL", 25, "#c")
    )
    for batch in (
        make_text_line_rows(("EL", 0, "#a #b")),
        second_batch,
        make_text_line_rows(("EL", 30, "#open")),
    ):
        folder = write_tables(tmp_path, text_lines=batch)
        QUERIES["append_window_snapshots"](spark, folder, f"{tmp_path}/output")
    files = tmp_path.glob("output/history/by_abbr=EL/*/*.json")
    snapshots = [
        [json.loads(line) for line in file.read_text().splitlines()] for file in files
    ]
    assert sorted(
        [(record["hashtags"], record["count"]) for record in snapshot]
        for snapshot in snapshots
    ) == [
        [("#b", 2), ("#a", 1)],
        [("#c", 1)],
    ]


def test_staging_is_cleared_only_after_successful_load(spark, tmp_path, monkeypatch):
    lines = make_text_line_rows(
        ("EL", 0, "#old"), ("EL", 10, "#new #new"), ("EL", 20, "no tags")
    )
    stream = DataFolder(spark, write_tables(tmp_path, text_lines=lines)).stream(
        "text_lines"
    )

    def fail_load(_):
        raise OSError("made to fail")

    job = RegionSnapshots(spark, str(tmp_path))
    monkeypatch.setattr(job.counts, "replace_partitions", fail_load)
    with pytest.raises(OSError, match="made to fail"):
        job.run(stream, f"{tmp_path}/checkpoint")
    (snapshot,) = tmp_path.glob("staging/data/*/by_abbr=EL/*/*.json")
    assert json.loads(snapshot.read_text()) == {"hashtags": "#new", "count": 2}

    job = RegionSnapshots(spark, str(tmp_path))
    assert rows(job.run(stream, f"{tmp_path}/checkpoint")) == [
        ("EL", timestamp_at(10), "#new", 2)
    ]
    assert rows(job.staging.read()) == []


def test_staged_snapshots_are_deleted_after_load(spark, tmp_path):
    folder = write_tables(
        tmp_path, text_lines=make_text_line_rows(("EL", 0, "#a"), ("YE", 10, "#b"))
    )
    assert QUERIES["collect_region_snapshot"](spark, folder, str(tmp_path)).count() == 2
    assert list((tmp_path / "staging/data").iterdir()) == []


def test_stop_file_terminates_unbounded_job_after_counting_last_window(spark, tmp_path):
    folder = write_tables(tmp_path, posts=[post(1, "#a " * 5)])
    schedule = Schedule(every=0.5, stop_file=f"{tmp_path}/checkpoint/offsets/0")
    alerts_df = QUERIES["tag_burst_alerts"](spark, folder, str(tmp_path), schedule)
    assert rows(alerts_df) == [("#a", timestamp_at(0), 5, 0)]


def test_timed_collection_stops_after_duration_and_overwrites_its_region(
    spark, tmp_path
):
    existing_counts = [
        ("EL", timestamp_at(-50), "#old", 1),
        ("YE", timestamp_at(-50), "#kept", 1),
    ]
    get_region_partitioned_table(spark, f"{tmp_path}/counts").replace(
        frame(spark, "stored_counts", existing_counts)
    )
    folder = write_tables(
        tmp_path, text_lines=make_text_line_rows(("EL", 1, "#a"), ("EL", 11, "#a #a"))
    )
    job = TimedCollection(spark, f"{tmp_path}/windows", f"{tmp_path}/counts")

    start_time = time.monotonic()
    stream = DataFolder(spark, folder).stream("text_lines")
    result_df = job.run(
        stream, f"{tmp_path}/checkpoint", Schedule(every=0.5, duration=2)
    )
    assert time.monotonic() - start_time >= 2
    assert not spark.streams.active
    assert rows(result_df) == [
        ("EL", timestamp_at(0), "#a", 1),
        ("EL", timestamp_at(10), "#a", 2),
        existing_counts[1],
    ]


def test_timed_collection_loads_input_arriving_after_last_trigger(spark, tmp_path):
    class InputAppendingCollection(TimedCollection):
        def store(self, counts, batch):
            super().store(counts, batch)
            if batch.number == 0:
                write_tables(tmp_path, text_lines=make_text_line_rows(("EL", 2, "#a")))

    folder = write_tables(tmp_path, text_lines=make_text_line_rows(("EL", 1, "#a")))
    job = InputAppendingCollection(spark, f"{tmp_path}/windows", f"{tmp_path}/counts")
    stream = DataFolder(spark, folder).stream("text_lines")
    schedule = Schedule(86_400, duration=3)
    assert rows(job.run(stream, f"{tmp_path}/checkpoint", schedule)) == [
        ("EL", timestamp_at(0), "#a", 2)
    ]


def test_non_file_source_is_drained_on_stop(spark, tmp_path):
    rate_stream = (
        spark.readStream.format("rate")
        .load()
        .select(F.lit("EL"), "timestamp", F.lit("#a"))
    )
    stream = rate_stream.toDF("abbr", "received_at", "value")
    job = TimedCollection(spark, f"{tmp_path}/windows", f"{tmp_path}/counts")
    result_df = job.run(stream, f"{tmp_path}/checkpoint", Schedule(every=6, duration=4))
    assert sum(n for *_, n in rows(result_df)) >= 2


def test_socket_source_is_compatible_with_timed_collection(spark, tmp_path):
    job = TimedCollection(spark, f"{tmp_path}/windows", f"{tmp_path}/counts")
    prepared_df = job.prepare(stream_socket_lines(spark, "EL"))
    assert prepared_df.isStreaming
    assert prepared_df.dtypes == job.result().dtypes


def test_windows_are_appended_after_watermark_passes(spark, tmp_path):
    folder = write_tables(
        tmp_path, text_lines=make_text_line_rows(("EL", 1, "#a #a"), ("EL", 100, "#b"))
    )
    tags_df = explode_tags(DataFolder(spark, folder).stream("text_lines"), "value")
    writer = watermarked_counts(tags_df, "received_at", size=20, slide=10).writeStream
    writer = writer.option("checkpointLocation", f"{tmp_path}/checkpoint")
    writer.trigger(availableNow=True).start(f"{tmp_path}/closed").awaitTermination()
    closed_windows_df = spark.read.parquet(f"{tmp_path}/closed")
    assert rows(closed_windows_df) == [
        ("EL", timestamp_at(-10), "#a", 2),
        ("EL", timestamp_at(0), "#a", 2),
    ]


def test_window_size_need_not_be_multiple_of_slide(spark, tmp_path):
    folder = write_tables(
        tmp_path, text_lines=make_text_line_rows(("EL", 4, "#a"), ("EL", 5, "#a"))
    )
    expected = [
        ("EL", timestamp_at(start), timestamp_at(start + 25), "#a", n)
        for start, n in [(-20, 1), (-10, 2)]
    ]
    expected += [("EL", timestamp_at(0), timestamp_at(25), "#a", 2)]
    assert_rows(QUERIES["sliding_counts"](spark, folder, size=25, slide=10), expected)


def test_window_preview_prints_each_batch(spark, tmp_path, capsys):
    QUERIES["window_preview"](
        spark,
        write_tables(tmp_path, text_lines=make_text_line_rows(("EL", 0, "#seen"))),
    )
    assert "#seen" in capsys.readouterr().out


def test_watch_folder_processes_each_file_once_regardless_of_age(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    (input_dir / "1.txt").write_text("#é #a\r\n#a", encoding="utf-8")
    assert rows(watch_folder(spark, str(input_dir), output_dir)) == [
        ("#a", 2),
        ("#é", 1),
    ]
    (input_dir / "2.txt").write_text("#a", encoding="utf-8")
    os.utime(input_dir / "2.txt", (0, time.time() - 8 * 86_400))
    assert rows(watch_folder(spark, str(input_dir), output_dir)) == [
        ("#a", 3),
        ("#é", 1),
    ]


def test_heavy_hitter_estimates_stay_within_error_bound_with_fixed_size_summary(
    spark, tmp_path
):
    rng = Random(3)
    num_counters = 20
    min_share = 0.1
    exact_counts = Counter()
    for batch_index in range(5):
        noise_tags = [f"#n{batch_index}x{rng.randrange(25)}" for _ in range(300)]
        text = " ".join(
            noise_tags
            + ["#rising"] * (3 + 25 * batch_index)
            + ["#early"] * (300 * (batch_index == 0))
        )
        exact_counts.update(reference_clean_tags(text))
        write_tables(
            tmp_path,
            text_lines=make_text_line_rows(("EL", 0, text), ("YE", 0, "#only")),
        )
    job = HeavyTags(spark, str(tmp_path), min_share, num_counters)
    stream = stream_table(
        spark, f"{tmp_path}/text_lines.parquet", "text_lines", files_per_batch=1
    )
    *heavy_hitters, other_region_row = rows(job.run(stream, f"{tmp_path}/checkpoint"))

    assert other_region_row == ("YE", "#only", 5, 5)
    assert [tag for _, tag, _, _ in heavy_hitters] == ["#early", "#rising"]
    for _, tag, estimate, total in heavy_hitters:
        assert total == exact_counts.total()
        assert 0 <= exact_counts[tag] - estimate <= total / num_counters
    assert job.summary.read().count() == num_counters + 1
