"""Tests for the tables and files written by the batch jobs. All file contents are synthetic."""

import math

import pytest
from pyspark.sql import functions as F

from tagatlas.cli import build_parser, main
from tagatlas.functions.geometry import BoundingBox
from tagatlas.jobs.counts import CountsArchive, rename_tag
from tagatlas.operators.subscriptions import filter_by_box
from tagatlas.plans import counts, feed, files
from tagatlas.sinks.table import Table
from tagatlas.sources.regions import read_regions, write_region_csv
from tagatlas.streaming.job import TIMED
from tests.awkward import REGIONS
from tests.support import assert_rows, timestamp_at, frame, post, rows, write_tables


def read_table_rows(spark, table_path, *columns: str) -> list[tuple]:
    return rows(Table(spark, str(table_path)).read().select(*columns))


def test_load_reports_bad_lines_and_clears_only_loaded_partitions(
    spark, awkward, tmp_path
):
    summary = rows(counts.load_staged_counts(spark, awkward, str(tmp_path)))
    failed_regions = ["07", "a/b=c", "el", "É *"]
    assert {abbr for abbr, *_, replaced in summary if replaced} == {"EL", "", "NEW"}
    bad_lines = read_table_rows(spark, tmp_path / "bad_lines", "abbr", "file_name")
    assert bad_lines == [(abbr, "part-0.json") for abbr in failed_regions]
    assert {
        abbr for (abbr,) in read_table_rows(spark, tmp_path / "staging", "abbr")
    } == {*failed_regions, "XX"}
    assert (
        len(list(tmp_path.glob("staging/data/*/by_abbr=*"))) == len(failed_regions) + 1
    )
    assert (None,) not in read_table_rows(spark, tmp_path / "counts", "window_start")
    assert rows(counts.load_staged_counts(spark, awkward, str(tmp_path))) == summary


def test_load_staging_folders_preserves_source_files(spark, tmp_path):
    contents = {
        "EL/part-0.json": '{"hashtags":"#a","count":2}\n\n{"hashtags":"#a"}',
        "EL/part-1.json.tmp": '{"hash',
        "N +E/part-0.json": '{"hashtags":"#b","count":1}',
        "YE/part-0.json": '{"hashtags":"#a","count":"many"}',
    }
    for name, content in contents.items():
        (tmp_path / "staging" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "staging" / name).write_text(content)
    loaded_df = files.load_staging_folders(
        spark, f"{tmp_path}/staging", f"{tmp_path}/output"
    )
    assert rows(loaded_df) == [("EL", "#a", 2, 2, True), ("N +E", "#b", 1, 1, True)]
    assert all((tmp_path / "staging" / name).exists() for name in contents)


def test_backfill_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    previous_day_row = ("EL", timestamp_at(-86_400), "#a", 7)
    existing_rows = [
        previous_day_row,
        ("EL", timestamp_at(0), "#a", 5),
        ("EL", timestamp_at(0), "#b", 1),
        ("EL", timestamp_at(0), "#b", 1),
    ]
    posts_df = frame(spark, "posts", [post(1, "#a #c", (0.5, 1.5), second=3)])
    regions_df = frame(spark, "regions", REGIONS[:1])
    archive = CountsArchive(spark, str(tmp_path))
    archive.start_from(frame(spark, "stored_counts", existing_rows))

    expected = [
        previous_day_row,
        ("EL", timestamp_at(0), "#a", 1),
        ("EL", timestamp_at(0), "#b", 2),
        ("EL", timestamp_at(0), "#c", 1),
    ]
    for last_action in ("inserted", "updated"):
        actions = [row[-1] for row in rows(archive.backfill(posts_df, regions_df))]
        assert actions == ["kept", "updated", "kept", last_action]
        assert rows(archive.read()) == expected
    assert len(list(tmp_path.glob("data/*/by_day=2021-02-28"))) == 1

    failing_df = posts_df.withColumn(
        "text", F.raise_error("made to fail").cast("string")
    )
    with pytest.raises(Exception, match="made to fail"):
        archive.backfill(failing_df, regions_df)
    assert rows(CountsArchive(spark, str(tmp_path)).read()) == expected


def test_rename_tag_is_idempotent(spark, tmp_path):
    table, existing_rows = Table(spark, str(tmp_path)), [
        ("EL", timestamp_at(0), "#a", 2),
        ("EL", timestamp_at(0), "#b", 3),
    ]
    table.create(frame(spark, "stored_counts", existing_rows))
    for moved_count in (2, 0):
        renamed_df = rename_tag(table.read(), "#a", "#b", table)
        assert rows(renamed_df) == [("EL", timestamp_at(0), "#b", 5, moved_count)]


def test_replayed_renames_are_stored_per_window(spark, tmp_path):
    existing_rows = [
        ("EL", timestamp_at(0), "#a", 1),
        ("EL", timestamp_at(0), "#b", 2),
        ("EL", timestamp_at(10), "#a", 4),
    ]
    data_dir = write_tables(
        tmp_path, stored_counts=existing_rows, tag_renames=[(1, "#a", "#b")]
    )
    counts.replay_tag_renames(spark, data_dir, str(tmp_path))
    assert read_table_rows(spark, tmp_path, "*") == [
        ("EL", timestamp_at(0), "#b", 3),
        ("EL", timestamp_at(10), "#b", 4),
    ]


def test_csv_lines_are_neither_quoted_nor_trimmed(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, stored_counts=[("EL", timestamp_at(0), ' #é,"b"\t\\', 2)] * 2
    )
    counts.csv_lines(spark, data_dir, f"{tmp_path}/output")
    (output_file,) = tmp_path.glob("output/data/*/by_abbr=EL/*.txt")
    assert output_file.read_text(encoding="utf-8") == ' #é,"b"\t\\,4\n'


def test_each_message_is_written_to_exactly_one_partition(spark, awkward, tmp_path):
    decoded_ids = rows(
        feed.decode_posts(spark, awkward, str(tmp_path)).select("message_id")
    )
    table = Table(spark, str(tmp_path))
    rejects = rows(
        table.read_partitions(["rejects"]).select("message_id", "status", "payload")
    )
    posts = rows(table.read_partitions(["posts"]).select("message_id", "status"))
    written_ids = [row[:1] for row in posts + rejects]
    assert {status for _, status in posts} == {"post"}
    assert sorted(written_ids) == sorted(set(decoded_ids))
    assert (0, "malformed", "Service Unavailable") in rejects


def test_duplicate_nested_key_affects_only_its_own_field(spark, tmp_path):
    payloads = [
        '{"text":"a","coordinates":{"type":"P","type":"P","coordinates":[1,2]}}',
        '{"lang":{"x":{"k":1,"k":2},"lang":"de"},"text":"b","id_str":"7"}',
        '{"text":{"k":1,"k":2}}',
    ]
    data_dir = write_tables(
        tmp_path,
        feed_messages=[(n, timestamp_at(0), p) for n, p in enumerate(payloads)],
    )
    assert rows(feed.decode_posts(spark, data_dir)) == [
        (0, "post", None, timestamp_at(0), "a", None, 2.0, 1.0),
        (1, "post", "7", timestamp_at(0), "b", None, None, None),
        (2, "no_text", None, None, None, None, None, None),
    ]


def test_filter_by_box_includes_boundary_points(spark):
    posts_df = frame(
        spark, "posts", [post(1, "", (1.0, 4.0)), post(2, "", (4.0, 1.0)), post(3, "")]
    )
    assert rows(filter_by_box(posts_df, BoundingBox(1, 2, 3, 4)).select("post_id")) == [
        (1,)
    ]


def test_region_list_round_trips_through_csv(spark, tmp_path):
    regions = [*REGIONS, ("08", "a\\b\r\n#c", "\\N", 0.1 + 0.2, -0.0, math.nan, 1e-300)]
    write_region_csv(frame(spark, "regions", regions), f"{tmp_path}/list.csv")
    assert_rows(read_regions(spark, f"{tmp_path}/list.csv"), regions)
    validated_rows = rows(files.check_region_list(spark, f"{tmp_path}/list.csv"))
    assert [row[-1] for row in validated_rows] == [True] * 5 + [False] * 3


def test_region_list_tolerates_crlf_blank_lines_and_missing_values(spark, tmp_path):
    (tmp_path / "list.csv").write_bytes(
        b'Elm,EL,1,2,3,4,01\r\n"A, B",AB,1,,x,4,"02"\r\n\r\n'
    )
    assert rows(files.check_region_list(spark, f"{tmp_path}/list.csv")) == [
        ("01", "Elm", "EL", 1.0, 2.0, 3.0, 4.0, True),
        ("02", "A, B", "AB", 1.0, None, None, 4.0, False),
    ]


@pytest.mark.parametrize(
    ("variant", "expected"),
    [
        ("fused", ["#b", "#covid19", "#a", "#Covid"]),
        ("unfused", ["#covid19", "#b", "#art", "#a"]),
    ],
)
def test_file_top_tags_breaks_ties_by_tag_descending(
    spark, tmp_path, variant, expected
):
    (tmp_path / "lines.txt").write_text("#a #b #art\r\n#b, #Covid. #COVID")
    top_tags = rows(files.file_top_tags(spark, str(tmp_path), variant))
    assert [(rank, tag) for rank, tag, _ in top_tags] == list(
        enumerate(expected, start=1)
    )


def test_cli_prints_or_saves_result(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path, text_lines=[(1, "EL", timestamp_at(0), "#shown")])
    main(["sorted_tag_counts", data_dir])
    assert "#shown" in capsys.readouterr().out
    streaming_args = ["--every", "0.2", "--until-idle"]
    main(
        [
            "sliding_counts",
            data_dir,
            "--size",
            "20",
            *streaming_args,
            "--save",
            f"{tmp_path}/saved",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/saved").count() == 2


def test_socket_command_defaults_to_timed_schedule():
    args = build_parser().parse_args(
        ["collect_from_socket", "EL", "counts", "--port", "9002"]
    )
    assert (args.every, args.duration) == (TIMED.every, TIMED.duration) == (5, 185)
    assert args.port == 9002
