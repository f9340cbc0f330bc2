"""Tests for report job output, validated with Python's built-in JSON parser."""

import json
import os
from collections import Counter
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tagatlas.jobs.reports import MapInputs
from tagatlas.plans import files, maps, pages, reports
from tagatlas.sinks.geojson import ReportDocument
from tagatlas.sinks.layout import BatchId
from tagatlas.sinks.table import Table
from tagatlas.sources.maps import count_features, parse_map_files, read_map_files
from tagatlas.sources.tables import DataFolder, stream_table
from tagatlas.streaming.job import Schedule
from tagatlas.streaming.reports import PostIndex, ReportRefresher
from tagatlas.streaming.windows import regional_window_log
from tests.awkward import (
    COUNTIES,
    OVERLAPPING_MULTIPOLYGON,
    UNCLOSED_POLYGON,
    POLYGON_WITH_HOLE,
)
from tests.support import (
    to_arrow_table,
    timestamp_at,
    frame,
    get_physical_plan,
    post,
    rows,
    run_sql,
    write_tables,
)

FEATURE_SCHEMA = "id STRING, type STRING, geometry STRING, name STRING"


def parse_strict_json(text: str):
    return json.loads(text, parse_constant=pytest.fail)


def read_document(document: ReportDocument) -> str:
    return Path(document.path).read_text(encoding="utf-8")


def test_region_report_publishes_valid_feature_collection(spark, awkward, tmp_path):
    reports.region_report(spark, awkward, str(tmp_path))
    document = ReportDocument.under(spark, str(tmp_path))
    collection = parse_strict_json(read_document(document))
    features = {feature["id"]: feature for feature in collection["features"]}

    assert collection["type"] == "FeatureCollection"
    assert [features[id]["geometry"] for id in ("01", "02", "03")] == [
        POLYGON_WITH_HOLE,
        OVERLAPPING_MULTIPOLYGON,
        None,
    ]
    assert features["99"]["properties"] == {"name": "No Region", "density": 2.0}
    for id, _, topics, _, _, examples in rows(
        run_sql(reports.REGION_REPORT_SQL, awkward)
    ):
        properties = features[id]["properties"]
        assert None not in properties.values()
        actual_topics = " ".join(
            f"{tag}={n}" for tag, n in properties.get("topics", {}).items()
        )
        assert actual_topics == (topics or "")
        assert properties.get("tweets_id") == (examples and examples.split(","))


def test_publish_map_combines_raw_files_with_streaming_counts(spark, awkward, tmp_path):
    data = DataFolder(spark, awkward)
    regions_path = tmp_path / "list.csv"
    shapes_path = tmp_path / "map.js"
    regions_path.write_text("Elm,EL,0,0,2,2,01\n")
    feature = {
        "type": "Feature",
        "id": "01",
        "properties": {"name": "Elm"},
        "geometry": POLYGON_WITH_HOLE,
    }
    shapes_path.write_text(f'var shapes = {{"features": [{json.dumps(feature)},]}};')
    files.count_feed(
        spark, data.path("feed_messages"), str(regions_path), f"{tmp_path}/live"
    )

    inputs = (
        shapes_path,
        regions_path,
        tmp_path / "live/counts",
        *map(data.path, ("case_reports", "posts")),
    )
    publish = partial(files.publish_map, spark, *map(str, inputs), f"{tmp_path}/site")
    [published_row] = rows(publish(times=2, pause=0))
    assert (
        published_row[:5]
        == rows(run_sql(reports.FEED_TO_MAP_REPORT_SQL, awkward))[0][:5]
    )

    shapes_path.write_text('var shapes = {"features": [')
    with pytest.raises(Exception, match="not a readable feature collection"):
        publish()
    assert [entry.name for entry in (tmp_path / "site").iterdir()] == ["report.json"]
    assert (
        len(parse_strict_json((tmp_path / "site/report.json").read_text())["features"])
        == 1
    )


def test_stream_table_rejects_overwritten_table(spark, tmp_path):
    Table(spark, str(tmp_path)).replace(frame(spark, "stored_counts", []))
    with pytest.raises(ValueError, match="replaced files"):
        stream_table(spark, str(tmp_path), "stored_counts")


@pytest.fixture
def elm(spark, tmp_path) -> str:
    """Create a data folder with one region, its map feature and no case reports."""
    features = [("01", "Feature", ("Elm", None), None)]
    regions = [("01", "Elm", "EL", 0.0, 0.0, 1.0, 1.0)]
    return write_tables(
        tmp_path, map_features=features, regions=regions, case_reports=[]
    )


def test_feed_report_includes_previously_stored_counts(spark, elm, tmp_path):
    existing_df = frame(
        spark,
        "stored_counts",
        [("EL", timestamp_at(0), "#top", 9), ("EL", timestamp_at(0), "#old", 5)],
    )
    regional_window_log(spark, f"{elm}/output/counts").append(
        existing_df, BatchId("earlier", 0)
    )
    message = {"text": "#new", "lang": "en", "coordinates": {"coordinates": [1, 1]}}
    write_tables(tmp_path, feed_messages=[(1, timestamp_at(0), json.dumps(message))])
    schedule = Schedule(every=0.5, until_idle=True)
    report_df = reports.feed_to_map_report(spark, elm, f"{elm}/output", schedule)
    assert rows(report_df.select("topics")) == [("#old=5 #new=1",)]
    assert not spark.streams.active


def test_refresh_picks_up_added_and_overwritten_post_files(spark, elm, tmp_path):
    def write_post_and_refresh(filename: str, post_id: int) -> list[str]:
        (tmp_path / "posts.parquet").mkdir(exist_ok=True)
        posts = to_arrow_table("posts", [post(post_id, "#covid #lead")])
        pq.write_table(posts, tmp_path / "posts.parquet" / filename)
        reports.refresh_report(spark, elm, f"{elm}/site")
        (feature,) = parse_strict_json((tmp_path / "site/report.json").read_text())[
            "features"
        ]
        return feature["properties"]["tweets_id"]

    write_tables(
        tmp_path,
        stored_counts=[
            ("EL", timestamp_at(0), "#top", 2),
            ("EL", timestamp_at(0), "#Lead", 1),
        ],
    )
    assert write_post_and_refresh("a b.parquet", 1) == ["1"]
    assert write_post_and_refresh("a b.parquet", 2) == ["2"]

    # Corrupt the file but preserve its size and mtime to verify that indexed files are not re-read.
    indexed_file = tmp_path / "posts.parquet/a b.parquet"
    file_stat = indexed_file.stat()
    indexed_file.write_bytes(bytes(file_stat.st_size))
    os.utime(indexed_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    assert write_post_and_refresh("c.parquet", 3) == ["3", "2"]


def test_refresh_filters_to_lead_tags_before_ranking_examples(spark, elm):
    data = DataFolder(spark, write_tables(Path(elm), posts=[post(1, "#lead")]))
    index = PostIndex(spark, data.path("posts"), f"{elm}/examples")
    document = ReportDocument.under(spark, elm)
    plan = get_physical_plan(
        ReportRefresher(MapInputs.of(data), index.candidates, document, elm).report()
    )
    assert plan.rindex("WindowGroupLimit") < plan.index("LeftSemi")


def test_failed_publish_leaves_existing_report_unchanged(spark, tmp_path):
    report_df = frame(spark, FEATURE_SCHEMA, [("01", "Feature", None, "Elm")])
    ReportDocument.under(spark, str(tmp_path)).publish(report_df)
    original_content = read_document(ReportDocument.under(spark, str(tmp_path)))
    failing_df = report_df.withColumn(
        "name", F.raise_error("made to fail").cast("string")
    )
    with pytest.raises(Exception, match="made to fail"):
        ReportDocument.under(spark, str(tmp_path)).publish(failing_df)
    assert read_document(ReportDocument.under(spark, str(tmp_path))) == original_content


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("size", [0, 1, 60])
def test_distributed_write_produces_single_file(spark, tmp_path, size):
    ids = [f"{number:02}" for number in range(size)]
    document = ReportDocument.under(spark, str(tmp_path))
    document.publish(
        frame(
            spark, FEATURE_SCHEMA, [(id, "Feature", None, "é") for id in reversed(ids)]
        )
    )
    assert [
        feature["id"]
        for feature in parse_strict_json(read_document(document))["features"]
    ] == ids


def test_rejects_script_injection_in_variable_name(spark, tmp_path):
    with pytest.raises(ValueError, match="variable"):
        ReportDocument(spark, str(tmp_path), "a = 1; b")


def test_feature_export_json_lines_match_script_output(spark, awkward, tmp_path):
    exported_rows = rows(reports.feature_export(spark, awkward, str(tmp_path), "data"))
    features = [parse_strict_json(line) for _, line, _ in exported_rows]
    script = read_document(ReportDocument(spark, f"{tmp_path}/report.js"))

    assert script.startswith("var data = ") and script.endswith(";\n")
    assert (
        parse_strict_json(script.removeprefix("var data = ")[:-2])["features"]
        == features
    )
    assert [row[2] for row in exported_rows] == [
        len(feature["properties"]) for feature in features
    ]
    densities = [feature["properties"].get("density") for feature in features]
    assert densities == [1.5, None, None, None, 0.0, None, 2.0]
    for feature, overview_row in zip(
        features, rows(run_sql(reports.MAP_OVERVIEW_SQL, awkward))
    ):
        properties = feature["properties"]
        values = map(properties.get, ("name", "confirmed_cases", "deaths"))
        assert (feature["id"], *values) == overview_row[:4]
        ranked_topics = (
            f"{n}. {tag}" for n, tag in zip(range(1, 6), properties.get("topics", {}))
        )
        assert " ".join(ranked_topics) == (overview_row[-1] or "")

    parsed_df = parse_map_files(read_map_files(spark, f"{tmp_path}/report.js"))
    assert rows(count_features(parsed_df).drop("file_id")) == [(True, 7, 7)]


def test_feature_scan_preserves_values(spark, awkward, tmp_path):
    features_df = maps.feature_scan(spark, awkward, str(tmp_path))
    distinct_rows = rows(features_df.drop("file_id").distinct())
    assert features_df.count() == 4 * len(COUNTIES)
    assert [
        (*row[:-1], row[-1] and parse_strict_json(row[-1])) for row in distinct_rows
    ] == [
        (0, "1", 'a "},]" {', None, "Polygon", POLYGON_WITH_HOLE),
        (1, "2", None, 4.0, "MultiPolygon", OVERLAPPING_MULTIPOLYGON),
        (2, "01", None, None, "Polygon", UNCLOSED_POLYGON),
        (3, "1", None, None, "Polygon", COUNTIES[3]["geometry"]),
        (4, None, "é\\", 0.25, None, None),
    ]
    quarantined_rows = rows(Table(spark, f"{tmp_path}/unreadable").read())
    assert quarantined_rows == rows(
        run_sql("SELECT * FROM map_files WHERE file_id > 1", awkward)
    )


def test_large_file_with_invalid_entries_is_fully_parsed(spark, tmp_path):
    entries = [
        {"id": "1", "properties": {"name": '\\"' * 50_000}},
        None,
        5,
        *[COUNTIES[0]] * 5000,
    ]
    content = f'var data = {{"features": {json.dumps(entries)[:-1]},]}};'
    folder = write_tables(tmp_path, map_files=[(1, "large.js", content)])
    assert rows(maps.feature_count(spark, folder)) == [(1, True, 5003, 1)]
    assert maps.feature_scan(spark, folder).count() == 5003


def test_county_case_map_preserves_geometry(spark, awkward, tmp_path):
    counties = rows(maps.county_case_map(spark, awkward, str(tmp_path)))
    features = [
        parse_strict_json(line)
        for (line,) in rows(Table(spark, f"{tmp_path}/features").read())
    ]
    assert Counter(f["properties"]["band"] for f in features) == Counter(
        row[-1] for row in counties
    )
    for feature in features:
        assert (
            feature["geometry"]
            == COUNTIES[feature["properties"]["position"]]["geometry"]
        )


def test_rotation_cycles_through_region_examples(spark, awkward):
    examples_by_region = {}
    for _, name, *_, examples in rows(run_sql(reports.ANCHORED_REPORT_SQL, awkward)):
        examples_by_region.setdefault(
            name, examples and [int(id) for id in examples.split(",")]
        )
    rotated_rows = rows(pages.rotate_examples(spark, awkward))
    offsets = {request_id: offset for request_id, _, _, offset, _ in rotated_rows}
    expected = [
        (
            request_id,
            slot,
            len(ids),
            offsets[request_id],
            ids[(offsets[request_id] + slot) % len(ids)],
        )
        for request_id, _, name in rows(run_sql("SELECT * FROM page_requests", awkward))
        if name is not None and (ids := examples_by_region.get(name))
        for slot in range(4)
    ]
    assert expected and rotated_rows == expected


def test_rotation_wraps_short_list_and_distributes_offsets_evenly(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        page_requests=[(3 * number, timestamp_at(0), "Elm") for number in range(3000)],
        map_features=[("01", "Feature", ("Elm", None), None)],
        regions=[("01", "Elm", "EL", 0.0, 0.0, 1.0, 1.0)],
        stored_counts=[
            ("EL", timestamp_at(0), "#covid19", 2),
            ("EL", timestamp_at(0), "#Lead", 1),
        ],
        posts=[
            (
                id,
                timestamp_at(id),
                timestamp_at(id),
                1,
                "#LEAD #covid",
                None,
                None,
                None,
            )
            for id in (1, 2, 3, 3)
        ],
    )
    rotated_rows = rows(pages.rotate_examples(spark, folder))
    offset_counts = Counter(
        offset for _, slot, _, offset, _ in rotated_rows if slot == 0
    )
    assert sorted(offset_counts) == [0, 1, 2] and min(offset_counts.values()) > 900
    assert all(
        post_id == 3 - (offset + slot) % 3
        for _, slot, _, offset, post_id in rotated_rows
    )
