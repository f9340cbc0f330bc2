"""Tests for topic aggregation over overlapping counties, using synthetic shapes and posts."""

import json
import math
from random import Random

import pytest

from tagatlas.operators.geography import area_topics, county_topics
from tagatlas.operators.spatial import points_in_shapes
from tagatlas.scratch import materialize
from tests.awkward import make_square_ring
from tests.support import assert_rows, frame, post, rows, count_shuffled_rows

FEATURE_SCHEMA = "file_id BIGINT, position INT, feature_id STRING, geometry_type STRING, geometry STRING"


def make_features_df(spark, shapes):
    geometry_type = "MultiPolygon"
    geometries = (
        json.dumps({"type": geometry_type, "coordinates": shape}) for shape in shapes
    )
    return frame(
        spark,
        FEATURE_SCHEMA,
        [
            (1, n, str(n), geometry_type, geometry)
            for n, geometry in enumerate(geometries)
        ],
    )


@pytest.mark.parametrize(("rows_per_tile", "first_tags"), [(500_000, 8), (60, 1)])
def test_tiled_aggregation_matches_full_spatial_join(
    spark, monkeypatch, rows_per_tile, first_tags
):
    monkeypatch.setattr("tagatlas.operators.spatial._ROWS_PER_TILE", rows_per_tile)
    monkeypatch.setattr("tagatlas.operators.geography._FIRST_TAGS", first_tags)
    rng = Random(8)

    def random_point() -> tuple[float, float]:
        return rng.randrange(-16, 17) / 4, rng.randrange(-16, 17) / 4

    shapes = [[[make_square_ring(*random_point(), 1.5)]] for _ in range(30)]
    shapes += [[[[random_point() for _ in range(5)]]] for _ in range(5)]
    shapes += [
        [
            [make_square_ring(-3, -3, 6), make_square_ring(-2, -2, 4)],
            [make_square_ring(-1, -1, 3.5)],
        ]
    ]
    tags = ["#covid19", "#é", "#Z", *(f"#t{n}" for n in range(40))]
    posts = [
        post(n, " ".join(rng.choices(tags, k=n % 4)) or None, random_point())
        for n in range(900)
    ]
    posts += [*posts[:30], post(-1, "#a"), post(-2, "#a", (math.nan, 0.0))]
    posts = frame(spark, "posts", posts)
    features_df = make_features_df(spark, shapes)

    matches_df = points_in_shapes(
        posts, features_df.withColumnRenamed("feature_id", "id")
    )
    expected = rows(area_topics(matches_df, ["id"]))
    assert len(expected) > 30
    assert_rows(county_topics(posts, features_df).filter("posts > 0"), expected)


def test_rare_tags_in_overlapping_counties_are_not_shuffled(spark, monkeypatch):
    shuffled_row_counts = []

    def materialize_spy(df):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return materialize(df)

    monkeypatch.setattr("tagatlas.operators.geography.materialize", materialize_spy)
    features_df = make_features_df(
        spark, [[[make_square_ring(n / 1000, 0, 1)]] for n in range(100)]
    )
    posts = [
        post(n, f"#covid19 #common #rare{n}", (0.5, 0.2 + n / 1000)) for n in range(500)
    ]
    topics_df = county_topics(frame(spark, "posts", posts), features_df)
    assert 0 < count_shuffled_rows(topics_df) + sum(shuffled_row_counts) < 100 * 500 / 5
    assert_rows(topics_df, [(str(n), 500, 500, "#common", 500) for n in range(100)])
