"""Compare non-trivial algorithms with brute-force Python references on small synthetic inputs."""

import json
import math
from collections import Counter
from itertools import combinations, permutations
from random import Random

import pytest

from tagatlas.operators.cooccurrence import (
    frequent_itemsets,
    build_tag_baskets,
    tag_links,
)
from tagatlas.operators.profiles import distinctive_tags
from tagatlas.operators.renames import resolve_renames, spelling_variants
from tagatlas.operators.spatial import BoxIndex, points_in_shapes
from tagatlas.operators.tag_graph import personalised_pagerank, shortest_paths_from
from tagatlas.scratch import materialize
from tests.awkward import make_square_ring
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows,
    frame,
    post,
    rows,
    count_shuffled_rows,
)

BOX_SCHEMA = "box INT, lat_min DOUBLE, lon_min DOUBLE, lat_max DOUBLE, lon_max DOUBLE"
POINT_SCHEMA = "point INT, lat DOUBLE, lon DOUBLE"


def make_baskets_df(spark, tag_sets):
    posts = [post(post_id, " ".join(tags)) for post_id, tags in enumerate(tag_sets)]
    return build_tag_baskets(
        frame(spark, "posts", [*posts, *posts[:2], post(-1, None)])
    )


@pytest.mark.parametrize("largest_side", [1, 20, 500])
def test_box_index_finds_contained_points_and_overlaps_at_any_scale(
    spark, largest_side
):
    rng = Random(largest_side)

    def random_coord() -> float:
        return rng.randrange(-8, 9) * largest_side / 4

    corners = [(random_coord(), random_coord()) for _ in range(25)]
    boxes = [
        (lat, lon, lat + abs(random_coord()), lon + random_coord())
        for lat, lon in corners
    ]
    boxes += [(0.0, 0.0, math.nan, 1.0), (math.nan, 0.0, 1.0, 1.0)]
    points = [(random_coord(), random_coord()) for _ in range(80)] + [
        (math.nan, 0.0),
        (math.inf, 0.0),
    ]
    expected = [
        (point_id, box_id)
        for point_id, (lat, lon) in enumerate(points)
        for box_id, (south, west, north, east) in enumerate(boxes)
        if south <= lat <= north and west <= lon <= east
    ]
    expected_overlaps = [
        (a_id, b_id)
        for a_id, a in enumerate(boxes[:25])
        for b_id, b in enumerate(boxes[:25])
        if max(a[0], b[0]) <= min(a[2], b[2]) and max(a[1], b[1]) <= min(a[3], b[3])
    ]
    index = BoxIndex(
        frame(spark, BOX_SCHEMA, [(n, *box) for n, box in enumerate(boxes)])
    )
    points_df = frame(
        spark,
        POINT_SCHEMA,
        [(n, *point) for n, point in enumerate([*points, (None, 0.0)])],
    )

    assert_rows(index.join(points_df).select("point", "box"), expected)
    annotated = rows(index.annotate(points_df, "boxes").select("point", "boxes.box"))
    assert len(annotated) == len(points) + 1
    assert (
        sorted(
            (point_id, box_id) for point_id, box_ids in annotated for box_id in box_ids
        )
        == expected
    )
    assert_rows(index.overlaps().select("box", "other.box"), expected_overlaps)


def test_points_in_shapes_handles_many_vertices_with_hole_and_island(spark):
    def make_circle_ring(radius: float) -> list[list[float]]:
        angles = (2 * math.pi * step / 2000 for step in range(2001))
        return [
            [radius * math.cos(angle) - 181, radius * math.sin(angle)]
            for angle in angles
        ]

    polygons = [
        [make_circle_ring(5), make_circle_ring(3)],
        [make_square_ring(-182, -1, 2)],
    ]
    shapes = [
        ("atoll", json.dumps({"type": "MultiPolygon", "coordinates": polygons})),
        ("none", "{"),
    ]
    rng = Random(2)
    points = [(n, rng.uniform(-6, 6), rng.uniform(-187, -175)) for n in range(500)]
    expected = [
        (n, "atoll")
        for n, lat, lon in points
        if 3 < math.hypot(lat, lon + 181) < 5 or max(abs(lat), abs(lon + 181)) < 1
    ]
    points_df = frame(spark, POINT_SCHEMA, points)
    shapes = frame(spark, "id STRING, geometry STRING", shapes)
    assert_rows(points_in_shapes(points_df, shapes).select("point", "id"), expected)


def test_resolve_renames_matches_applying_rules_sequentially(spark):
    rng = Random(4)
    rules = [(f"#{n}", f"#{n + 1}") for n in range(70)]
    rules += [
        (f"#{rng.randrange(65, 80)}", f"#{rng.randrange(65, 80)}") for _ in range(60)
    ]
    expected = {old: old for old, new in rules if old != new}
    for old, new in rules:
        expected = {tag: new if name == old else name for tag, name in expected.items()}
    rule_rows = [
        (seq, *rule) for seq, rule in enumerate([(None, "#0"), ("#0", None), *rules])
    ]
    assert_rows(
        resolve_renames(frame(spark, "tag_renames", rule_rows[::-1])), expected.items()
    )


def test_spelling_variants_match_exhaustive_search(spark):
    def is_one_edit_apart(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    rng = Random(5)
    words = [
        "#" + "".join(rng.choices("aA😷", k=rng.randrange(4, 9))) for _ in range(300)
    ]
    words += ["#" + "x" * 3000 + suffix for suffix in ("a", "a", "b", "ba")]
    totals = Counter(word.lower() for word in words if len(word) >= 6)
    expected = []
    for tag, n in totals.items():
        candidates = [
            (-m, name)
            for name, m in totals.items()
            if m > n and is_one_edit_apart(tag, name)
        ]
        if candidates:
            expected.append((tag, n, min(candidates)[1], -min(candidates)[0]))
    counts_df = frame(spark, "tag STRING, n BIGINT", [(word, 1) for word in words])
    assert_rows(spelling_variants(counts_df), expected)


def test_frequent_itemsets_are_capped_at_four_tags_for_repeated_large_basket(spark):
    rng = Random(6)
    tags = [f"#{n:02}" for n in range(24)]
    tag_sets = [tags, tags] + [
        sorted(rng.sample([*tags[:6], "#x", "#y"], 4)) for _ in range(30)
    ]
    counts = Counter(
        itemset
        for basket in tag_sets
        for size in (2, 3, 4)
        for itemset in combinations(basket, size)
    )
    baskets_df = make_baskets_df(spark, tag_sets)
    for support_divisor, min_support in ((5000, 2), (5, 7)):
        expected = [
            (" ".join(itemset), len(itemset), n)
            for itemset, n in counts.items()
            if n >= min_support
        ]
        assert_rows(
            frequent_itemsets(baskets_df, one_post_in=support_divisor), expected
        )


def test_tag_links_and_pagerank_handle_posts_with_hundreds_of_tags(spark):
    tags = [f"#{n:03}" for n in range(200)]
    tag_sets = [
        ["#covid19", *tags[:150]],
        tags[60:],
        tags[:2],
        tags[:2],
        ["#far", "#away"],
        ["#alone"],
    ]
    weights = Counter(pair for basket in tag_sets for pair in permutations(basket, 2))
    weighted_degrees, degrees, scores = (
        Counter(),
        Counter(a for a, _ in weights),
        Counter({"#covid19": 1.0}),
    )
    for (tag, _), weight in weights.items():
        weighted_degrees[tag] += weight
    for _ in range(3):
        previous_scores, scores = scores, Counter({"#covid19": 0.15})
        for (tag, neighbour), weight in weights.items():
            scores[neighbour] += (
                0.85 * previous_scores[tag] * weight / weighted_degrees[tag]
            )

    baskets_df = make_baskets_df(spark, tag_sets)
    assert_rows(
        personalised_pagerank(baskets_df, steps=3),
        [(tag, degrees[tag], scores[tag]) for tag in degrees],
    )
    assert_rows(
        tag_links(baskets_df),
        [(a, b, n) for (a, b), n in weights.items() if a < b and n > 1],
    )


def test_pagerank_without_broadcast_does_not_reshuffle_baskets(
    spark, configure, monkeypatch
):
    tag_sets = list(combinations(["#covid19", *(f"#{n}" for n in range(19))], 4))
    baskets_df = make_baskets_df(spark, tag_sets)
    shuffled_row_counts = []
    expected = rows(personalised_pagerank(baskets_df, steps=6))

    def materialize_spy(df):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return materialize(df)

    configure({**LARGE_DATA_CONF, "spark.tagatlas.hotKeyRows": 1_000_000})
    monkeypatch.setattr("tagatlas.operators.tag_graph.materialize", materialize_spy)
    assert_rows(personalised_pagerank(baskets_df, steps=6), expected)
    basket_item_count = 4 * len(tag_sets)
    assert 0 < sum(shuffled_row_counts) < 6 * basket_item_count


def test_shortest_paths_traverse_entire_chain(spark, monkeypatch):
    monkeypatch.setattr("tagatlas.operators.tag_graph._LAYERS_PER_PLAN", 3)
    chain = ["#covid19", *(f"#{n}" for n in range(1, 8))]
    tag_sets = [
        *zip(chain, chain[1:]),
        ["#covid19", "#0"],
        ["#0", "#2"],
        ["#far", "#away"],
    ]
    expected = [("#covid19", 0, None), ("#0", 1, "#covid19"), ("#2", 2, "#0")]
    expected += [(chain[n], n, chain[n - 1]) for n in (1, 3, 4, 5, 6, 7)]
    expected += [("#far", None, None), ("#away", None, None)]
    assert_rows(shortest_paths_from(make_baskets_df(spark, tag_sets)), expected)


def test_distinctive_tags_are_ranked_exactly_beyond_double_precision(spark):
    large_count = 10**17
    totals = [
        ("A", "#a", large_count),
        ("A", "#b", large_count + 1),
        ("B", "#c", large_count),
    ]
    ranked_df = distinctive_tags(
        frame(spark, "abbr STRING, tag STRING, n BIGINT", totals)
    )
    assert rows(ranked_df.filter("abbr = 'A'").select("rank", "tag")) == [
        (1, "#b"),
        (2, "#a"),
    ]
