"""Evaluate the models on held-out rows or on synthetic posts with known structure."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagatlas.learning.centres import fit_centres
from tagatlas.learning.communities import detect_tag_communities
from tagatlas.learning.forecasts import forecast_county_cases, forecast_tag_counts
from tagatlas.learning.locate import predict_post_regions
from tagatlas.learning.related import find_related_tags
from tagatlas.learning.relevance import score_relevance
from tagatlas.learning.themes import discover_themes
from tagatlas.operators.cooccurrence import build_tag_baskets, tag_links
from tagatlas.plans import models, sql
from tagatlas.plans.catalog import QUERIES
from tagatlas.sources.tables import DataFolder
from tests.awkward import REGIONS, generate_edge_case_tables
from tests.support import (
    assert_rows,
    timestamp_at,
    frame,
    reference_clean_tags,
    post,
    rows,
    run_sql,
    get_sample_dir,
    write_tables,
)

IN_FIRST = (0.5, 0.5)
IN_SECOND = (2.5, 2.5)
IN_BOTH = (1.5, 1.5)
FIRST, SECOND = REGIONS[0][2], REGIONS[1][2]


@pytest.fixture
def sample() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture
def two_regions(spark):
    return frame(spark, "regions", REGIONS[:2])


@pytest.fixture
def themed_posts(spark):
    """Return posts on three topics, each with its own words and tags; only rain posts are in SECOND."""
    rng = Random(9)
    posts = [post(-1, None), post(-2, "")]
    for post_id in range(900):
        topic = ("rain", "ball", "vote")[post_id % 3]
        words = [f"{topic}{rng.randrange(12)}" for _ in range(5)] + ["the", "@someone"]
        tag = f"#{topic}" + rng.choice(["", "", "ing"])
        point = IN_SECOND if topic == "rain" else IN_FIRST
        posts.append(post(post_id, " ".join([*words, tag]), point))
    return frame(spark, "posts", posts + posts[:50])


def total_absolute_error(forecast_pdf, column: str) -> float:
    return (forecast_pdf[column] - forecast_pdf.actual).abs().sum()


def test_region_predictions_beat_majority_class_baseline(spark, sample):
    single_region_sql = f"""SELECT post_id, min(abbr) FROM {sql.assign_regions(sql.DISTINCT_POSTS)}
        GROUP BY post_id HAVING count(*) = 1"""
    labels = dict(rows(run_sql(single_region_sql, sample)))
    missing_coords_sql = (
        "SELECT DISTINCT post_id, NULL FROM posts WHERE lat IS NULL OR lon IS NULL"
    )
    unlabelled = dict(rows(run_sql(missing_coords_sql, sample)))
    held_out = {post_id: abbr for post_id, abbr in labels.items() if post_id % 5 == 0}
    train_label_counts = Counter(
        abbr for post_id, abbr in labels.items() if post_id % 5
    )

    predictions = rows(models.locate_posts(spark, sample))
    assert {
        post_id: actual for post_id, actual, _ in predictions
    } == held_out | unlabelled
    assert {predicted for *_, predicted in predictions} <= set(train_label_counts)
    baseline_correct = list(held_out.values()).count(
        train_label_counts.most_common(1)[0][0]
    )
    assert (
        sum(actual == predicted for _, actual, predicted in predictions)
        >= 1.5 * baseline_correct
    )


def test_held_out_labels_do_not_leak_into_region_classifier(spark, two_regions):
    train_posts = [post(5 * n + 1, "plain", IN_FIRST) for n in range(100)]
    train_posts += [post(5 * n + 2, "Harbour!", IN_SECOND) for n in range(20)]
    held_out = [post(5 * n, "harbour", IN_FIRST) for n in range(200)]
    unlabelled = [
        post(3, None),
        post(4, "harbour", (1.0, None)),
        post(9, "harbour", IN_BOTH),
    ]
    predictions_df = predict_post_regions(
        frame(spark, "posts", train_posts + held_out + unlabelled + unlabelled),
        two_regions,
    )
    expected = [(post_id, FIRST, SECOND) for post_id, *_ in held_out] + [
        (3, None, FIRST),
        (4, None, SECOND),
    ]
    assert_rows(predictions_df, expected)
    untrained_df = predict_post_regions(frame(spark, "posts", unlabelled), two_regions)
    assert rows(untrained_df) == [(3, None, None), (4, None, None)]


def test_relevance_scores_meet_auc_and_calibration_targets_on_held_out_posts(
    spark, sample
):
    scored_df = models.score_topic_relevance(spark, sample)
    labels_sql = f"""SELECT DISTINCT post_id, post_id % 5 = 0, {sql.HAS_TERM}
        FROM posts WHERE text IS NOT NULL"""
    assert rows(scored_df.drop("score")) == rows(run_sql(labels_sql, sample))

    held_out_pdf = scored_df.where("held_out").toArrow().to_pandas()
    positives = held_out_pdf.tracked.sum()
    negatives = (~held_out_pdf.tracked).sum()
    u_statistic = (
        held_out_pdf.score.rank()[held_out_pdf.tracked].sum()
        - positives * (positives + 1) / 2
    )
    assert u_statistic / positives / negatives >= 0.65
    assert held_out_pdf.score.mean() == pytest.approx(
        held_out_pdf.tracked.mean(), abs=0.03
    )


def test_tracked_terms_do_not_affect_relevance_score(spark):
    train_posts = [
        post(5 * n + 1, "fever #covid" if n % 4 else "fever") for n in range(40)
    ]
    train_posts += [
        post(5 * n + 2, "goal" if n % 4 else "goal #covid") for n in range(40)
    ]
    texts = ["fever", "#COVID19! fever covid19-virus", "goal", ""]
    posts = train_posts + [post(1000 + 5 * n, text) for n, text in enumerate(texts)]
    scored = rows(score_relevance(frame(spark, "posts", posts)).where("held_out"))
    fever_score, fever_with_terms_score, goal_score, empty_score = (
        score for *_, score in scored
    )
    assert 1 > fever_score == fever_with_terms_score > empty_score > goal_score > 0
    assert rows(score_relevance(frame(spark, "posts", [post(1, "a")]))) == [
        (1, False, False, 0.0)
    ]


def test_tag_forecasts_beat_previous_minute_baseline(spark, sample):
    forecast_pdf = models.forecast_tag_counts(spark, sample).toArrow().to_pandas()
    assert len(forecast_pdf) >= 500 and forecast_pdf.predicted.between(0, 1e6).all()
    assert total_absolute_error(forecast_pdf, "predicted") < 0.9 * total_absolute_error(
        forecast_pdf, "previous"
    )


def test_tag_forecasts_cover_active_tags_without_lookahead(spark):
    posts = generate_edge_case_tables()["posts"]
    counts = Counter(
        (tag, (arrival - timestamp_at(0)) // timedelta(minutes=1))
        for _, _, arrival, _, text, *_ in set(posts)
        for tag in reference_clean_tags(text)
    )
    expected = [
        (tag, timestamp_at(60 * minute), counts[tag, minute - 1], counts[tag, minute])
        for tag in {tag for tag, _ in counts} - {"#covid19"}
        for minute in range(-1, 9)
        if sum(counts[tag, minute - lag] for lag in range(1, 11)) >= 5
    ]
    baseline_df, spike_df = (
        forecast_tag_counts(
            frame(spark, "posts", [*posts, post(1, text, second=8 * 60)])
        )
        for text in (None, "#masks " * 500)
    )
    assert_rows(baseline_df.drop("predicted"), expected)
    assert rows(spike_df.drop("actual")) == rows(baseline_df.drop("actual"))


def test_county_forecasts_beat_last_known_total_baseline(spark, sample):
    forecast_pdf = (
        models.forecast_county_cases(spark, sample).dropna().toArrow().to_pandas()
    )
    assert len(forecast_pdf) >= 300
    assert total_absolute_error(forecast_pdf, "predicted") < 0.7 * total_absolute_error(
        forecast_pdf, "last_known"
    )


def test_county_forecasts_follow_trend_without_lookahead(spark):
    def make_report(county: int, day: int, cases: int | None) -> tuple:
        return county, None, None, date(2021, 1, 1) + timedelta(days=day), cases, None

    reports = [make_report(1, day, 10 * day) for day in range(23)] + [
        make_report(1, 29, 10**9)
    ]
    reports += [
        make_report(1, 22, 0),
        make_report(1, 40, None),
        make_report(2, 3, -5),
        make_report(3, 25, 1),
    ]
    forecast = rows(forecast_county_cases(frame(spark, "case_reports", reports)))
    assert [(row[0], row[2]) for row in forecast] == [(1, 220)] * 7 + [(2, -5)] * 7
    assert [row[3] for row in forecast[:7]] == [None] * 6 + [10**9]
    assert [row[4] for row in forecast] == pytest.approx(
        [*range(230, 300, 10)] + [0] * 7, abs=0.5
    )


def test_region_clusters_use_nearest_centroid_and_beat_random_assignment(spark, sample):
    clustered_pdf = (
        models.cluster_regions_by_topics(spark, sample).toArrow().to_pandas()
    )
    totals = run_sql(
        f"SELECT * FROM {sql.REGION_TOTALS} WHERE tag <> '#covid19'", sample
    )
    counts_pdf = (
        totals.to_pandas().pivot(index="abbr", columns="tag", values="n").fillna(0)
    )
    profiles = counts_pdf.loc[clustered_pdf.abbr].to_numpy()
    profiles = profiles / np.linalg.norm(profiles, axis=1, keepdims=True)
    centroids = np.stack(
        [
            profiles[clustered_pdf.cluster == cluster_id].mean(axis=0)
            for cluster_id in range(6)
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)

    assert len(clustered_pdf) == len(counts_pdf) and set(clustered_pdf.cluster) == set(
        range(6)
    )
    assert list(clustered_pdf.tags) == list((profiles > 0).sum(axis=1))
    assert clustered_pdf.distance.to_numpy() == pytest.approx(
        distances.min(axis=1), abs=1e-7
    )
    random_inertia = profiles.var(axis=0, ddof=1).sum() * (len(profiles) - 6)
    assert (clustered_pdf.distance**2).sum() < random_inertia


def test_regions_with_same_profile_share_a_cluster(spark, tmp_path):
    totals = [
        ("A", "#a", 1),
        ("A", "#b", 2),
        ("B", "#a", 3),
        ("B", "#b", 6),
        ("C", "#a", 1),
    ]
    counts = [
        (abbr, timestamp_at(0), tag, n)
        for abbr, tag, n in [*totals, ("D", "#covid19", 9)]
    ]
    data_dir = write_tables(tmp_path, stored_counts=counts)
    a, b, c = (
        row[2] for row in rows(models.cluster_regions_by_topics(spark, data_dir))
    )
    assert a == b and {a, c} == {0, 1}


def test_activity_centres_beat_box_midpoints_and_are_deterministic(spark, sample):
    centre_rows = sorted(rows(models.learn_activity_centres(spark, sample)))
    points_sql = (
        f"SELECT DISTINCT ON (post_id) lat, lon FROM {sql.assign_regions('posts')}"
    )
    points = np.array(rows(run_sql(points_sql, sample)))
    midpoints_sql = (
        "SELECT (lat_min + lat_max) / 2, (lon_min + lon_max) / 2 FROM regions"
    )
    midpoints = rows(run_sql(midpoints_sql, sample))
    centres = [row[1:3] for row in centre_rows]

    def squared_distances(targets) -> np.ndarray:
        return ((points[:, None] - np.array(targets)) ** 2).sum(axis=2)

    assert len(set(centres)) == len(midpoints)
    cluster_sizes = np.bincount(
        squared_distances(centres).argmin(axis=1), minlength=len(centres)
    )
    assert [post_count for *_, post_count in centre_rows] == list(cluster_sizes)
    assert (
        squared_distances(centres).min(1).sum()
        < 0.8 * squared_distances(midpoints).min(1).sum()
    )
    assert sorted(rows(models.learn_activity_centres(spark, sample))) == centre_rows


@pytest.mark.parametrize(
    ("count", "expected"),
    [(5, [(0, 0.0, 0.0, 3), (1, 0.0, 4.0, 1)]), (1, [(0, 0.0, 1.0, 4)])],
)
def test_fit_centres_handles_few_distinct_points(spark, count, expected):
    points_df = frame(
        spark, "lat DOUBLE, lon DOUBLE", [(0.0, 0.0)] * 3 + [(0.0, 4.0), (np.inf, 0.0)]
    )
    assert rows(fit_centres(points_df, count)) == expected


def test_discover_themes_recovers_known_topics(themed_posts, two_regions):
    region_themes = rows(discover_themes(themed_posts, two_regions))
    assert [row[:2] for row in region_themes] == [
        (FIRST, "#ball"),
        (FIRST, "#vote"),
        (SECOND, "#rain"),
    ]
    rain_shares = Counter()
    for abbr, _, share, _, terms in region_themes:
        rain_shares[abbr] += share * all("rain" in term for term in terms.split())
    assert sum(share for _, _, share, *_ in region_themes) == pytest.approx(2, abs=0.01)
    assert rain_shares[SECOND] > 0.95 and rain_shares[FIRST] < 0.05


def test_tags_with_same_context_words_are_related(themed_posts):
    related = rows(find_related_tags(themed_posts))
    assert [row[:3] for row in related] == [
        (f"#{topic}ing", 1, f"#{topic}") for topic in ("ball", "rain", "vote")
    ]
    assert all(similarity > 0.9 for _, _, _, similarity, *_ in related)


def test_related_tags_and_themes_are_robust_to_noise(spark, themed_posts, two_regions):
    def hashed_token(prefix: str, vocab_size: int):
        return F.format_string(
            f"{prefix}%d", F.pmod(F.xxhash64("id", F.lit(prefix)), vocab_size)
        )

    text = F.concat_ws(
        " ",
        F.lit("the"),
        hashed_token("a", 500),
        hashed_token("b", 500),
        hashed_token("#other", 40),
    )
    noise_df = spark.range(10**6, 11 * 10**5).select(
        F.col("id").alias("post_id"), text.alias("text")
    )
    rare_topic_posts = [
        post(2000 + n, f"oven{n % 5} dough{n % 3} #bake", IN_SECOND) for n in range(60)
    ]
    posts_df = themed_posts.union(frame(spark, "posts", rare_topic_posts)).unionByName(
        noise_df, True
    )

    related = {
        (tag, related_tag)
        for tag, _, related_tag, *_ in rows(find_related_tags(posts_df))
    }
    assert related >= {
        (f"#{topic}ing", f"#{topic}") for topic in ("ball", "rain", "vote")
    }
    region_themes = {row[:2] for row in rows(discover_themes(posts_df, two_regions))}
    assert region_themes == {
        (FIRST, "#ball"),
        (FIRST, "#vote"),
        (SECOND, "#rain"),
        (SECOND, "#bake"),
    }


def modularity(edges: list[tuple], membership: dict) -> float:
    internal_weight, volumes = 0, Counter()
    for a, b, weight in edges:
        internal_weight += 2 * weight * (membership[a] == membership[b])
        volumes[membership[a]] += weight
        volumes[membership[b]] += weight
    total = volumes.total()
    return internal_weight / total - sum(
        (volume / total) ** 2 for volume in volumes.values()
    )


def sequential_louvain(edges: list[tuple]) -> dict:
    neighbours = defaultdict(Counter)
    degrees = Counter()
    for a, b, weight in [*edges, *((b, a, weight) for a, b, weight in edges)]:
        neighbours[a][b] += weight * (a != b)
        degrees[a] += weight
    membership = {node: node for node in degrees}
    volumes = +degrees
    total = degrees.total()
    previous = None
    while membership != previous:
        previous = dict(membership)
        for node, degree in degrees.items():
            volumes[membership[node]] -= degree
            community_weights = Counter({membership[node]: 0})
            for neighbour, weight in neighbours[node].items():
                community_weights[membership[neighbour]] += weight
            membership[node] = max(
                community_weights,
                key=lambda c: community_weights[c] * total - degree * volumes[c],
            )
            volumes[membership[node]] += degree
    if len(set(membership.values())) == len(membership):
        return membership
    coarse_membership = sequential_louvain(
        [(membership[a], membership[b], weight) for a, b, weight in edges]
    )
    return {
        node: coarse_membership[community] for node, community in membership.items()
    }


def test_community_modularity_is_close_to_sequential_louvain(spark):
    posts_df = DataFolder(spark, get_sample_dir("sf0.1"))["posts"]
    edges_df = tag_links(build_tag_baskets(posts_df, with_anchor=False))
    membership = dict(rows(detect_tag_communities(edges_df).select("tag", "community")))
    edges = rows(edges_df)
    assert (
        modularity(edges, membership)
        > modularity(edges, sequential_louvain(edges)) - 0.02
    )


def test_communities_split_cliques_connected_in_a_chain(spark):
    cliques = [[f"#{group}{member}" for member in "abcdef"] for group in range(8)]
    edges = [(*pair, 5) for clique in cliques for pair in combinations(clique, 2)]
    edges += [(left[0], right[0], 2) for left, right in zip(cliques, cliques[1:])]
    actual = rows(
        detect_tag_communities(
            frame(spark, "a STRING, b STRING, together BIGINT", edges)
        )
    )
    assert [row[:3] for row in actual] == [
        (tag, clique[0], 6) for clique in cliques for tag in clique
    ]
    assert min(internal_share for *_, internal_share in actual) == pytest.approx(
        25 / 29
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if hasattr(models, name)])
def test_models_return_no_rows_for_empty_tables(concurrently, empty, name):
    def check(spark, name: str) -> None:
        assert rows(QUERIES[name](spark, empty)) == []

    concurrently(check)


@pytest.mark.parametrize("name", [name for name in QUERIES if hasattr(models, name)])
def test_models_are_deterministic_on_edge_case_tables(concurrently, awkward, name):
    def check(spark, name: str) -> None:
        assert_rows(QUERIES[name](spark, awkward), rows(QUERIES[name](spark, awkward)))

    concurrently(check)
