"""Queries on the hashtag co-occurrence graph."""

from pyspark.sql import DataFrame, SparkSession

from tagatlas.operators import tag_graph
from tagatlas.operators.cooccurrence import (
    frequent_itemsets,
    build_tag_baskets,
    tag_lift,
)
from tagatlas.plans import sql
from tagatlas.sources.tables import DataFolder

_LINKS_SQL = f"""
    uses AS MATERIALIZED {sql.POST_TAGS},
    links AS MATERIALIZED (
        SELECT a.tag, b.tag AS other, count(*) AS together
        FROM uses a JOIN uses b ON a.post_id = b.post_id AND a.tag <> b.tag GROUP BY ALL)"""


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift for each pair of hashtags that co-occur in at least two posts."""
    return tag_lift(build_tag_baskets(DataFolder(spark, data_dir)["posts"]))


TAG_COOCCURRENCE_SQL = f"""
    WITH {_LINKS_SQL}, sizes AS (SELECT tag, count(*) AS n FROM uses GROUP BY tag)
    SELECT a.tag AS tag_a, b.tag AS tag_b, together, a.n AS posts_a, b.n AS posts_b,
        together * (SELECT count(DISTINCT post_id) FROM uses) / (a.n * b.n) AS lift
    FROM links JOIN sizes a USING (tag) JOIN sizes b ON b.tag = other
    WHERE together >= 2 AND a.tag < b.tag
"""


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four hashtags, excluding the anchor tag."""
    return frequent_itemsets(
        build_tag_baskets(DataFolder(spark, data_dir)["posts"], with_anchor=False)
    )


FREQUENT_TAG_SETS_SQL = f"""
    WITH RECURSIVE uses AS MATERIALIZED (SELECT * FROM {sql.POST_TAGS} WHERE tag <> '#covid19'),
    support AS (SELECT greatest(2, count(DISTINCT post_id) / 5000) AS needed FROM uses),
    grown AS (
        SELECT post_id, tag AS tags, tag AS last_tag, 1 AS size FROM uses
        UNION ALL
        SELECT post_id, tags || ' ' || tag, tag, size + 1
        FROM grown JOIN uses USING (post_id) WHERE tag > last_tag AND size < 4
        QUALIFY count(*) OVER (PARTITION BY tags, tag) >= (SELECT needed FROM support))
    SELECT tags, size, count(*) AS posts FROM grown WHERE size > 1 GROUP BY ALL
"""


def tag_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of hashtags that repeatedly co-occur, excluding the anchor tag."""
    baskets = build_tag_baskets(DataFolder(spark, data_dir)["posts"], with_anchor=False)
    return tag_graph.tag_groups(baskets)


TAG_GROUPS_SQL = f"""
    WITH RECURSIVE {_LINKS_SQL},
    strong AS (SELECT * FROM links WHERE together >= 2 AND '#covid19' NOT IN (tag, other)),
    labels (tag, group_tag) USING KEY (tag) AS (
        SELECT DISTINCT tag, tag FROM strong
        UNION ALL
        SELECT other, min(changed.group_tag)
        FROM labels changed JOIN strong USING (tag) JOIN recurring.labels known ON known.tag = other
        WHERE changed.group_tag < known.group_tag GROUP BY other)
    SELECT *, count(*) OVER (PARTITION BY group_tag) AS group_size FROM labels
"""


def anchor_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hashtag's shortest-path distance from the anchor in the co-occurrence graph."""
    return tag_graph.shortest_paths_from(
        build_tag_baskets(DataFolder(spark, data_dir)["posts"])
    )


ANCHOR_DISTANCE_SQL = f"""
    WITH RECURSIVE {_LINKS_SQL},
    reached (tag, hops, via) USING KEY (tag) AS (
        SELECT '#covid19', 0, NULL::VARCHAR
        UNION ALL
        SELECT other, min(hops) + 1, min(tag) FROM reached JOIN links USING (tag)
        WHERE other NOT IN (SELECT tag FROM recurring.reached) GROUP BY other)
    SELECT * FROM (SELECT DISTINCT tag FROM uses) LEFT JOIN reached USING (tag)
"""


def anchor_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hashtags by personalised PageRank from the anchor tag to find terms to track."""
    return tag_graph.personalised_pagerank(
        build_tag_baskets(DataFolder(spark, data_dir)["posts"])
    )


ANCHOR_AFFINITY_SQL = f"""
    WITH RECURSIVE {_LINKS_SQL},
    shares AS MATERIALIZED (
        SELECT tag, other, together / sum(together) OVER (PARTITION BY tag) AS share FROM links),
    walk AS (
        SELECT tag, count(*) AS links, (tag = '#covid19')::DOUBLE AS score, 0 AS step
        FROM links GROUP BY tag
        UNION ALL
        SELECT other, count(*), 0.85 * sum(score * share) + if(other = '#covid19', 0.15, 0),
            step + 1
        FROM walk JOIN shares USING (tag) WHERE step < 15 GROUP BY other, step)
    SELECT tag, links, score FROM walk WHERE step = 15
"""
