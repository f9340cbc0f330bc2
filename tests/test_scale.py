"""Tests for the operators that distribute large and skewed inputs across tasks."""

from itertools import accumulate, combinations
from random import Random
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tagatlas.files import StorageDirectory
from tagatlas.operators.components import connected_components
from tagatlas.operators.joins import lookup_join, measure
from tagatlas.operators.pairs import explode_pairs
from tagatlas.operators.ranking import running_total
from tagatlas.plans.catalog import QUERIES
from tagatlas.scratch import materialize, new_scratch_folder, scratch_scope
from tests.support import assert_rows, frame, get_physical_plan, rows, get_sample_dir


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def new_steps(spark):
    """Return a function that counts the tables the test has left in the shared checkpoint directory."""
    checkpoint_dir = StorageDirectory(
        spark, new_scratch_folder(spark, "step").rpartition("/")[0]
    )
    initial_count = len(checkpoint_dir.names(""))
    return lambda: len(checkpoint_dir.names("")) - initial_count


@pytest.fixture
def skewed(spark):
    """Return 3000 fact rows, half with the same key, and a lookup table covering some of the keys."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 99 != 1, F.col("id"))
    facts_df = spark.range(0, 3000, 1, 32).select(key.alias("key"))
    return facts_df, spark.range(1000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("label")
    )


def test_lookup_join_broadcasts_only_within_size_threshold(skewed, configure):
    facts_df, lookup = skewed[0], measure(skewed[1])
    assert lookup.rows == 1000
    configure({"spark.tagatlas.broadcastBytes": lookup.size})
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(facts_df, lookup, "key")
    )
    configure({"spark.tagatlas.broadcastBytes": lookup.size - 1})
    assert "Broadcast" not in get_physical_plan(lookup_join(facts_df, lookup, "key"))


def test_measure_reports_uncompressed_size(spark):
    assert (
        measure(spark.range(100).select(F.array(F.lit("x" * 5000)).alias("a"))).size
        > 500_000
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    facts_df, lookup_df = skewed
    assert rows(lookup_join(facts_df, lookup_df, "key", how)) == rows(
        facts_df.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("as_if_large")
def test_salting_distributes_hot_key_across_partitions(skewed):
    facts_df, lookup_df = skewed
    assert largest_task_share(facts_df.join(lookup_df, "key", "left")) > 0.5
    assert largest_task_share(lookup_join(facts_df, lookup_df, "key", "left")) < 0.33


@pytest.mark.usefixtures("as_if_large")
def test_running_total_accumulates_across_partitions(spark):
    groups = {"big": range(900), "a": range(3), "z": range(5)}
    records = [(name, n) for name, values in groups.items() for n in values]
    Random(1).shuffle(records)
    df = frame(spark, "name STRING, n BIGINT", records)
    expected = [
        (name, *pair)
        for name, values in groups.items()
        for pair in zip(values, accumulate(values))
    ]
    assert_rows(running_total(df, ["name"], ["n"], F.col("n"), "total"), expected)


def test_explode_pairs_distributes_large_group_across_partitions(spark):
    groups = [(size, list(range(size))) for size in (0, 1, 2, 64, 65, 128, 400)]
    pairs_df = explode_pairs(
        frame(spark, "size INT, members ARRAY<INT>", groups), "members"
    )
    assert_rows(
        pairs_df,
        [(size, *pair) for size, items in groups for pair in combinations(items, 2)],
    )
    assert largest_task_share(pairs_df) < 0.33


def test_connected_components_converges_quickly_on_long_chain(
    spark, new_steps, monkeypatch
):
    monkeypatch.setattr(
        "tagatlas.operators.components.measure", measure_spy := Mock(wraps=measure)
    )
    chain = [(n, n + 1) for n in range(2000)]
    star = [(-1, n) for n in range(-300, -1)]
    edges_df = frame(spark, "a INT, b INT", [*chain, *star, (5, 4), (9000, 9000)])
    sizes_df = connected_components(edges_df).groupBy("component").count()
    assert sorted(size for _, size in rows(sizes_df)) == [1, 300, 2001]
    assert 0 < measure_spy.call_count < 50
    assert new_steps() == 1


def test_scratch_scope_removes_only_its_own_tables(spark, new_steps):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        materialize(spark.range(3))
        assert new_steps() == 2
    assert new_steps() == 1
    assert outer_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "step")


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_regional_subtopics_applies_pruning_pushdown_and_limit_before_shuffle(
    spark, configure, size
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_physical_plan(QUERIES["regional_subtopics"](spark, get_sample_dir(size)))
    assert "EqualTo(lang,en)" in plan
    assert "struct<text:string,lang:string,lat:double,lon:double>" in plan
    assert "BroadcastHashJoin" in plan
    assert "partial_count" in plan
    assert "11, Partial" in plan
    assert plan.count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize(
    ("name", "costly"),
    [
        ("tag_reach", "regexp_extract_all"),
        ("grid_topics", "regexp_extract_all"),
        ("feature_count", "_seal,StringType"),
    ],
)
def test_query_plan_parses_text_once(spark, name, costly):
    assert (
        get_physical_plan(QUERIES[name](spark, get_sample_dir("sf0.001"))).count(costly)
        == 1
    )
