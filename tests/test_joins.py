"""Tests for hot key detection in shuffle lookup joins and the columns that salting supports."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagatlas.operators.joins import BROADCAST_BYTES, HOT_KEY_ROWS, lookup_join
from tests.support import frame, get_physical_plan


@pytest.fixture
def names(spark, configure):
    configure({BROADCAST_BYTES[0]: 0, HOT_KEY_ROWS[0]: 10})
    return frame(spark, "key long, name string", [(0, "zero"), (70, "seventy")])


def skewed_df(spark):
    return spark.range(100).withColumn("key", F.expr("if(id < 60, 0, id)"))


def test_salting_supports_maps_variants_and_dotted_column_names(spark, names):
    extra_columns = {
        "tags": F.expr("map('n', id)"),
        "nested": F.expr("struct(array(map('n', id)))"),
        "json": F.expr("parse_json(string(id))"),
        "a.b": F.col("id"),
    }
    joined_df = lookup_join(skewed_df(spark).withColumns(extra_columns), names, "key")
    assert "_salt" in get_physical_plan(joined_df)
    actual = {row.tags["n"]: row.name for row in joined_df.collect()}
    assert actual == dict.fromkeys(range(60), "zero") | {70: "seventy"}


def test_facts_are_not_scanned_eagerly_when_key_part_is_not_skewed(spark, names):
    failing_df = spark.range(100).withColumn("key", F.expr("id div (id - id)"))
    joined_df = lookup_join(
        failing_df, names, "key", "left", key_part=failing_df.select("id")
    )
    assert "_salt" not in get_physical_plan(joined_df)


def test_skewed_key_part_still_triggers_salting(spark, names):
    facts_df = skewed_df(spark)
    joined_df = lookup_join(
        facts_df, names, "key", "left", key_part=facts_df.select("key")
    )
    assert "_salt" in get_physical_plan(joined_df)
    assert Counter(row.name for row in joined_df.collect()) == {
        "zero": 60,
        "seventy": 1,
        None: 39,
    }
