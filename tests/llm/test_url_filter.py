"""Tests for URL rules on hand-labelled cases and the model on unseen URLs (all synthetic)."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tagatlas.llm import queries
from tagatlas.llm.url_filter import ALLOW, BLOCK, Rule, fit_url_model, classify_urls
from tests.llm.corpus import collect_row_counts
from tests.support import LARGE_DATA_CONF, frame, get_sample_dir


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "HTTP://WWW.Example.ORG/es/1?x=/": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "a://example.org/en/17#top": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        "a://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "a://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "://É.com/fr/\nb://c.com/de/": (
            "É.com",
            "/fr/\nb://c.com/de/",
            "com/fr/",
            ALLOW,
        ),
        "a://com/de/"
        + "x" * 300_000: ("com", "/de/" + "x" * 300_000, "com/de/", BLOCK),
        "a://example.org?/es/": ("example.org", "", None, None),
        "a://example.org:80/": ("example.org:80", "/", None, None),
        "a://borg/": ("borg", "/", None, None),
        "example.org/es/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = [(url, "replaced", "mine") for url in expected] * 2
    pages_df = frame(spark, "url string, host string, label string", rows)
    classified_df = classify_urls(pages_df, queries.URL_RULES)
    rule_verdict = F.when(F.col("rule").isNotNull(), F.col("verdict"))
    actual = collect_row_counts(
        classified_df, "url", "host", "path", "rule", rule_verdict, "label"
    )
    assert actual == {(url, *fields, "mine"): 2 for url, fields in expected.items()}
    assert set(collect_row_counts(classified_df, "verdict")) == {(ALLOW,), (BLOCK,)}


def test_model_classifies_unseen_urls(spark):
    rng = Random(1)
    keywords = {
        ALLOW: "library museum garden school recipe weather history science".split(),
        BLOCK: "casino jackpot pills bonus777 free-cash xxbets lotto win-big".split(),
    }
    rows = [
        (f"https://{'-'.join(rng.sample(keywords[verdict], 2))}.example/{i}", verdict)
        for i, verdict in enumerate(rng.choices([ALLOW, BLOCK], [3, 1], k=3000))
    ]
    train_df = frame(
        spark, "url string, verdict string", [*rows[500:], (None, BLOCK), ("x", None)]
    )
    model = fit_url_model(train_df)
    classified_df = classify_urls(
        frame(spark, "url string, truth string", rows[:500]), [], model
    )
    for label, verdict, probability in collect_row_counts(
        classified_df, "truth", "verdict", "block_probability"
    ):
        assert verdict == label
        assert abs(probability - (label == BLOCK)) < 0.25


def test_training_counts_all_examples_without_sampling(spark):
    url = F.format_string("a://host/%05d/" + "x" * 985, "id").alias("url")
    verdict = F.when(F.col("id") % 2 == 0, ALLOW).otherwise(BLOCK).alias("verdict")
    model = fit_url_model(spark.range(6000).select(url, verdict), order=0)
    char_counts_df = model.counts.frame.groupBy("label").sum("n")
    assert set(collect_row_counts(char_counts_df, "label", "sum(n)")) == {
        (False, 3000 * 1001),
        (True, 3000 * 1001),
    }


def test_scores_match_with_and_without_broadcast(spark, configure):
    rows = [
        (f"a://é{n % 7}/{n}", BLOCK if n % 7 < 3 or n % 11 == 0 else ALLOW)
        for n in range(200)
    ]
    rows += [*rows[:9], (None, None), ("Z", None)]
    pages_df = frame(spark, "url string, verdict string", rows)
    model = fit_url_model(pages_df)

    def collect_scores() -> list[float]:
        return [
            row.block_probability
            for row in model.score(pages_df).orderBy("url").collect()
        ]

    broadcast_scores = collect_scores()
    assert (
        len(broadcast_scores) == 211
        and min(broadcast_scores) < 0.25
        and max(broadcast_scores) > 0.75
    )
    configure(LARGE_DATA_CONF)
    assert collect_scores() == pytest.approx(broadcast_scores, abs=1e-9)


def test_handles_single_class_and_empty_input(spark):
    rules = [Rule(BLOCK, "bad")]
    urls = [(f"a://bad/{i}",) for i in range(20)]
    classified_df = classify_urls(
        frame(spark, "url string", [*urls, ("a://other/",)]), rules
    )
    assert collect_row_counts(classified_df, "verdict", "block_probability") == {
        (BLOCK, 0.5): 20,
        (ALLOW, 0.5): 1,
    }
    assert not collect_row_counts(
        classify_urls(frame(spark, "url string", []), rules), "verdict"
    )


def test_query_generalizes_rules_to_unmatched_hosts(spark):
    unmatched_df = queries.url_verdicts(spark, get_sample_dir("sf0.1")).filter(
        F.col("rule").isNull()
    )
    verdict_counts = collect_row_counts(
        unmatched_df, F.substring("path", 1, 4), "verdict"
    )
    assert verdict_counts["/fr/", ALLOW] > 9 * verdict_counts["/fr/", BLOCK]
    assert verdict_counts["/de/", BLOCK] > verdict_counts["/de/", ALLOW]
