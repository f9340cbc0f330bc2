"""Region comparisons based on aggregated counts with one row per ``abbr`` and ``tag``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagatlas.functions.tags import ANCHOR_TAG
from tagatlas.operators.joins import lookup_join
from tagatlas.operators.pairs import explode_pairs
from tagatlas.operators.ranking import top_n_per_group
from tagatlas.scratch import materialize, materialize_with_metrics


def distinctive_tags(totals: DataFrame, limit: int = 10) -> DataFrame:
    """Return each region's tags that most exceed their ``expected`` count under independence."""
    totals, metrics = materialize_with_metrics(totals, n=F.sum("n"))
    # Use decimals: products of counts overflow a long, and double rounding does not preserve ties.
    decimal_type = "decimal(19,0)"
    grand_total = F.lit(metrics["n"]).cast(decimal_type)
    scaled_expectation = F.col("region_n").cast(decimal_type) * F.col("tag_n").cast(
        decimal_type
    )
    scaled_excess = F.col("n").cast(decimal_type) * grand_total - scaled_expectation

    region_totals = totals.groupBy("abbr").agg(F.sum("n").alias("region_n"))
    with_marginals = lookup_join(totals, region_totals, "abbr").withColumn(
        "tag_n", F.sum("n").over(Window.partitionBy("tag"))
    )
    expected = scaled_expectation.cast("double") / grand_total.cast("double")
    return top_n_per_group(
        with_marginals.filter(scaled_excess > 0),
        ["abbr"],
        [scaled_excess.desc(), "tag"],
        limit,
    ).select("abbr", "rank", "tag", "n", expected.alias("expected"))


def normalize_profiles(totals: DataFrame, ignored_tag: str = ANCHOR_TAG) -> DataFrame:
    """L2-normalize each region's counts into a ``weight`` per tag."""
    totals = materialize(totals.filter(F.col("tag") != ignored_tag))
    norms = totals.groupBy("abbr").agg(F.sqrt(F.sum(F.pow("n", 2))).alias("length"))
    weight = (F.col("n") / F.col("length")).alias("weight")
    return lookup_join(totals, norms, "abbr").select("abbr", "tag", weight)


def profile_similarity(profiles: DataFrame) -> DataFrame:
    """Compute the cosine similarity of each pair of regions that share a tag.

    Region pairs are generated only once per shared tag. The many tags used by a single region are
    filtered out first.
    """
    region_weights = F.sort_array(F.collect_list(F.struct("abbr", "weight"))).alias(
        "users"
    )
    shared_tags = materialize(
        profiles.groupBy("tag")
        .agg(region_weights)
        .filter(F.size("users") > 1)
        .drop("tag")
    )
    cosine = F.least(F.sum(F.col("first.weight") * F.col("second.weight")), F.lit(1.0))
    return (
        explode_pairs(shared_tags, "users")
        .groupBy(
            F.col("first.abbr").alias("abbr_a"), F.col("second.abbr").alias("abbr_b")
        )
        .agg(F.count("*").alias("shared_tags"), cosine.alias("cosine"))
    )
