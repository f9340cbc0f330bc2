"""Match reposts to their originals and recover hashtags lost to truncation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagatlas.functions.tags import DEFAULT_RULES, TagRules, tags_of
from tagatlas.operators.joins import Measured, can_broadcast, lookup_join, measure
from tagatlas.scratch import materialize

_REPOST_PREFIX_PATTERN = r"\ART @[A-Za-z0-9_]+: "
_TRUNCATION_SUFFIX = "…"


def _is_truncated(body_col: str) -> Column:
    return F.col(body_col).endswith(_TRUNCATION_SUFFIX)


def _floor_log2_length(text_col: str) -> Column:
    """Return ``floor(log2(length))`` for a non-empty string."""
    return F.length(F.bin(F.length(text_col))) - 1


def _prefix_hash(text_col: str, log2_length: Column) -> Column:
    prefix_length = F.call_function("shiftleft", F.lit(1), log2_length)
    return F.xxhash64(F.left(text_col, prefix_length)).alias("head")


def _truncated_lengths(bodies: DataFrame) -> DataFrame:
    """Collect truncated body ``lengths``, excluding the ellipsis, by prefix hash (``head``)."""
    quoted_text = F.left("body", F.length("body") - 1).alias("quoted")
    truncated = bodies.filter(
        _is_truncated("body") & (F.col("body") != _TRUNCATION_SUFFIX)
    ).select(quoted_text)
    return truncated.groupBy(_prefix_hash("quoted", _floor_log2_length("quoted"))).agg(
        F.collect_set(F.length("quoted")).alias("lengths")
    )


def _candidate_repost_bodies(originals: DataFrame, bodies: DataFrame) -> DataFrame:
    """Generate every candidate repost ``body``, full or truncated, for each original.

    Enumerating all prefixes would produce one row per character. Instead, truncated bodies are
    indexed by their longest prefix of power-of-two length. An original has only a few such
    prefixes, and only the truncation lengths indexed under them become candidates.

    Only a truncated body can be missing tags, so the original's ``text`` is null otherwise.
    """
    length_index = measure(_truncated_lengths(bodies))
    prefixes = originals.withColumn("longest", _floor_log2_length("text"))
    prefixes = prefixes.withColumn(
        "magnitude", F.explode(F.sequence(F.lit(0), "longest"))
    )
    # Include the full text in the same pass, encoded as a null length on the longest prefix.
    with_full_text = F.array_append(
        F.coalesce("lengths", F.array()), F.lit(None).cast("int")
    )
    candidate_lengths = F.when(
        F.col("magnitude") == F.col("longest"), with_full_text
    ).otherwise(F.col("lengths"))
    body = F.coalesce(
        F.concat(F.left("text", "length"), F.lit(_TRUNCATION_SUFFIX)), "text"
    )
    candidates = (
        lookup_join(
            prefixes.select("*", _prefix_hash("text", F.col("magnitude"))),
            length_index,
            "head",
            "left",
        )
        .withColumn("length", F.explode(candidate_lengths))
        .select(*originals.columns, body.alias("body"))
        .withColumn("text", F.when(_is_truncated("body"), F.col("text")))
    )
    # Shuffle join tasks already hold sorted rows; materialize to avoid another sort in those tasks.
    return candidates if can_broadcast(length_index) else materialize(candidates)


def _earliest_originals(originals: DataFrame, bodies: Measured) -> DataFrame:
    """Return the earliest matching ``original`` for each ``body``."""
    candidates = _candidate_repost_bodies(originals, bodies.frame)
    earliest = F.min(F.struct("received_at", "post_id", "text")).alias("original")
    if not can_broadcast(bodies):
        # Aggregating before the join removes skew, avoiding a rescan of the originals for hot keys.
        earliest_by_body = candidates.groupBy("body").agg(earliest)
        return earliest_by_body.join(bodies.frame.hint("merge"), "body", "left_semi")
    # Hashes keep the broadcast small. A collision only retains an extra body that matches no repost.
    digest = F.xxhash64("body").alias("digest")
    digests = bodies.reshaped(bodies.frame.select(digest))
    matches = lookup_join(
        candidates.select("*", digest), digests, "digest", "left_semi"
    )
    return matches.groupBy("body").agg(earliest)


def trace_reposts(posts: DataFrame, rules: TagRules = DEFAULT_RULES) -> DataFrame:
    """Return distinct reposts with a truncation flag (``cut``), original id and ``recovered_tags``.

    The original is the earliest post, received no later than the repost, whose text equals the
    repost's body or, for a truncated body, starts with the text before the ellipsis.
    """
    texts = posts.select("post_id", "received_at", "text")
    is_repost = F.col("text").rlike(_REPOST_PREFIX_PATTERN)
    body = F.regexp_replace("text", _REPOST_PREFIX_PATTERN, "")
    reposts = materialize(
        texts.filter(is_repost).distinct().withColumn("body", body).drop("text")
    )

    originals = _earliest_originals(
        texts.filter(~is_repost), measure(reposts.select("body").distinct())
    )
    with_originals = lookup_join(reposts, originals, "body", "left")

    original = F.when(
        F.col("original.received_at") <= F.col("received_at"), F.col("original")
    )
    recovered_tags = F.array_except(
        tags_of(original["text"], rules), tags_of(F.col("body"), rules)
    )
    return with_originals.select(
        "post_id",
        _is_truncated("body").alias("cut"),
        original["post_id"].alias("original_id"),
        F.nullif(F.array_join(F.sort_array(recovered_tags), " "), F.lit("")).alias(
            "recovered_tags"
        ),
    )
