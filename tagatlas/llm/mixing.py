"""Mix sources to target weights, repeating none beyond a number of epochs.

Capped water-filling turns the weights into a number of words per source. A source then gives all
its documents a whole number of times, and once more those that come first in a seeded order, as far
as its target reaches. Only built-in functions are used, and texts are never grouped by source.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagatlas.functions.common import sum_if
from tagatlas.llm.text import WORD_PATTERN, text_or_empty
from tagatlas.operators.joins import Measured, lookup_join, measure
from tagatlas.operators.ranking import add_row_number, running_total
from tagatlas.scratch import materialize

# Adds a ``weight`` to a table that has one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Deal the weights out in turn to the sources in code point order, null last."""

    def weigh(sources: DataFrame) -> DataFrame:
        ranked = add_row_number(sources, [], [F.asc_nulls_last("source")], "rank")
        turn = ((F.col("rank") - 1) % len(cycle)).cast("int")
        return ranked.withColumn(
            "weight", F.get(F.lit(list(map(float, cycle))), turn)
        ).drop("rank")

    return weigh


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Give the named sources their weights, and all others the default."""

    def weigh(sources: DataFrame) -> DataFrame:
        is_source = F.col("source").eqNullSafe
        listed = [
            F.when(is_source(name), float(weight)) for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*listed, F.lit(float(default))))

    return weigh


@dataclass(frozen=True)
class MixConfig:
    """What a mix should hold."""

    weights: Weighting
    # The words of the mix, as a multiple of the words of all documents.
    total_epochs: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0


def _source_key() -> Column:
    """The source as a join key under which null equals null."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("key")


def _sampling_key(recipe: MixConfig) -> Column:
    """A document's place in the seeded order."""
    return F.xxhash64(F.lit(recipe.seed), "doc_id", text_or_empty()).alias("draw")


def _compute_document_sizes(documents: DataFrame, recipe: MixConfig) -> DataFrame:
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    return materialize(
        documents.select("doc_id", "source", _source_key(), _sampling_key(recipe), size)
    )


def allocate_source_targets(
    sources: DataFrame, total_epochs: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` in words, from its ``weight`` and ``source_size``.

    The words are shared by weight. Each pass clamps the sources that are above their cap and shares
    the excess among the others, until none is above. If the caps add up to less than the mix should
    hold, every source of positive weight ends at its cap.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight, clamped_before = 0.0, -1
    while True:
        full = cap < words_per_weight * weight
        clamped, size, fixed, free_weight = sources.agg(
            F.count_if(full),
            F.sum("source_size"),
            sum_if(full, cap),
            sum_if(~full, weight),
        ).first()
        if clamped <= clamped_before or not free_weight:
            return sources.withColumn("target", F.least(cap, words_per_weight * weight))
        words_per_weight = (total_epochs * size - fixed) / free_weight
        clamped_before = clamped


def _build_sampling_plan(sizes: DataFrame, recipe: MixConfig) -> Measured:
    """Per source: its target, its ``whole`` epochs, and the ``last_draw`` that is taken again."""
    totals = sizes.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    sources = materialize(recipe.weights(totals).drop("source"))
    epochs = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = allocate_source_targets(sources, recipe.total_epochs, recipe.max_epochs)
    targets = measure(targets.withColumn("whole", F.floor(epochs)))

    draws = sizes.groupBy("key", "draw").agg(F.sum("size").alias("size"))
    queue = running_total(draws, ["key"], ["draw"], F.col("size"), "reached")
    remainder = F.col("target") - F.col("whole") * F.col("source_size")
    # A document is taken if that brings the source nearer to its target.
    taken = lookup_join(queue, targets, "key").filter(
        F.col("reached") - F.col("size") / 2 < remainder
    )
    cuts = taken.groupBy("key").agg(F.max("draw").alias("last_draw"))
    return measure(targets.frame.join(cuts, "key", "left"))


def _copy_count() -> Column:
    return F.col("whole") + F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(0)


def allocate_samples(documents: DataFrame, recipe: MixConfig) -> DataFrame:
    """What the mix takes of every row, without its text.

    The columns are ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``, the
    words ``taken``, the number of ``copies``, ``source`` and ``weight``. A source misses its target
    by at most half of one document. Null is a source of its own, a null text has size 0, and a
    source without words has target 0. Repeated rows all count, and are taken or left together.
    The result depends on the seed but not on partitioning or row order.
    """
    sizes = _compute_document_sizes(documents, recipe)
    return lookup_join(sizes, _build_sampling_plan(sizes, recipe), "key").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (_copy_count() * F.col("size")).alias("taken"),
        _copy_count().alias("copies"),
        "source",
        "weight",
    )


def mix_documents(documents: DataFrame, recipe: MixConfig) -> DataFrame:
    """The mix itself: every row, unchanged, as many times as :func:`allot` says."""
    rows = documents.select(
        F.struct("*").alias("record"), _source_key(), _sampling_key(recipe)
    )
    planned = lookup_join(
        rows,
        _build_sampling_plan(_compute_document_sizes(documents, recipe), recipe),
        "key",
    )
    repeats = F.explode(F.array_repeat(F.lit(0), _copy_count().cast("int")))
    return planned.select("record", repeats).select("record.*")
