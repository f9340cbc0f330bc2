"""Allow or block URLs by rule, falling back to a classifier when no rule matches.

One character language model is fitted to accepted URLs and one to rejected URLs. A URL's score is
the difference of its log-likelihoods per character, calibrated to a probability on held-out URLs.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagatlas.functions.common import or_zero, sum_if
from tagatlas.llm.arrays import expand_ranges, sizes_to_offsets
from tagatlas.llm.text import ascii_lower, text_or_empty, unpack_record
from tagatlas.llm.training import Calibration
from tagatlas.llm.workers import map_sub_batches, with_computed_columns
from tagatlas.operators.joins import (
    Measured,
    can_broadcast,
    lookup_join,
    measure,
    estimate_row_bytes,
)
from tagatlas.scratch import materialize, materialize_with_metrics, release

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Marks the start and end of every URL; one above the maximum Unicode code point.
_BOUNDARY_SYMBOL = 0x110000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Without this floor, a character unseen by both models would favour the one with fewer examples.
_MIN_PROBABILITY = 1e-3
_NUM_FOLDS = 5
# Log-ratios lie between -7 and 7, so at this precision their histogram has a bounded size.
_RATIO_DECIMALS = 4
_SUB_BATCH_SIZE = 256 << 10


class Rule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains, with path prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given lower-case host and path."""
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, longest matching ``rule`` and its ``verdict``.

    The host runs from the first "://" to the next "/", "?" or "#" and is ASCII-lower-cased. A null
    URL or one without "://" has an empty host and path. Ties in rule length go to the first rule
    listed. If no rule matches, rule and verdict are null.
    """
    url = text_or_empty("url")
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    longest_first = sorted(rules, key=lambda rule: -len(str(rule)))
    conditions = [
        (rule.fits(F.col("host"), F.col("path")), rule) for rule in longest_first
    ]
    null = F.lit(None).cast("string")
    return pages.withColumns({"host": ascii_lower(host), "path": path}).withColumns(
        {
            "rule": F.coalesce(
                *(F.when(cond, str(rule)) for cond, rule in conditions), null
            ),
            "verdict": F.coalesce(
                *(F.when(cond, rule.verdict) for cond, rule in conditions), null
            ),
        }
    )


def _mix_hashes(hashes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    mixed = (hashes + symbols + np.uint64(1)) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


class _Characters:
    """A batch of URLs as a flat array of code points, with a boundary symbol after each URL."""

    def __init__(self, urls: pa.Array):
        lengths = pc.utf8_length(urls).to_numpy()
        code_points = np.frombuffer(
            "".join(urls.to_pylist()).encode("utf-32-le"), np.uint32
        )
        self.symbols = np.insert(
            code_points, sizes_to_offsets(lengths)[1:], _BOUNDARY_SYMBOL
        ).astype(np.uint64)
        self.url, self._place = expand_ranges(np.zeros_like(lengths), lengths + 1)

    def grams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the context and n-gram hashes for each context length from 0 to ``order``."""
        context = np.zeros_like(self.symbols)
        for length in range(order + 1):
            if length:
                preceding = np.where(
                    self._place >= length,
                    np.roll(self.symbols, length),
                    _BOUNDARY_SYMBOL,
                )
                context = _mix_hashes(context, preceding)
            yield context.view(np.int64), _mix_hashes(context, self.symbols).view(
                np.int64
            )


def _count_ngrams(order: int, examples: pa.RecordBatch) -> dict:
    characters = _Characters(examples["url"])
    label, fold = (examples[name].take(characters.url) for name in ("label", "fold"))
    ngrams = pa.concat_tables(
        pa.table({"label": label, "fold": fold, "context": context, "gram": ngram})
        for context, ngram in characters.grams(order)
    )
    counts = ngrams.group_by(ngrams.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return {name: counts[name].combine_chunks() for name in counts.column_names}


def _look_up_values(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up ``query_keys`` in the sorted ``keys`` and return their values, or zero if missing."""
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return values[..., indices] * (keys[indices] == query_keys)


class MarkovModel:
    """A variable-order character model with Witten-Bell smoothing.

    Each character is predicted from its longest context seen in training, interpolated with the
    shorter contexts according to the number of distinct characters that followed it.
    """

    def __init__(self, order: int, counts: pa.Table):
        counts = counts.sort_by("gram")
        self.order = order
        self._grams = counts["gram"].to_numpy()
        self._counts = counts["n"].to_numpy()
        self._contexts, context_ids = np.unique(
            counts["context"].to_numpy(), return_inverse=True
        )
        self._uses_and_kinds = np.stack(
            [np.bincount(context_ids, self._counts), np.bincount(context_ids)]
        )

    def mean_log_likelihood(self, characters: _Characters) -> np.ndarray:
        """Return each URL's mean natural log-likelihood per character, including the end symbol."""
        prob = np.full(len(characters.symbols), 1 / (_BOUNDARY_SYMBOL + 1))
        for context, ngram in characters.grams(self.order):
            total, distinct = _look_up_values(
                self._contexts, self._uses_and_kinds, context
            )
            count = _look_up_values(self._grams, self._counts, ngram)
            np.divide(
                count + distinct * prob, total + distinct, out=prob, where=total > 0
            )
        log_prob = np.log(prob + _MIN_PROBABILITY)
        return np.bincount(characters.url, log_prob) / np.bincount(characters.url)


def _score_by_broadcast(
    pages: DataFrame, url: Column, counts: DataFrame, order: int
) -> DataFrame:
    """Add each ``url``'s ``log_ratio`` using broadcast models, which must fit in task memory."""
    ngrams = counts.toArrow()
    class_counts = (
        ngrams.filter(pc.field("label") == label) for label in (False, True)
    )
    models = pages.sparkSession.sparkContext.broadcast(
        [MarkovModel(order, table) for table in class_counts]
    )

    def score_batch(batch: pa.RecordBatch) -> dict:
        characters = _Characters(batch["url"])
        accepted, rejected = (
            model.mean_log_likelihood(characters) for model in models.value
        )
        return {"log_ratio": rejected - accepted}

    return with_computed_columns(
        pages, score_batch, "log_ratio double", _SUB_BATCH_SIZE, url=url
    )


def _extract_windows(order: int, urls: pa.RecordBatch) -> dict:
    """Return each character's ``window`` (its longest n-gram) with its URL's ``number``."""
    characters = _Characters(urls["url"])
    *_, (_, windows) = characters.grams(order)
    return {"number": urls["number"].take(characters.url), "window": windows}


def _expand_window_ngrams(order: int, urls: pa.RecordBatch) -> dict:
    """Expand each distinct window into its suffix ``context`` and ``gram`` at every ``length``."""
    contexts, ngrams = map(np.stack, zip(*_Characters(urls["url"]).grams(order)))
    windows, first_indices = np.unique(ngrams[-1], return_index=True)
    return {
        "window": np.tile(windows, order + 1),
        "length": np.repeat(np.arange(order + 1), len(windows)),
        "context": contexts[:, first_indices].ravel(),
        "gram": ngrams[:, first_indices].ravel(),
    }


def _score_by_join(
    pages: DataFrame, url: Column, counts: DataFrame, order: int
) -> DataFrame:
    """Add ``log_ratio`` via joins, for any model size. Each distinct window is looked up once."""
    classes = {"accepted": ~F.col("label"), "rejected": F.col("label")}

    def sum_by_class(name: str, value: Column) -> list[Column]:
        return [
            sum_if(cond, value).alias(f"{label}_{name}")
            for label, cond in classes.items()
        ]

    def compute_log_prob(label: str) -> Column:
        def interpolate(prob: Column, level: Column) -> Column:
            count, total, distinct = (
                level[f"{label}_{name}"] for name in ("seen", "uses", "kinds")
            )
            return F.when(
                total > 0, (count + distinct * prob) / (total + distinct)
            ).otherwise(prob)

        return F.log(
            F.aggregate("levels", F.lit(1 / (_BOUNDARY_SYMBOL + 1)), interpolate)
            + _MIN_PROBABILITY
        )

    records = pages.select(url.alias("url"), F.struct("*").alias("record"))
    urls = (
        records.select("url")
        .distinct()
        .withColumn("number", F.monotonically_increasing_id())
    )
    urls = materialize(urls)
    n = F.col("n")
    ngrams = counts.groupBy("gram").agg(*sum_by_class("seen", n))
    contexts = counts.groupBy("context").agg(
        *sum_by_class("uses", n), *sum_by_class("kinds", F.lit(1))
    )

    schema = "window long, length long, context long, gram long"
    suffixes = map_sub_batches(
        urls, partial(_expand_window_ngrams, order), schema, "url", _SUB_BATCH_SIZE
    )
    suffixes = materialize(suffixes.distinct())
    level = F.struct("length", *map(or_zero, ngrams.columns[1:] + contexts.columns[1:]))
    windows = measure(
        lookup_join(
            lookup_join(suffixes, contexts, "context", "left"), ngrams, "gram", "left"
        )
        .groupBy("window")
        .agg(F.sort_array(F.collect_list(level)).alias("levels"))
        .select(
            "window",
            (compute_log_prob("rejected") - compute_log_prob("accepted")).alias(
                "log_ratio"
            ),
        )
    )
    schema = "number long, window long"
    characters = map_sub_batches(
        urls, partial(_extract_windows, order), schema, "url", _SUB_BATCH_SIZE
    )
    mean_ratio = F.avg("log_ratio").alias("log_ratio")
    ratios_by_id = (
        lookup_join(characters, windows, "window").groupBy("number").agg(mean_ratio)
    )
    ratios = measure(urls.join(ratios_by_id, "number").drop("number"))
    release(urls, suffixes, windows.frame)
    return unpack_record(
        lookup_join(records, ratios, "url").select("record", "log_ratio")
    )


@dataclass(frozen=True)
class UrlModel:
    """The two language models and their calibration. If unfitted, every URL has probability 0.5.

    The models are a materialized table of n-gram ``counts``, joined if too large to broadcast.
    """

    counts: Measured | None = None
    order: int = 0
    calibration: Calibration = Calibration()

    def score(self, pages: DataFrame) -> DataFrame:
        """Add each ``url``'s ``log_ratio`` of rejected to accepted, and ``block_probability``."""
        if self.counts:
            score_fn = (
                _score_by_broadcast if can_broadcast(self.counts) else _score_by_join
            )
            scored = score_fn(
                pages, ascii_lower(text_or_empty("url")), self.counts.frame, self.order
            )
        else:
            scored = pages.withColumn("log_ratio", F.lit(0.0))
        log_odds = (
            self.calibration.slope * F.col("log_ratio") + self.calibration.intercept
        )
        return scored.withColumn("block_probability", 0.5 * (1 + F.tanh(log_odds / 2)))


def _merge_fold_counts(fold_counts: DataFrame, min_count: int) -> Measured | None:
    """Sum and materialize counts across folds; return None if either class has no n-grams left."""
    summed = fold_counts.groupBy("label", "context", "gram").agg(F.sum("n").alias("n"))
    counts, metrics = materialize_with_metrics(
        summed.filter(F.col("n") >= min_count),
        rows=F.count("*"),
        rejected=F.count_if("label"),
        size=F.sum(estimate_row_bytes(summed)),
    )
    if 0 < metrics["rejected"] < metrics["rows"]:
        return Measured(counts, metrics["rows"], metrics["size"])
    release(counts)
    return None


def _calibrate(
    labelled: DataFrame, fold_counts: DataFrame, order: int, min_count: int
) -> Calibration:
    """Fit the calibration to the out-of-fold scores of all URLs."""
    scored, materialized = [], []
    for fold in range(_NUM_FOLDS):
        held_out = F.col("fold") == fold
        if counts := _merge_fold_counts(fold_counts.filter(~held_out), min_count):
            scored.append(UrlModel(counts, order).score(labelled.filter(held_out)))
            materialized.append(counts.frame)
    if not scored:
        return Calibration()
    ratio = F.round("log_ratio", _RATIO_DECIMALS)
    histogram = (
        reduce(DataFrame.unionByName, scored).groupBy(ratio, "label").count().toArrow()
    )
    release(*materialized)
    ratios, labels, url_counts = (column.to_numpy() for column in histogram.columns)
    return Calibration.fit(ratios, labels, weights=url_counts, examples=url_counts)


def fit_url_model(examples: DataFrame, order: int = 5, min_count: int = 2) -> UrlModel:
    """Fit the model to all rows with a non-null ``url`` and ``verdict``.

    Every row contributes to both the counts and the cross-validated calibration. N-grams seen
    fewer than ``min_count`` times are pruned.
    """
    url = ascii_lower(F.col("url"))
    labelled = materialize(
        examples.filter(url.isNotNull() & F.col("verdict").isNotNull()).select(
            url.alias("url"),
            (F.col("verdict") == BLOCK).alias("label"),
            F.pmod(F.xxhash64(url), _NUM_FOLDS).alias("fold"),
        )
    )
    schema = "label boolean, fold long, context long, gram long, count_all long"
    fold_counts = materialize(
        map_sub_batches(
            labelled, partial(_count_ngrams, order), schema, "url", _SUB_BATCH_SIZE
        )
        .groupBy("label", "fold", "context", "gram")
        .agg(F.sum("count_all").alias("n"))
    )
    model = UrlModel()
    if counts := _merge_fold_counts(fold_counts, min_count):
        model = UrlModel(
            counts, order, _calibrate(labelled, fold_counts, order, min_count)
        )
    release(labelled, fold_counts)
    return model


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify every URL, adding the columns of :func:`apply_rules` and :meth:`UrlModel.score`.

    A URL that matches no rule is blocked if its probability exceeds ``threshold``. If no ``model``
    is given, one is fitted to the rule-labelled URLs; if these lack either class, unmatched URLs
    are allowed. Rows are scored independently, duplicates are kept, and a null URL counts as empty.
    """
    labelled = apply_rules(pages, rules)
    prediction = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    scored = (model or fit_url_model(labelled)).score(labelled)
    return scored.withColumn("verdict", F.coalesce("verdict", prediction))
