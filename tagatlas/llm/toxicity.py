"""Detect toxic passages and use them to score documents.

Each word is scored by its toxic-versus-clean log-odds minus a small penalty, so ordinary text has
negative drift. A single scan finds all maximal-scoring segments. An extreme value distribution
fitted to clean documents gives each segment's surprisal (negative log p-value) for the text's
length. The surprisals of a document's passages sum to its evidence, which is calibrated to a score.
"""

import math
import re
import string
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagatlas.llm.arrays import build_list_array, sizes_to_offsets, is_run_start
from tagatlas.llm.segments import ExtremeValueLaw, find_maximal_segments
from tagatlas.llm.text import WORD_PATTERN, text_or_empty
from tagatlas.llm.training import Calibration, bounded_sample, sigmoid
from tagatlas.llm.workers import map_sub_batches, with_computed_columns
from tagatlas.operators.joins import lookup_join
from tagatlas.scratch import materialize, release

# A word's prior comes from its 7-character stem, whose prior comes from the 5-character stem.
# None means the full word.
_STEM_LENGTHS = (5, 7, None)
_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…–—"
_NUM_FOLDS = 5
_COUNT_COLUMNS = [
    f"{label}_{fold}" for fold in range(_NUM_FOLDS) for label in ("clean", "toxic")
]
_RESULT_SCHEMA = (
    "score double, evidence double, "
    "passages array<struct<start: long, end: long, log_odds: double, p_value: double>>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for word scoring and passage detection."""

    # Strength of a word's Dirichlet prior, as a pseudo-count of documents.
    prior_documents: float = 2.0
    # Odds ratios within this factor of 1 are neutral, as topic and language can explain them.
    neutral_odds: float = 4.0
    # Per-word penalty, which controls how far apart the toxic words of a segment can be.
    word_cost: float = 0.01
    # Maximum p-value, relative to clean text, for a segment to be reported as a passage.
    significance: float = 0.01
    # Maximum bytes of labelled training text per class, which also bounds the model size.
    max_training_bytes: int = 64 << 20


def _stem_tokens(tokens: pa.Array, length: int | None) -> pa.Array:
    return pc.utf8_slice_codeunits(tokens, 0, length) if length else tokens


class _Words:
    """Dictionary-encoded words of a batch of texts, lowercased and trimmed of punctuation."""

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        is_nonempty = pc.binary_length(word_lists.flatten()).to_numpy() > 0
        self.spelling = encoded.indices.to_numpy()[is_nonempty]
        self.text = pc.list_parent_indices(word_lists).to_numpy()[is_nonempty]
        self.lengths = np.bincount(self.text, minlength=len(texts))
        self.tokens = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), _PUNCTUATION)


def _count_documents(examples: pa.RecordBatch) -> dict:
    """Compute the document frequency of each stem and word by fold and class."""
    words = _Words(examples["text"])
    col_idx = 2 * examples["fold"].to_numpy() + examples["label"].to_numpy(
        zero_copy_only=False
    )
    tokens, counts = [], []
    for length in _STEM_LENGTHS:
        stems = _stem_tokens(words.tokens, length).dictionary_encode()
        stem_idx = stems.indices.to_numpy().astype(np.int64)[words.spelling]
        pairs = np.sort(stem_idx * len(examples) + words.text)
        stem_idx, text_idx = np.divmod(pairs[is_run_start(pairs)], len(examples))
        num_bins = len(stems.dictionary) * len(_COUNT_COLUMNS)
        tokens.append(stems.dictionary)
        counts.append(
            np.bincount(
                stem_idx * len(_COUNT_COLUMNS) + col_idx[text_idx], minlength=num_bins
            )
        )
    return {
        "depth": np.repeat(
            np.arange(len(_STEM_LENGTHS)), [len(level) for level in tokens]
        ),
        "token": pa.concat_arrays(tokens),
        **dict(
            zip(
                _COUNT_COLUMNS,
                np.concatenate(counts).reshape(-1, len(_COUNT_COLUMNS)).T,
            )
        ),
    }


def _look_up(
    tokens: pa.Array, keys: pa.Array, values: np.ndarray, default
) -> np.ndarray:
    indices = pc.index_in(tokens, keys).fill_null(-1).to_numpy()
    return np.where(indices >= 0, np.append(values, 0)[indices], default)


class _Segments(NamedTuple):
    """Maximal-scoring segments, sorted by text and position. Positions are word offsets."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    score: np.ndarray


class Lexicon:
    """Log-odds of the stems and words whose score differs from that of their parent stem."""

    def __init__(
        self, counts: pa.Table, settings: ToxicitySettings, without: int | None = None
    ):
        """Estimate log-odds from document frequencies, holding out the fold ``without``."""
        self._word_cost = settings.word_cost
        self._levels = []
        train_folds = [fold for fold in range(_NUM_FOLDS) if fold != without]
        clean, toxic = (
            sum(counts[f"{label}_{fold}"].to_numpy() for fold in train_folds)
            for label in ("clean", "toxic")
        )
        depths = counts["depth"].to_numpy()
        is_full_word = depths == len(_STEM_LENGTHS) - 1
        baseline = math.log(
            (toxic[is_full_word].sum() + 1) / (clean[is_full_word].sum() + 1)
        )
        neutral_log_odds = math.log(settings.neutral_odds)

        parents = pa.array([], pa.string())
        parent_log_odds = np.zeros(0)
        for depth in range(len(_STEM_LENGTHS)):
            at_depth = depths == depth
            tokens = counts["token"].filter(at_depth).combine_chunks()
            prior = _look_up(
                _stem_tokens(tokens, _STEM_LENGTHS[depth - 1]),
                parents,
                parent_log_odds,
                0.0,
            )
            smoothed_toxic = toxic[at_depth] + settings.prior_documents * sigmoid(
                baseline + prior
            )
            smoothed_clean = clean[at_depth] + settings.prior_documents * sigmoid(
                -baseline - prior
            )
            # Shrink each estimate towards its prior by up to one standard error.
            delta = np.log(smoothed_toxic / smoothed_clean) - baseline - prior
            log_odds = prior + _soft_threshold(
                delta, np.sqrt(1 / smoothed_toxic + 1 / smoothed_clean)
            )
            scores = _soft_threshold(log_odds, neutral_log_odds)
            is_informative = scores != _soft_threshold(prior, neutral_log_odds)
            self._levels.append((tokens.filter(is_informative), scores[is_informative]))
            parents, parent_log_odds = tokens, log_odds

    def segments(self, words: _Words) -> _Segments:
        """Find each text's maximal segments, collapsing runs of non-positive scores to one step."""
        token_scores = np.zeros(len(words.tokens))
        for length, (stems, scores) in zip(_STEM_LENGTHS, self._levels):
            token_scores = _look_up(
                _stem_tokens(words.tokens, length), stems, scores, token_scores
            )
        # Fixed-point scores (millionths) sum exactly, regardless of the other texts in the batch.
        scores = np.rint((token_scores - self._word_cost) * 1e6)[words.spelling]
        hits = np.flatnonzero(scores > 0)
        gap_scores = np.diff(np.cumsum(scores)[hits], prepend=0) - scores[hits]
        steps = np.column_stack([gap_scores, scores[hits]]).ravel().tolist()
        text_idx = words.text[hits]
        positions = hits - sizes_to_offsets(words.lengths)[text_idx]

        bounds = [*np.flatnonzero(is_run_start(text_idx)).tolist(), len(hits)]
        segments = [
            (start + first // 2, start + last // 2, score)
            for start, stop in zip(bounds, bounds[1:])
            for first, last, score in find_maximal_segments(steps[2 * start : 2 * stop])
        ]
        first, last, score = np.array(segments, dtype=np.int64).reshape(-1, 3).T
        return _Segments(
            text_idx[first], positions[first], positions[last], score / 1e6
        )


def _soft_threshold(values: np.ndarray, threshold: np.ndarray | float) -> np.ndarray:
    return np.sign(values) * np.maximum(np.abs(values) - threshold, 0)


def _compute_evidence(
    text_idx: np.ndarray, surprisal: np.ndarray, significance: float, num_texts: int
) -> np.ndarray:
    """Sum the surprisal of each text's significant segments, falling back to its best segment."""
    evidence = np.zeros(num_texts)
    np.add.at(evidence, text_idx, surprisal * (surprisal >= -math.log(significance)))
    np.maximum.at(evidence, text_idx, surprisal)
    return evidence


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the null distribution of top segment scores, and the evidence calibration."""

    lexicon: Lexicon
    law: ExtremeValueLaw
    calibration: Calibration
    significance: float

    def _judge(self, batch: pa.RecordBatch) -> dict:
        words = _Words(batch["text"])
        segments = self.lexicon.segments(words)
        surprisal = self.law.surprise(segments.score, words.lengths[segments.text])
        evidence = _compute_evidence(
            segments.text, surprisal, self.significance, len(batch)
        )

        passages = [[] for _ in range(len(batch))]
        spans = []
        for text_idx, first, last, score, p_value in zip(*segments, np.exp(-surprisal)):
            if p_value <= self.significance:
                if not passages[text_idx]:
                    spans = [
                        word.span()
                        for word in re.finditer(
                            WORD_PATTERN, batch["text"][text_idx].as_py()
                        )
                    ]
                passages[text_idx].append(
                    (spans[first][0], spans[last][1], score, p_value)
                )
        score = np.where(evidence > 0, self.calibration(np.log1p(evidence)), 0.0)
        return {"score": score, "evidence": evidence, "passages": passages}

    def score(self, documents: DataFrame) -> DataFrame:
        """Add document-level ``score`` (0 to 1), ``evidence`` and ``passages`` columns.

        A passage has a ``start`` and an exclusive ``end`` as zero-based code point offsets, its
        summed ``log_odds`` and its ``p_value``. Only ``text`` is read and there is no shuffle, so
        duplicate rows are preserved. Null or empty texts, and texts with no positive-scoring word,
        score 0.
        """
        model_bc = documents.sparkSession.sparkContext.broadcast(self)
        return with_computed_columns(
            documents,
            lambda batch: model_bc.value._judge(batch),
            _RESULT_SCHEMA,
            text=text_or_empty(),
        )


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, budget: int
) -> DataFrame:
    """Sample ``text`` with ``label``, ``weight`` and ``fold``; duplicate texts share a fold."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("label")
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    sizes = texts.select("doc_id", F.octet_length("text").alias("size"))
    labelled = materialize(lookup_join(sizes, doc_labels.dropna(), "doc_id"))
    sampled_ids = bounded_sample(labelled, F.col("doc_id"), F.col("size"), budget)
    sample = lookup_join(texts, sampled_ids.drop("size").distinct(), "doc_id")
    release(labelled)
    return sample.withColumn("fold", F.pmod(F.xxhash64("text"), _NUM_FOLDS))


def _score_out_of_fold(lexicons: Broadcast, examples: pa.RecordBatch) -> dict:
    """Compute each example's length and segment scores with the lexicon that held out its fold."""
    examples = examples.sort_by("fold")
    lengths = []
    scores = []
    for fold, lexicon in enumerate(lexicons.value):
        words = _Words(examples["text"].filter(pc.equal(examples["fold"], fold)))
        segments = lexicon.segments(words)
        lengths.append(words.lengths)
        scores.append(
            build_list_array(segments.text, segments.score, len(words.lengths))
        )
    return {
        "label": examples["label"],
        "weight": examples["weight"],
        "length": np.concatenate(lengths),
        "scores": pa.concat_arrays(scores),
    }


def _calibrate(
    oof_scores: pa.Table, significance: float
) -> tuple[ExtremeValueLaw, Calibration]:
    label, weight, length = (
        oof_scores[name].to_numpy() for name in ("label", "weight", "length")
    )
    score_lists = oof_scores["scores"].combine_chunks()
    text_idx = pc.list_parent_indices(score_lists).to_numpy()
    score = score_lists.flatten().to_numpy()
    max_scores = np.zeros(len(oof_scores))
    np.maximum.at(max_scores, text_idx, score)
    null_dist = ExtremeValueLaw.fit(max_scores[~label], length[~label])
    evidence = _compute_evidence(
        text_idx,
        null_dist.surprise(score, length[text_idx]),
        significance,
        len(oof_scores),
    )
    return null_dist, Calibration.fit(np.log1p(evidence), label, weight)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` (``doc_id``, ``toxic``) marks as toxic or clean.

    Label rows with a null are ignored, and conflicting labels resolve to toxic. The null
    distribution and the calibration are fitted to out-of-fold scores. Without any labels, every
    document scores 0.
    """
    sample = materialize(
        _sample_training_data(documents, labels, settings.max_training_bytes)
    )
    schema = ", ".join(
        ["depth byte", "token string", *(f"{name} int" for name in _COUNT_COLUMNS)]
    )
    counts = (
        map_sub_batches(sample, _count_documents, schema)
        .groupBy("depth", "token")
        .agg(*(F.sum(name).cast("int").alias(name) for name in _COUNT_COLUMNS))
        .filter(sum(map(F.col, _COUNT_COLUMNS)) > settings.prior_documents)
        .toArrow()
    )
    lexicons = [Lexicon(counts, settings, without=fold) for fold in range(_NUM_FOLDS)]
    score_fn = partial(
        _score_out_of_fold, documents.sparkSession.sparkContext.broadcast(lexicons)
    )
    schema = "label boolean, weight double, length long, scores array<double>"
    oof_scores = map_sub_batches(sample, score_fn, schema).toArrow()
    release(sample)
    null_dist, calibration = _calibrate(oof_scores, settings.significance)
    return ToxicityModel(
        Lexicon(counts, settings), null_dist, calibration, settings.significance
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their original columns."""
    scored = model.score(documents.select(F.struct("*").alias("record"), "text"))
    return scored.filter(F.col("score") < threshold).select("record.*")
