"""Filter out low-quality lines and reject documents that lose too much text as a result.

All logic uses row-level built-in expressions, so there is no shuffle and no Python on executors.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagatlas.functions.common import evaluate_once
from tagatlas.llm.text import (
    let,
    split_lines,
    text_or_empty,
    unpack_record,
    split_words,
)

LINE_REJECTION_REASONS = ("boilerplate", "navigation", "punctuation")

# Common phrases in legal notices, consent banners and page templates.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "terms of service",
    "terms of use",
    "use of cookies",
    "uses cookies",
)
# Link and button labels, treated as navigation only when they make up the entire line.
NAVIGATION_LABELS = (
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
    "subscribe",
)

_SYMBOLS = "#*$%&|<>"
_MENU_SEPARATORS = "|•·›→"
_SENTENCE_END = r"""[.!?…]["'”’»)\]]*(?:\s|$)|[。！？।؟]"""
_PUNCTUATION_RUN = r"[!?]{2,}"
_NON_WHITESPACE = r"[^\x20\x09-\x0D]"
_NGRAM_SIZE = 3
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds."""

    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    # Longer lines are treated as prose even if they contain a boilerplate phrase.
    max_boilerplate_chars: int = 200
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    # Maximum average item length for a line with two or more separators to count as a menu.
    max_menu_item_chars: int = 30
    # Maximum ratio of symbols and punctuation runs (such as "!!") to line length.
    max_noise_share: float = 0.05
    min_words: int = 50
    max_repeat_percent: int = 50
    # Maximum fraction of a document's characters that may be in rejected lines.
    max_lost_share: float = 0.4


def _count_characters(text: Column, characters: str) -> Column:
    return F.regexp_count(text, F.lit(f"[{re.escape(characters)}]"))


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    return "(?:" + ("|".join(map(re.escape, phrases)) or "(?!)") + ")"


def get_line_rejection_reason(
    line: Column, rules: QualityRules = QualityRules()
) -> Column:
    """Return the first match in ``LINE_REJECTION_REASONS``, or null for a valid or blank line.

    Boilerplate is a short line containing a boilerplate phrase. Navigation is a link label or a
    menu of short items. A line fails the punctuation check if it has no sentence-ending
    punctuation or has too many symbols.
    """
    length = F.length(line)
    is_short = length <= rules.max_boilerplate_chars
    is_boilerplate = is_short & line.rlike(
        f"(?iu){_build_phrase_pattern(rules.boilerplate_phrases)}"
    )
    is_nav_label = is_short & line.rlike(
        rf"(?iu)^\W*{_build_phrase_pattern(rules.navigation_labels)}\W*$"
    )
    min_separators = F.greatest(F.lit(2), length / rules.max_menu_item_chars - 1)
    is_menu = _count_characters(line, _MENU_SEPARATORS) >= min_separators
    noise_count = F.regexp_count(
        line, F.lit(f"[{re.escape(_SYMBOLS)}]|{_PUNCTUATION_RUN}")
    )
    is_noisy = noise_count > F.greatest(F.lit(2), rules.max_noise_share * length)
    return (
        F.when(is_boilerplate, "boilerplate")
        .when(is_nav_label | is_menu, "navigation")
        .when(
            line.rlike(_NON_WHITESPACE) & (~line.rlike(_SENTENCE_END) | is_noisy),
            "punctuation",
        )
    )


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a non-unique ``key``. Sorting the items must also order them by key."""

    def filter_to_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_item = F.get(sorted_items, index - 1)
            next_item = F.get(sorted_items, index + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), filter_to_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Each n-gram's hash (high bits) and position (low bits) are packed into an integer, so a cheap
    sort finds the few candidates. These are then sorted by their text to rule out hash collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(_NGRAM_SIZE)]

    def pack_ngram(_: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), _POSITION_BITS).bitwiseOR(
            start
        )

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    # N-grams truncated by the end of the text each have a unique length, so they never match.
    candidates = _find_duplicates_by_key(
        F.transform(words, pack_ngram),
        lambda packed: F.shiftright(packed, _POSITION_BITS),
    )
    duplicates = _find_duplicates_by_key(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    positions = F.transform(
        duplicates["start"], lambda start: F.sequence(start, start + _NGRAM_SIZE - 1)
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _compute_text_stats(text: Column) -> Column:
    non_blank_lines = F.filter(
        split_lines(text), lambda line: line.rlike(_NON_WHITESPACE)
    )
    n_dup_lines = let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )

    def build_stats(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": _count_characters(text, _SYMBOLS),
            "n_dup_lines": n_dup_lines,
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(split_words(text), build_stats)


def _clean_lines(text: Column, rules: QualityRules) -> Column:
    def classify_line(line: Column) -> Column:
        return F.struct(
            line.alias("line"), get_line_rejection_reason(line, rules).alias("fault")
        )

    def summarize_lines(lines: Column) -> Column:
        def count_rejected(reason: str) -> Column:
            return F.size(F.filter(lines["fault"], lambda value: value == reason)).cast(
                "long"
            )

        valid_lines = F.filter(lines, lambda line: line["fault"].isNull())["line"]
        rejected_lines = F.filter(lines, lambda line: line["fault"].isNotNull())["line"]
        removed_chars, total_chars = (
            F.length(F.concat_ws("", subset))
            for subset in (rejected_lines, lines["line"])
        )
        return F.struct(
            *(
                count_rejected(reason).alias(f"n_{reason}_lines")
                for reason in LINE_REJECTION_REASONS
            ),
            (removed_chars / F.greatest(total_chars, F.lit(1))).alias("lost_share"),
            F.concat_ws("\n", valid_lines).alias("clean_text"),
        )

    return let(F.transform(split_lines(text), classify_line), summarize_lines)


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add text statistics, ``clean_text`` (rejected lines removed) and quality flags to each row.

    Statistics are computed before cleaning: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    in repeated trigrams). ``base_failed`` flags texts that are too short or too repetitive.
    ``n_<reason>_lines`` counts removed lines by reason, and ``lost_share`` is the fraction of
    characters removed, excluding line feeds. ``kept`` is true unless the row failed the base
    checks or lost too much text. Values exactly at a threshold pass.

    Null and empty texts get zero for every count and fail. Rows are evaluated independently, so
    rows with null ids and duplicate rows are preserved.
    """
    text = text_or_empty()
    metrics = documents.select(
        F.struct("*").alias("record"),
        evaluate_once(
            F.struct(
                _compute_text_stats(text).alias("base"),
                _clean_lines(text, rules).alias("lines"),
            )
        ),
    ).select("record", "col.base.*", "col.lines.*")

    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    is_kept = ~base_failed & (F.col("lost_share") <= rules.max_lost_share)
    return unpack_record(
        metrics.withColumns({"base_failed": base_failed, "kept": is_kept})
    )


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return rows that pass the quality checks, with ``text`` cleaned and other columns unchanged."""
    assessed = assess_quality(
        documents.select(F.struct("*").alias("row"), "text"), rules
    )
    cleaned_row = F.col("row").withField("text", F.col("clean_text"))
    return assessed.filter("kept").select(cleaned_row.alias("row")).select("row.*")
