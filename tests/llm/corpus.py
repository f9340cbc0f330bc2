"""Small synthetic corpora for tests."""

import re
import string
from collections import Counter
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = [
    "record",
    "row",
    "key",
    "bucket",
    "size",
    "draw",
    "score",
    "kept",
    "spans",
    "_salt",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba de fi go hu ja ké li mo nu pa re si tö vu wa".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` random words, split into sentences and lines."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1], k=num_words - 1)
    return "".join(
        word + separator for word, separator in zip(words, [*separators, "."])
    )


def make_edge_case_rows() -> list[tuple]:
    """Return edge cases: nulls, empty and very long texts, duplicate rows and IDs, unusual characters."""
    duplicate_text = generate_text(1, 120)
    long_text = generate_text(2, 50_000)
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\x0b\x0c\r\n\n", "a"),
        (4, "One", "b"),
        (5, "oNE", ""),
        (6, "two words", "b"),
        (7, "É\u00a0İ \u212a 🙂\x00 \u2028 ß", "é"),
        (8, "é\u00a0İ \u212a 🙂\x00 \u2028 ß", "Z"),
        (9, duplicate_text, "a"),
        (9, duplicate_text, "a"),
        (10, generate_text(3, 90), "b"),
        (10, generate_text(4, 90), "b"),
        (None, generate_text(5, 80), "a"),
        (None, duplicate_text.replace("a", "A"), None),
        (-(2**62), long_text, "a"),
        (2**62, long_text[:-1] + "!", "b"),
        (11, long_text, "b"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], add_conflicting_cols: bool = True
) -> DataFrame:
    """Build a multi-partition DataFrame, optionally with extra columns to test name collisions."""
    extra_cols = {
        name: F.lit("mine") for name in CONFLICTING_COLUMNS if add_conflicting_cols
    }
    return frame(spark, DOCUMENT_SCHEMA, rows).withColumns(extra_cols).repartition(3)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of rows for order-independent comparison."""
    table = df.select(*columns).toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns)))
