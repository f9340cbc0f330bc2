"""Column expressions and row helpers for text processing."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY_SCHEMA = "struct<doc_id: long, text_hash: long>"


def text_or_empty(column_name: str = "text") -> Column:
    """Return the column as a string, replacing null with ""."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split the text into non-empty words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def split_lines(text: Column) -> Column:
    """Split the text on line feeds; an empty text yields one empty line."""
    return F.split(text, "\n")


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, which preserves the length of the text."""
    # On pure ASCII, lower() is equivalent to translate() and many times faster.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def row_key() -> Column:
    """Build a key for joining results back to their document, even with null or duplicate ids."""
    text_hash = F.xxhash64(text_or_empty())
    key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), text_hash.alias("text_hash")
    )
    return key.cast(ROW_KEY_SCHEMA)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    An expression referenced directly inside an array lambda is re-evaluated for each element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def unpack_record(df: DataFrame) -> DataFrame:
    """Flatten the ``record`` struct ahead of the other columns, which override same-named fields.

    Operators wrap the caller's row in this struct to avoid column name collisions.
    """
    added_cols = [name for name in df.columns if name != "record"]
    fields = [
        name
        for name in df.schema["record"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(F.col("record")[name].alias(name) for name in fields), *added_cols
    )
