"""General-purpose column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once per row.

    Catalyst inlines a projected expression into every downstream filter on it, but does not inline
    generators. Exploding a single-element array leaves the rows unchanged.
    """
    return F.explode(F.array(expr))


def is_finite(number: Column) -> Column:
    """Return whether a double is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def is_blank(text: Column) -> Column:
    """Return whether a string is null or contains only spaces, tabs and line breaks."""
    return text.isNull() | ~text.rlike(r"[^ \t\r\n]")


def or_zero(name: str) -> Column:
    """Replace nulls with 0, preserving the column name."""
    return F.coalesce(F.col(name), F.lit(0)).alias(name)


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows that match the condition; other rows contribute 0."""
    return F.sum(F.when(condition, value).otherwise(0))
