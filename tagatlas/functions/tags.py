"""Hashtag extraction, validation and normalization rules shared by all counts."""

import operator
import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical tag for the tracked topic, and the terms treated as its aliases.
ANCHOR_TAG = "#covid19"
TRACKED_TERMS = (
    "#covid19",
    "#covid",
    "#coronavirus",
    "#covid-19",
    "#covid_19",
    "#covidー19",
    "#covid2019",
    "#covid__19",
    "covid19-virus",
)
# Generic news labels that do not identify a topic.
STOP_TAGS = ("#breaking", "#watch")
# Punctuation that ends a sentence or clause, and so is not part of the preceding word.
TRAILING_PUNCTUATION = ",.!?:-)"

# Only spaces and line breaks delimit tokens; tabs and non-breaking spaces do not.
_TOKEN_CHARACTER = r"[^ \r\n]"
_TRAILING_PUNCTUATION_PATTERN = f"[{re.escape(TRAILING_PUNCTUATION)}]"


@dataclass(frozen=True)
class TagRules:
    """Configuration for hashtag validation and normalization.

    ``aliases`` are mapped to ``anchor`` case-insensitively. ``drop_repost_suffix`` rejects tokens
    ending in "rt", which occur when the next post's repost marker is concatenated onto a tag. With
    ``alias_before_strip``, an alias followed by punctuation is not recognised as an alias.
    """

    anchor: str = ANCHOR_TAG
    aliases: tuple[str, ...] = TRACKED_TERMS
    stop_tags: tuple[str, ...] = STOP_TAGS
    punctuation: str = TRAILING_PUNCTUATION
    drop_repost_suffix: bool = True
    stop_tags_in_any_case: bool = True
    alias_before_strip: bool = False
    fold_case: bool = False


DEFAULT_RULES = TagRules()
RULE_VARIANTS = {
    "stream": DEFAULT_RULES,
    "fused": TagRules(alias_before_strip=True),
    "unfused": TagRules(drop_repost_suffix=False, stop_tags_in_any_case=False),
}


def tokens(text: Column) -> Column:
    """Split text into non-empty tokens, preserving order."""
    for line_break in "\r\n":
        text = F.replace(text, F.lit(line_break), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def extract_hashtag_tokens(text: Column) -> Column:
    """Extract tokens that start with '#', without allocating strings for the other words."""
    return F.regexp_extract_all(
        text, F.lit(f"#(?<!{_TOKEN_CHARACTER}#){_TOKEN_CHARACTER}*"), 0
    )


def _is_listed(token: Column, words: Iterable[str]) -> Column:
    return F.lower(token).isin([word.lower() for word in words])


def _build_rejection_conditions(token: Column, rules: TagRules) -> dict[str, Column]:
    """Map each rejection reason to its condition, in reporting priority order."""
    if rules.stop_tags_in_any_case:
        is_stop_tag = _is_listed(token, rules.stop_tags)
    else:
        is_stop_tag = token.isin(list(rules.stop_tags))
    return {
        "not_hashtag": ~token.startswith("#"),
        "truncated": token.contains("…"),
        "mention": token.contains("@"),
        "rt_suffix": F.lit(rules.drop_repost_suffix) & F.lower(token).endswith("rt"),
        "too_short": token == "#",
        "stop_list": is_stop_tag,
    }


def is_valid_tag(token: Column, rules: TagRules = DEFAULT_RULES) -> Column:
    """Return whether a raw token is a valid hashtag."""
    return ~reduce(operator.or_, _build_rejection_conditions(token, rules).values())


def verdict(token: Column, rules: TagRules = DEFAULT_RULES) -> Column:
    """Return the name of the first rule that rejects a token, or 'kept' if none does."""
    reasons = [
        F.when(cond, name)
        for name, cond in _build_rejection_conditions(token, rules).items()
    ]
    return F.coalesce(*reasons, F.lit("kept"))


def strip_punctuation(token: Column, punctuation: str = TRAILING_PUNCTUATION) -> Column:
    """Strip at most one trailing punctuation character from a token."""
    ends_with_punctuation = F.right(token, F.lit(1)).isin(list(punctuation))
    return F.when(ends_with_punctuation, F.left(token, F.length(token) - 1)).otherwise(
        token
    )


def canonicalize_tag(tag: Column, rules: TagRules = DEFAULT_RULES) -> Column:
    """Map aliases to the anchor tag, leaving other tags unchanged."""
    return F.when(_is_listed(tag, rules.aliases), rules.anchor).otherwise(tag)


def clean_tag(token: Column, rules: TagRules = DEFAULT_RULES) -> Column:
    """Normalize a valid token to the tag used for counting. The result is not revalidated."""
    stripped = strip_punctuation(token, rules.punctuation)
    if rules.alias_before_strip:
        tag = F.when(_is_listed(token, rules.aliases), rules.anchor).otherwise(stripped)
    else:
        tag = canonicalize_tag(stripped, rules)
    return F.lower(tag) if rules.fold_case else tag


def tags_of(text: Column, rules: TagRules = DEFAULT_RULES) -> Column:
    """Extract an array of normalized tags from text, preserving order and duplicates."""
    valid_tokens = F.filter(
        extract_hashtag_tokens(text), lambda token: is_valid_tag(token, rules)
    )
    return F.transform(valid_tokens, lambda token: clean_tag(token, rules))


def extract_normalized_words(text: Column) -> Column:
    """Return distinct lowercase tokens for term matching, minus one trailing punctuation mark."""
    normalized = F.regexp_replace(
        F.lower(text), f"{_TRAILING_PUNCTUATION_PATTERN}(?!{_TOKEN_CHARACTER})", ""
    )
    return F.array_distinct(tokens(normalized))


def _build_term_pattern(terms: Iterable[str]) -> str:
    """Build a whole-token term regex for lowercase text, ignoring one trailing punctuation mark."""
    valid_terms = sorted(
        {term.lower() for term in terms if re.fullmatch(f"{_TOKEN_CHARACTER}+", term)}
    )
    if not valid_terms:
        return "((?!))"
    # A lookahead on the first character rules out most positions cheaply.
    first_chars = re.escape("".join(sorted({term[0] for term in valid_terms})))
    start = f"(?=[{first_chars}])(?<!{_TOKEN_CHARACTER})"
    end = f"(?:{_TRAILING_PUNCTUATION_PATTERN}|(?<!{_TRAILING_PUNCTUATION_PATTERN}))(?!{_TOKEN_CHARACTER})"
    return f"{start}({'|'.join(map(re.escape, valid_terms))}){end}"


def has_term(text: Column, terms: Iterable[str] = TRACKED_TERMS) -> Column:
    """Return whether the text contains any term as a whole token; false for null text."""
    return F.coalesce(F.lower(text).rlike(_build_term_pattern(terms)), F.lit(False))


def matched_terms(text: Column, terms: Iterable[str] = TRACKED_TERMS) -> Column:
    """Return the distinct terms found in the text, lowercased and sorted."""
    matches = F.regexp_extract_all(F.lower(text), F.lit(_build_term_pattern(terms)), 1)
    return F.sort_array(F.array_distinct(matches))
