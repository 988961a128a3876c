"""LIKE-style search terms: ``%`` matches any string, ``_`` any character, and a backslash escapes the next one."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    flatten,
    greatest,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)

# Literals up to this length are looked up directly; longer ones are split into n-grams of this length.
NGRAM_LENGTH = 6

_PLACEHOLDER_CHAR = "\x7f"


def is_plain_text(term: Column) -> Column:
    """Check that the term contains no wildcards or backslashes."""
    return ~term.rlike(r"[%_\\]")


def like_pattern(term: Column) -> Column:
    """Convert the term to a valid LIKE pattern, or null if it ends in an unpaired backslash."""
    has_dangling_escape = replace(term, lit("\\\\"), lit("")).endswith("\\")
    # LIKE rejects a backslash before an ordinary character, and backtracks over repeated "%".
    normalized = regexp_replace(term, r"(?s)(\\[\\%_])|\\(.)|(%)%+", "$1$2$3")
    return when(~has_dangling_escape, normalized)


def fold_case(text: Column) -> Column:
    """Lowercase each character independently of its context, so that substring matches are preserved."""
    return replace(lower(text), lit("ς"), lit("σ"))


def required_ngrams(term: Column) -> Column:
    """Return the case-folded n-grams that a symbol must contain to match the term.

    A wildcard-only term requires only the empty string.
    """
    segments = _literal_segments(term)
    ngrams = array_distinct(flatten(transform(segments, _longest_ngrams)))
    return when(size(segments) == 0, array(lit(""))).otherwise(ngrams)


def distinct_literal_chars(term: Column) -> Column:
    """Return the term's distinct case-folded literal characters as a sorted string."""
    return array_join(
        sort_array(array_distinct(split(array_join(_literal_segments(term), ""), ""))),
        "",
    )


def outline(text: Column, literal_chars: Column) -> Column:
    """Mask the characters of the text that only a wildcard could match in a term with these literal characters.

    Such a term matches the masked text whenever it matches the original. Lowercasing a sigma is context-dependent,
    so the text is left unmasked if the term contains a sigma or the placeholder character itself.
    """

    def mask_char(char: Column) -> Column:
        folded = fold_case(char)
        return when(
            literal_chars.contains(folded) | (length(folded) != 1), char
        ).otherwise(_PLACEHOLDER_CHAR)

    skip_masking = literal_chars.contains("σ") | literal_chars.contains(
        _PLACEHOLDER_CHAR
    )
    return when(skip_masking, text).otherwise(
        array_join(transform(split(text, ""), mask_char), "")
    )


def _literal_segments(term: Column) -> Column:
    escaped_segments = regexp_extract_all(
        fold_case(term), lit(r"(?s)(?:[^\\%_]++|\\.)++"), 0
    )
    return transform(
        escaped_segments, lambda segment: regexp_replace(segment, r"(?s)\\(.)", "$1")
    )


def _longest_ngrams(text: Column) -> Column:
    starts = sequence(lit(1), greatest(length(text) - NGRAM_LENGTH + 1, lit(1)))
    return transform(starts, lambda start: text.substr(start, lit(NGRAM_LENGTH)))
