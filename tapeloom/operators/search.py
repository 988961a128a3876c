"""Resolve a table of search terms to companies by symbol.

An n-gram index avoids a cross join of terms and symbols. Each distinct term is indexed by the rarest
n-gram that a match must contain, and an equi-join on that n-gram finds the candidate symbols. These
are masked to outlines, which keep only the term's literal characters, and aggregated by outline. When
many wildcard terms share a common n-gram, its symbols are therefore read only once, and each term
is evaluated against just a few outlines.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    contains,
    count,
    equal_null,
    explode,
    greatest,
    least,
    length,
    like,
    lit,
    lower,
    min_by,
    position,
    sequence,
    sort_array,
    startswith,
    struct,
    when,
)

from tapeloom.functions.patterns import (
    NGRAM_LENGTH,
    fold_case,
    is_plain_text,
    distinct_literal_chars,
    like_pattern,
    outline,
    required_ngrams,
)
from tapeloom.functions.symbols import UNKNOWN_COMPANY_ID
from tapeloom.operators.skew import skew_aware_join
from tapeloom.partitioning import ensure_parallelism
from tapeloom.storage.scratch import materialize


class _MatchMode(NamedTuple):
    """Where a term must occur in a symbol, as a LIKE prefix and suffix and the equivalent string predicate."""

    before: str
    after: str
    plain_test: Callable[[Column, Column], Column]


_WHOLE = _MatchMode("", "", equal_null)
_START = _MatchMode("", "%", startswith)
_ANYWHERE = _MatchMode("%", "%", contains)

_FILE_KEY = ["gram", "letters"]


def resolve_exactly(searches: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``company_id`` and ``n_matches``, the number of companies whose symbol equals ``term``.

    The id is 0 unless exactly one company matches.
    """
    exact_matches = _count_companies_by_symbol(companies).withColumnRenamed(
        "symbol", "term"
    )
    return _with_resolved_company_id(skew_aware_join(searches, exact_matches, "term"))


def resolve_loosely(searches: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``tier``, ``n_matches`` and ``company_id`` from the first tier at which ``term`` matches.

    The tiers are (1) exact, (2) case-insensitive exact, (3) prefix, (4) substring and (5) case-insensitive
    substring. Wildcards apply from tier 2 on. The id is 0 unless exactly one company matches at that tier.
    """
    symbols = _count_companies_by_symbol(companies)
    exact_matches = symbols.withColumnRenamed("symbol", "term").withColumn(
        "tier", lit(1)
    )
    unmatched_terms = (
        searches.select("term").distinct().join(exact_matches, "term", "left_anti")
    )
    tier = (
        when(_matches_term(_WHOLE, ignore_case=True), 2)
        .when(_matches_term(_START), 3)
        .when(_matches_term(_ANYWHERE), 4)
        .when(_matches_term(_ANYWHERE, ignore_case=True), 5)
    )
    loose_matches = (
        _candidates(*_build_ngram_index(unmatched_terms, symbols))
        .groupBy("term", tier.alias("tier"))
        .agg(F.sum("n_matches").alias("n_matches"), F.min("first_id").alias("first_id"))
        .groupBy("term")
        .agg(
            *(
                min_by(name, "tier").alias(name)
                for name in ("tier", "n_matches", "first_id")
            )
        )
    )
    return _with_resolved_company_id(
        skew_aware_join(searches, loose_matches.unionByName(exact_matches), "term")
    )


def search_by_substring(searches: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``n_matches`` and ``company_ids`` for the companies whose symbol contains ``term``, ignoring case.

    ``company_ids`` is empty unless ``n_matches`` is below the search's ``getmax``. Matches are counted
    first, so no collected list exceeds the largest ``getmax`` for its term.
    """
    terms = searches.groupBy("term").agg(F.max("getmax").alias("getmax"))
    indexed_terms, outlines = _build_ngram_index(
        terms, _count_companies_by_symbol(companies)
    )
    outlines = materialize(outlines)
    matches = materialize(
        _candidates(indexed_terms, outlines).filter(
            _matches_term(_ANYWHERE, ignore_case=True)
        )
    )
    match_counts = matches.groupBy("term", "getmax").agg(
        F.sum("n_matches").alias("n_matches")
    )
    is_below_limit = col("n_matches") < col("getmax")
    matches_below_limit = skew_aware_join(
        matches, match_counts.filter(is_below_limit), "term", "left_semi"
    ).select("term", *_FILE_KEY, "outline")
    matched_symbols = skew_aware_join(
        outlines, matches_below_limit, [*_FILE_KEY, "outline"], "inner"
    ).select("term", "symbol")
    id_lists = (
        skew_aware_join(
            companies.select("symbol", "id"), matched_symbols, "symbol", "inner"
        )
        .groupBy("term")
        .agg(sort_array(collect_list("id")).alias("company_ids"))
    )
    term_results = match_counts.drop("getmax").join(id_lists, "term", "left")
    empty_ids = array().cast("array<bigint>")
    return (
        skew_aware_join(searches, term_results, "term")
        .withColumn(
            "company_ids", when(is_below_limit, col("company_ids")).otherwise(empty_ids)
        )
        .fillna({"n_matches": 0})
    )


def _count_companies_by_symbol(companies: DataFrame) -> DataFrame:
    return (
        companies.filter(col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(count("*").alias("n_matches"), F.min("id").alias("first_id"))
    )


def _with_resolved_company_id(matches: DataFrame) -> DataFrame:
    company_id = when(col("n_matches") == 1, col("first_id")).otherwise(
        UNKNOWN_COMPANY_ID
    )
    return (
        matches.withColumn("company_id", company_id)
        .fillna({"n_matches": 0})
        .drop("first_id")
    )


def _build_ngram_index(
    terms: DataFrame, symbols: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct terms keyed by ``gram`` and ``letters``, and the candidate symbols' outlines per key."""
    term = col("term")
    term_ngrams = materialize(
        ensure_parallelism(terms, "term").withColumn(
            "gram", explode(required_ngrams(term))
        )
    )
    symbol_ngrams = materialize(
        skew_aware_join(
            _explode_ngrams(ensure_parallelism(symbols, "symbol")),
            term_ngrams.select("gram"),
            "gram",
            "left_semi",
        )
    )
    indexed_terms = materialize(
        skew_aware_join(term_ngrams, symbol_ngrams.groupBy("gram").count(), "gram")
        .groupBy(*terms.columns)
        .agg(F.min(struct("count", "gram"))["gram"].alias("gram"))
        .withColumns(
            {"pattern": like_pattern(term), "lower_pattern": like_pattern(lower(term))}
        )
        .withColumns(
            {"is_plain": is_plain_text(term), "letters": distinct_literal_chars(term)}
        )
    )
    candidate_symbols = skew_aware_join(
        symbol_ngrams, indexed_terms.select(*_FILE_KEY).distinct(), "gram", "inner"
    )
    return indexed_terms, candidate_symbols.withColumn(
        "outline", outline(col("symbol"), col("letters"))
    )


def _candidates(filed: DataFrame, outlines: DataFrame) -> DataFrame:
    """Join each indexed term to the distinct outlines that share its key, with a company count per outline."""
    aggs = F.sum("n_matches").alias("n_matches"), F.min("first_id").alias("first_id")
    return skew_aware_join(
        outlines.groupBy(*_FILE_KEY, "outline").agg(*aggs), filed, _FILE_KEY, "inner"
    )


def _explode_ngrams(symbols: DataFrame) -> DataFrame:
    """Return one row per symbol and distinct n-gram of up to ``NGRAM_LENGTH`` characters, including the empty one."""
    text, start = col("_text"), col("_start")
    max_length = least(length(text) - start + 1, lit(NGRAM_LENGTH))
    return (
        symbols.withColumn("_text", fold_case(col("symbol")))
        .withColumn("_start", explode(sequence(lit(1), greatest(length(text), lit(1)))))
        .withColumn("_length", explode(sequence(lit(0), max_length)))
        .withColumn("gram", text.substr(start, col("_length")))
        .filter(position("gram", text) == start)
        .select(*symbols.columns, "gram")
    )


def _matches_term(place: _MatchMode, ignore_case: bool = False) -> Column:
    """Return whether a candidate's outline matches the term under the given match mode.

    LIKE compiles a pattern for every row, so terms without wildcards use a plain string predicate.
    """
    normalize_case = lower if ignore_case else col
    pattern = concat(
        lit(place.before),
        "lower_pattern" if ignore_case else "pattern",
        lit(place.after),
    )
    plain_match = place.plain_test(normalize_case("outline"), normalize_case("term"))
    return when(col("is_plain"), plain_match).otherwise(
        like(normalize_case("outline"), pattern)
    )
