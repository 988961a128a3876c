"""Tests for symbol search, including comparisons with a brute-force reference implementation."""

import re
from random import Random

import pytest

from tapeloom.operators import search
from tapeloom.operators.search import (
    search_by_substring,
    resolve_exactly,
    resolve_loosely,
)
from tests.support import make_companies, rows, table

SYMBOLS = (
    "1rPTOT",
    "1rPtot",
    "1rPAIR",
    "1rPAIRB",
    "FF11_X",
    "FF11YX",
    "TWICE",
    "TWICE",
    "END\\",
    None,
)


def make_searches(spark, terms, getmax=None):
    searches = (
        {"search_id": search_id, "term": term, "getmax": getmax}
        for search_id, term in enumerate(terms)
    )
    return table(spark, "search_terms", searches)


def matches_like_pattern(symbol, term, prefix_regex, suffix_regex):
    tokens = re.findall(r"(?s)\\?.", term)
    if tokens[-1:] == ["\\"]:
        return False
    pattern = "".join(
        {"%": ".*", "_": "."}.get(token, re.escape(token[-1])) for token in tokens
    )
    return (
        re.fullmatch(f"(?s){prefix_regex}{pattern}{suffix_regex}", symbol) is not None
    )


def evaluate_match_tiers(symbol, term):
    return (
        symbol == term,
        matches_like_pattern(symbol.lower(), term.lower(), "", ""),
        matches_like_pattern(symbol, term, "", ".*"),
        matches_like_pattern(symbol, term, ".*", ".*"),
        matches_like_pattern(symbol.lower(), term.lower(), ".*", ".*"),
    )


@pytest.fixture(scope="module")
def random_search():
    """Generate random symbols and terms from a small alphabet so that every match tier is common."""
    rng = Random(0)
    symbols = [
        "".join(rng.choices("aAbBÉΣ_%\\\n.", k=rng.randrange(10))) for _ in range(60)
    ]
    terms = [
        "".join(rng.choices("aAbBéσς__%%\\\n.", k=rng.randrange(6))) for _ in range(200)
    ]
    for symbol in symbols:
        terms += [
            symbol,
            symbol.swapcase(),
            symbol[1:],
            symbol[:-1],
            f"{symbol[:2]}_{symbol[3:]}",
        ]
    return symbols, terms


def test_loose_resolution_uses_first_matching_tier(spark):
    expected = {
        "1rPAIR": (1, 1, 3),
        "TWICE": (1, 2, 0),
        "END\\": (1, 1, 9),
        "1RPAIR": (2, 1, 3),
        "1rptot": (2, 2, 0),
        "ff11_x": (2, 2, 0),
        "ff11\\_x": (2, 1, 5),
        "1rPT": (3, 1, 1),
        "": (3, 9, 0),
        "tot": (4, 1, 2),
        "a%b": (5, 1, 4),
        "ND\\": (None, 0, 0),
        " 1rPAIR": (None, 0, 0),
        None: (None, 0, 0),
    }
    resolved_df = resolve_loosely(
        make_searches(spark, expected), make_companies(spark, *SYMBOLS)
    )
    assert {
        row[0]: row[1:]
        for row in rows(resolved_df, "term", "tier", "n_matches", "company_id")
    } == expected


def test_exact_resolution_treats_wildcards_as_literals(spark):
    expected = {
        "FF11_X": (1, 5),
        "TWICE": (2, 0),
        "%": (0, 0),
        "1rpair": (0, 0),
        None: (0, 0),
    }
    resolved_df = resolve_exactly(
        make_searches(spark, expected), make_companies(spark, *SYMBOLS)
    )
    assert {
        row[0]: row[1:] for row in rows(resolved_df, "term", "n_matches", "company_id")
    } == expected


def test_substring_search_returns_ids_only_when_match_count_is_below_limit(spark):
    searches = table(
        spark,
        "search_terms",
        ({"search_id": n, "term": "air", "getmax": n} for n in (2, 3)),
    )
    matches_df = search_by_substring(searches, make_companies(spark, *SYMBOLS))
    assert rows(matches_df, "getmax", "n_matches", "company_ids") == [
        (2, 2, []),
        (3, 2, [3, 4]),
    ]


def test_loose_resolution_matches_brute_force(spark, random_search):
    symbols, terms = random_search
    expected = []
    for search_id, term in enumerate(terms):
        hits_by_tier = zip(
            *(evaluate_match_tiers(symbol, term) for symbol in symbols), strict=True
        )
        tier, hits = next(
            ((tier, hits) for tier, hits in enumerate(hits_by_tier, 1) if any(hits)),
            (None, ()),
        )
        expected.append(
            (search_id, tier, sum(hits), hits.index(True) + 1 if sum(hits) == 1 else 0)
        )

    resolved_df = resolve_loosely(
        make_searches(spark, terms), make_companies(spark, *symbols)
    )

    assert {tier for _, tier, _, _ in expected} == {1, 2, 3, 4, 5, None}
    assert rows(resolved_df, "search_id", "tier", "n_matches", "company_id") == expected


def test_substring_search_matches_brute_force(spark, random_search):
    symbols, terms = random_search
    expected = []
    for search_id, term in enumerate(terms):
        ids = [
            cid
            for cid, symbol in enumerate(symbols, 1)
            if evaluate_match_tiers(symbol, term)[-1]
        ]
        expected.append((search_id, len(ids), ids if len(ids) < 8 else []))

    matches_df = search_by_substring(
        make_searches(spark, terms, getmax=8), make_companies(spark, *symbols)
    )

    assert rows(matches_df, "search_id", "n_matches", "company_ids") == expected


def test_wildcard_terms_with_common_prefix_avoid_cross_join(spark, monkeypatch):
    rng = Random(0)
    captured = []
    original_candidates = search._candidates
    symbols = [
        f"1rP{''.join(rng.choices('ABCDEFGHIJKLMNOPQRSTUVWXYZ', k=4))}"
        for _ in range(3000)
    ]
    terms = {
        prefix + "".join(rng.choices("_%", k=n % 7))
        for prefix in ("", "1rP")
        for n in range(200)
    }
    monkeypatch.setattr(
        search,
        "_candidates",
        lambda *dfs: captured.append(original_candidates(*dfs)) or captured[0],
    )

    resolved_df = resolve_loosely(
        make_searches(spark, terms), make_companies(spark, *symbols)
    )

    assert set(rows(resolved_df, "n_matches")) <= {(0,), (3000,)}
    assert captured[0].count() < len(terms) + len(symbols)
