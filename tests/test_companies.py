"""Tests for the company dimension, name history and symbol linking."""

from itertools import pairwise
from random import Random

from tapeloom.loading.facts import upsert_listings
from tapeloom.operators.companies import (
    get_latest_listings,
    get_listings_by_feed_priority,
    merge_listings,
    with_company_id,
)
from tapeloom.operators.components import find_connected_components
from tapeloom.operators.names import group_linked_symbols, name_periods
from tapeloom.runtime import create_local_df
from tests.support import at, make_companies, quote, make_quotes, rows, table, values


def test_market_id_is_derived_from_exact_symbol_prefix(spark):
    expected_market_ids = {
        "FF11_X": 10,
        "FF11xX": 11,
        "1rAX": 6,
        "1raX": 11,
        " 1rAX": 11,
        "": 11,
    }
    quotes_df = make_quotes(
        spark, *(quote("09:00", symbol) for symbol in expected_market_ids)
    )
    assert (
        dict(rows(get_latest_listings(quotes_df), "symbol", "mid"))
        == expected_market_ids
    )


def test_latest_and_feed_priority_listings_differ_on_renames_eligibility_and_midday_symbols(
    spark,
):
    quotes_df = make_quotes(
        spark,
        quote("1 09:00", "A", name="OLD", feed="amsterdam"),
        quote("2 09:00", "A", name="NEW", feed="peapme"),
        quote("2 12:00", "MIDDAY", feed="peapme"),
        quote("2 17:00", "A", name=None, feed="peapme"),
        quote("2 17:00", "NAMELESS", name=None),
        quote("2 17:00", None),
    )
    columns = ("symbol", "name", "pea")
    assert rows(get_latest_listings(quotes_df), *columns) == [
        ("A", "NEW", True),
        ("MIDDAY", "ACME", True),
    ]
    assert rows(get_listings_by_feed_priority(quotes_df), *columns) == [
        ("A", "OLD", False)
    ]


def test_merge_preserves_existing_ids_and_assigns_new_ids_after_max(spark):
    existing_companies = [
        {"id": 7, "symbol": "A", "name": "OLD", "mid": 3, "pea": True, "isin": "XX"},
        {"id": 2**40, "symbol": "A", "name": "OLDER"},
        {"id": 9, "symbol": None, "name": "UNQUOTED"},
    ]
    quotes_df = make_quotes(
        spark, quote("09:00", "C"), quote("09:00", "A", name="NEW"), quote("09:00", "B")
    )

    merged_df = merge_listings(
        table(spark, "companies", existing_companies), get_latest_listings(quotes_df)
    )

    assert rows(merged_df, "id", "symbol", "name", "mid", "pea", "isin") == [
        (7, "A", "NEW", 3, True, "XX"),
        (9, None, "UNQUOTED", None, None, None),
        (2**40, "A", "NEW", None, None, None),
        (2**40 + 1, "B", "ACME", 11, False, None),
        (2**40 + 2, "C", "ACME", 11, False, None),
    ]


def test_upsert_listings_is_idempotent(spark, warehouse):
    listings_df = get_latest_listings(
        make_quotes(spark, quote("09:00", "B"), quote("09:00", "A"))
    )
    first_result = rows(upsert_listings(warehouse, listings_df))
    assert rows(upsert_listings(warehouse, listings_df)) == first_result
    assert [row[:4] for row in first_result] == [
        (1, "ACME", 11, "A"),
        (2, "ACME", 11, "B"),
    ]


def test_duplicate_company_symbols_do_not_cause_join_fanout(spark):
    quotes_df = make_quotes(
        spark, quote("09:00", "A"), quote("09:00", "a"), quote("09:00", None)
    )
    joined_df = with_company_id(quotes_df, make_companies(spark, None, "A", "A"))
    assert values(joined_df, "cid", "seq") == [2, None, None]


def test_reverting_to_a_previous_name_starts_a_new_period(spark):
    history = {
        "1 09:00": "OLD",
        "2 09:00": " old ",
        "2 10:00": "NEW",
        "3 09:00": None,
        "4 09:00": "OLD",
    }
    superseded_quote = quote("1 09:00", name="TYPO")
    quotes_df = make_quotes(
        spark,
        superseded_quote,
        *(quote(time, name=name) for time, name in history.items())
    )

    assert rows(
        name_periods(quotes_df), "version", "name", "valid_from", "valid_to"
    ) == [
        (1, "OLD", at("1 09:00"), at("2 10:00")),
        (2, "NEW", at("2 10:00"), at("4 09:00")),
        (3, "OLD", at("4 09:00"), None),
    ]


def test_symbols_are_linked_by_shared_non_blank_names(spark):
    pairs = [
        ("C", "x"),
        ("B", " X"),
        ("B", "Y"),
        ("A", "y"),
        ("D", " "),
        ("E", " "),
        (None, "Y"),
    ]
    groups_df = group_linked_symbols(
        create_local_df(spark, pairs, "symbol string, name string")
    )
    assert rows(groups_df) == [
        ("A", "A", 3),
        ("B", "A", 3),
        ("C", "A", 3),
        ("D", "D", 1),
        ("E", "E", 1),
    ]


def test_finds_connected_components_in_long_chain_and_random_graph(spark):
    rng = Random(0)
    chain = rng.sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((rng.randrange(100, 300), rng.randrange(100, 300)) for _ in chain),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)

    roots_df = find_connected_components(
        create_local_df(spark, edges, "one int, other int")
    )

    assert dict(rows(roots_df)) == {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }
