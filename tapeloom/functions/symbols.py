"""Column expressions for ticker symbols, company names and company ids."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, trim, upper, when

# Market ids by symbol prefix (Brussels and Amsterdam). All other symbols default to Paris.
MARKET_BY_PREFIX = {"FF11_": 10, "1rA": 6}
DEFAULT_MARKET = 11

SYMBOL_PATTERN = "[A-Za-z0-9_.-]+"

# Sentinel id returned by symbol search, and stored by legacy loads, when there is no unique match.
UNKNOWN_COMPANY_ID = 0


def market_id_for_symbol(
    symbol: Column,
    market_by_prefix: Mapping[str, int] = MARKET_BY_PREFIX,
    default: int = DEFAULT_MARKET,
) -> Column:
    """Look up the market id from the symbol's case-sensitive prefix."""
    matches = [
        when(symbol.startswith(prefix), market_id)
        for prefix, market_id in market_by_prefix.items()
    ]
    return coalesce(*matches, lit(default)).cast("bigint")


def is_valid_symbol(symbol: Column, pattern: str = SYMBOL_PATTERN) -> Column:
    """Check whether the entire symbol, including any trailing newline, matches the pattern."""
    return symbol.rlike(rf"\A(?:{pattern})\z")


def normalize_name(name: Column) -> Column:
    """Trim and uppercase a name for comparison."""
    return upper(trim(name))


def is_known_company(cid: Column) -> Column:
    """Check that the company id is neither null nor 0, both of which mix facts from multiple listings."""
    return cid != UNKNOWN_COMPANY_ID
