"""A small synthetic test dataset with deliberately corrupted values throughout.

The data is skewed: one symbol and one company account for a third of the rows. It also includes
duplicate timestamps and rows, fractional seconds, times in the daylight saving time gap, one mistyped
year, and IDs that use all 64 bits.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import date, datetime, time, timedelta
from pathlib import Path
from random import Random

import pandas as pd

from tests.support import INF, NAN, append_input_file, serialize_snapshot

HOT_SYMBOL, HOT_COMPANY = "1rPHOT", 1

SYMBOLS = (
    *(
        "1rPA",
        "1rPa",
        "1rPAB",
        "1rPA ",
        "1rAB",
        "1raB",
        "FF11_C",
        "FF11xC",
        "1rP%",
        "1rP\\",
        "1rPÉ",
    ),
    *("1rPD\n", "1rPLONGSYMBOL", "", None),
)
NAMES = (
    "ACME",
    "Acme",
    " ACME ",
    "L'ÉTÉ, SA",
    "l'été, sa",
    'SAY "HI"\\',
    "TWO\nLINES",
    "3%",
    " ",
    "",
    None,
)
VALID_PRICES = (
    "7.5",
    "7.500(c)",
    "8",
    "6.25 (s)",
    "1 002.5",
    ".5",
    "9.",
    "+2e1",
    "3.1(x",
)
INVALID_PRICES = (
    "0",
    "-0.0",
    "-6.4",
    "nan",
    "NaN",
    "inf",
    "47,25",
    "64d",
    "1e60",
    "7\n",
    "\xa07",
    "",
    None,
)
VOLUMES = (1, 2, 5, 100, 100, 2**33, 0, 0, -3, None)
FEEDS = ("compA", "compB", "peapme", "peapme", "amsterdam", "other")
MARKETS = {6: "amsterdam", 10: "bruxelle", 11: "paris", 300: "far"}
COMPANY_IDS = (HOT_COMPANY, 2, 3, 5, 8, 13, 21, 34, 2**15, 2**40)

QUOTE_DAYS = (
    date(202, 3, 4),
    date(2019, 12, 31),
    *(date(2020, 3, day) for day in range(20, 32)),
)
BAR_DAYS = tuple(date(2019, 12, 21) + timedelta(days=3 * step) for step in range(34))
TIMES_OF_DAY = (
    *(
        time(0),
        time(2, 30),
        time(3, 10),
        time(9),
        time(9, 10),
        time(9, 25),
        time(9, 55),
    ),
    *(time(10, 5), time(10, 5, 0, 500_000), time(10, 20, 1), time(23, 59, 59)),
)


def write_edge_case_data(data_dir: Path, seed: int = 0) -> None:
    """Write the input tables, splitting the larger ones across multiple files."""
    rng = Random(seed)
    files = list(_generate_snapshot_files(rng))
    tables = {
        "raw_quotes": generate_edge_case_quotes(rng, 2500),
        "markets": [
            {"id": mid, "name": "SAME", "alias": alias}
            for mid, alias in MARKETS.items()
        ],
        "companies": list(_companies(rng)),
        "stocks": _with_duplicates(rng, list(_generate_ticks(rng))),
        "daystocks": _with_duplicates(rng, list(_bars(rng))),
        "chart_requests": list(_generate_requests(rng)),
        "search_terms": list(_generate_searches(rng)),
        "snapshot_files": files,
        "frame_files": [
            {"path": file["path"], "content": _random_frame_content(rng)}
            for file in files[:40]
        ],
        "console_queries": [
            {"query_id": -1, "sql_text": "FROM stocks"},
            {"query_id": 2**60},
        ],
        "file_done": [
            {"name": "2020/gone"},
            *({"name": f["path"]} for f in files if rng.random() < 0.6),
        ],
    }
    extensions = (".bz2", ".BZ2", ".gz", ".tar.bz2", ".zip", "")
    tables["mixed_files"] = [
        file | {"path": file["path"] + rng.choice(extensions)}
        for file in tables["frame_files"]
    ]
    for name, records in tables.items():
        n_files = 3 if len(records) > 50 else 1
        for part in range(n_files):
            append_input_file(data_dir, name, records[part::n_files])


def generate_edge_case_quotes(
    rng: Random, count: int, days: tuple[date, ...] = QUOTE_DAYS
) -> list[dict]:
    """Generate raw quotes with unique ``seq`` values that can be large or negative."""
    quotes = []
    for seq in rng.sample(range(-(2**61), 2**61), count):
        symbol = _random_symbol(rng)
        ts = _random_timestamp(rng, days)
        quotes.append(
            {
                "seq": seq,
                "feed": rng.choice(FEEDS),
                "ts": ts,
                "arrived_at": ts + timedelta(hours=rng.choice((0, 0, 0, 1, 30, -1))),
                "index_symbol": symbol if rng.random() < 0.9 else _random_symbol(rng),
                "symbol": symbol,
                "name": _name(rng, symbol),
                "last_raw": rng.choice(
                    VALID_PRICES if rng.random() < 0.8 else INVALID_PRICES
                ),
                "volume": rng.choice(VOLUMES),
            }
        )
    return quotes


def _random_symbol(rng: Random) -> str | None:
    return HOT_SYMBOL if rng.random() < 1 / 3 else rng.choice((*SYMBOLS, "NAMELESS"))


def _name(rng: Random, symbol: str | None) -> str | None:
    if symbol == "NAMELESS":
        return None
    return (
        rng.choice(NAMES)
        if rng.random() < 0.2 and symbol != "1rAB"
        else f"{symbol} SA".upper()
    )


def _random_cid(rng: Random) -> int | None:
    return (
        HOT_COMPANY
        if rng.random() < 1 / 3
        else rng.choice((*COMPANY_IDS, 0, 999, None))
    )


def _random_timestamp(rng: Random, days: tuple[date, ...]) -> datetime:
    return datetime.combine(rng.choice(days), rng.choice(TIMES_OF_DAY))


def _random_price(rng: Random) -> float | None:
    return (
        rng.uniform(6, 9)
        if rng.random() < 0.93
        else rng.choice((None, NAN, INF, -INF, 0, -1))
    )


def _with_duplicates(rng: Random, records: list[dict]) -> list[dict]:
    return records + rng.choices(records, k=len(records) // 10)


def _companies(rng: Random) -> Iterator[dict]:
    symbols = (
        HOT_SYMBOL,
        "1rPA",
        "1rPA",
        "1rPa",
        "1rAB",
        "FF11_C",
        None,
        None,
        "",
        "1rPD\n",
    )
    extra_companies = enumerate(("1rP%", "1rP\\", "1rPé", "X1rPLONGSYMBOLS"), 100)
    market_ids = (11, 11, 11, 6, 6, 10, 300, 11, None, 77)
    for i, (cid, symbol) in enumerate(
        [*zip(COMPANY_IDS, symbols, strict=True), *extra_companies]
    ):
        yield {
            "id": cid,
            "name": NAMES[i % len(NAMES)] if i != 1 else NAMES[0],
            "mid": market_ids[i % len(market_ids)],
            "symbol": symbol,
            "isin": rng.choice(("XX0000000000", None)),
            "pea": (True, False, None)[i % 3],
            "sector": rng.choice((1, None)),
        }


def _generate_ticks(rng: Random) -> Iterator[dict]:
    days = (*BAR_DAYS[2:6], *BAR_DAYS[-3:], date(2020, 3, 30))
    for _ in range(600):
        ts = _random_timestamp(rng, days)
        volume = rng.choice(VOLUMES)
        yield {
            "date": ts,
            "cid": _random_cid(rng),
            "value": _random_price(rng),
            "volume": volume,
        }


def _bars(rng: Random) -> Iterator[dict]:
    for _ in range(1100):
        bar = {
            "date": rng.choice(BAR_DAYS),
            "cid": _random_cid(rng),
            "volume": rng.choice(VOLUMES),
        }
        is_flat = bar["cid"] == 3
        yield bar | {
            name: 7.1 if is_flat else _random_price(rng)
            for name in ("open", "close", "high", "low")
        }


def _generate_requests(rng: Random) -> Iterator[dict]:
    aliases = (*MARKETS.values(), "PARIS", None)
    for request_id in range(40):
        yield {
            "request_id": request_id,
            "chart_style": rng.choice(
                ("Chandelier", "Chandelier", "chandelier", "Ligne", None)
            ),
            "company_names": rng.choice(
                (None, [], ["ACME"], *[rng.choices(NAMES, k=4)] * 3)
            ),
            "market_aliases": rng.choice((None, [], [None], rng.choices(aliases, k=4))),
            "start_date": rng.choice((None, *BAR_DAYS[:20:5])),
            "end_date": rng.choice((None, *BAR_DAYS[12::5])),
        }


def _generate_searches(rng: Random) -> Iterator[dict]:
    substrings = ("pa", "PA", "1rP", "A", "longsymbol", "é")
    like_patterns = ("%", "_", "____", "1r%B", "1rP\\%", "\\\\", "\\A", "_\n")
    for search_id, term in enumerate(
        (*SYMBOLS, *substrings, *like_patterns, *[HOT_SYMBOL] * 12) * 2
    ):
        yield {
            "search_id": search_id,
            "term": term,
            "getmax": rng.choice((None, 0, 1, 2, 3, 4, 100)),
        }


def _generate_snapshot_files(rng: Random) -> Iterator[dict]:
    edge_case_paths = (
        *(
            "2018/{feed} {ts}.{n}",
            "2020/deep/{feed} {ts}.{n}",
            "2021/{feed}  {ts} .{n}",
            "{feed} {ts}.{n}",
        ),
        *(
            "2020/{feed} 2020-02-31 09:00:00.{n}",
            "2020/{feed} 2020-03-20 24:00:00.{n}",
            "2020/{feed}.{n}",
        ),
    )
    edge_case_contents = (
        None,
        "",
        " ",
        "[]",
        "{}",
        "[1]",
        "[null]",
        "[[]]",
        '[{"name": "A"}',
        "[{}] x",
        "<html>",
    )
    for file_index in range(150):
        ts = _random_timestamp(rng, QUOTE_DAYS[:3] + QUOTE_DAYS[-3:]).replace(
            microsecond=0
        )
        feed = rng.choice(FEEDS)
        path_template = (
            rng.choice(edge_case_paths)
            if rng.random() < 0.15
            else "2020/{feed} {ts}.{n}"
        )
        content = json.dumps(
            [_random_snapshot_row(rng) for _ in range(rng.randint(1, 6))],
            ensure_ascii=False,
        )
        yield {
            "path": path_template.format(feed=feed, ts=ts, n=f"{file_index:06}.json"),
            "arrived_at": ts,
            "content": (
                rng.choice(edge_case_contents) if rng.random() < 0.2 else content
            ),
        }


def _random_frame_content(rng: Random) -> bytes | None:
    valid = serialize_snapshot(
        pd.DataFrame([_random_snapshot_row(rng) for _ in range(rng.randint(0, 6))])
    )
    return rng.choice(
        (valid, valid, valid, valid[:-1], serialize_snapshot([]), b"", None)
    )


def _random_snapshot_row(rng: Random) -> dict:
    symbol = _random_symbol(rng)
    fields = {
        "index": symbol,
        "symbol": symbol,
        "name": _name(rng, symbol),
        "last": rng.choice((7, 7.25, 1e60, *VALID_PRICES, *INVALID_PRICES[::3])),
        "volume": rng.choice((*VOLUMES, "12", 1.5, 2.0, 2**63, True)),
        "Extra": rng.choice(([1], None)),
    }
    return dict(rng.sample(list(fields.items()), rng.choice((6, 6, 6, 5, 3))))
