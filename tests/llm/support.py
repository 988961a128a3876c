"""Helpers for building and checking small test corpora. All text is synthetic."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tapeloom.llm.tables import SCHEMAS
from tapeloom.runtime import create_local_df
from tests.support import assert_same_rows, get_physical_plan, rows

# Names that the operators use for their internal temporary columns.
CLASHING_COLUMNS = (
    "key",
    "_key",
    "_KEY_",
    "row",
    "_row",
    "size",
    "count",
    "label",
    "_rank",
    "_plan",
    "_group",
    "_number",
)
CLASHING_COLUMNS += (
    "_source",
    "_range",
    "_serial",
    "_fact_salt",
    "_leaks",
    "_found",
    "_rest",
    "_spans",
    "a.b",
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", (text or "").translate(_ASCII_LOWER))


def random_words(rng: Random, count: int) -> list[str]:
    return [f"w{rng.randrange(10**6)}" for _ in range(count)]


def apply_random_edits(rng: Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` random substitutions, deletions or insertions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            ([], random_words(rng, 1), [words[index], "extra"])
        )
    return words


def make_docs(
    spark: SparkSession, records: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame with a few partitions and extra columns that test for name collisions."""
    docs = create_local_df(spark, list(records), "doc_id bigint, text string")
    return with_clashing_columns(docs.coalesce(3))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("own") for name in CLASHING_COLUMNS})


def assert_clashing_columns_preserved(df: DataFrame) -> None:
    assert set(rows(df, *(f"`{name}`" for name in CLASHING_COLUMNS))) == {
        ("own",) * len(CLASHING_COLUMNS)
    }


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(df))


def assert_matches_corpus_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        assert_same_rows(rows(df, *expected.columns), expected.fetchall())
