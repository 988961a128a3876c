"""Tests for mixing sources to target weights."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tapeloom.llm.jobs import source_mix, word_count
from tapeloom.llm.jobs_sql import SOURCE_TARGETS_SQL
from tapeloom.llm.mixing import MixConfig, mix_sources, with_copy_counts
from tapeloom.runtime import create_local_df
from tapeloom.session import changed_settings
from tests.llm.support import (
    assert_matches_corpus_sql,
    assert_no_python_udfs,
    assert_clashing_columns_preserved,
    with_clashing_columns,
)
from tests.support import LARGE_SCALE_CONF, rows


def make_sized_docs(spark, records):
    return create_local_df(spark, records, "doc_id bigint, source string, n bigint")


def test_redistributes_budget_of_exhausted_sources(spark):
    # With sources sorted by code point, the weights are 5, 2, 1, 5, 2. A budget of 1,800 exhausts all but "a" and "b".
    sizes = {"Z": 50, "a": 500, "b": 600, "é": 0, None: 50}
    docs = make_sized_docs(
        spark, [(n, *source) for n, source in enumerate(sizes.items())]
    )

    copy_counts_df = with_copy_counts(
        docs, col("n"), MixConfig((5, 2, 1), [1.5, 1.0, 9.0, 0.0], max_epochs=2)
    )

    assert {
        source: targets for source, targets in rows(copy_counts_df, "source", "targets")
    } == {
        "Z": [100, 100, 100, 0],
        "a": [1000, pytest.approx(2000 / 3), 1000, 0],
        "b": [600, pytest.approx(1000 / 3), 1200, 0],
        "é": [0, 0, 0, 0],
        None: [100, 100, 100, 0],
    }
    assert_no_python_udfs(copy_counts_df)


def test_mixes_meet_targets_are_nested_and_are_independent_of_partitioning(spark):
    rng = Random(0)
    sources = ("hot", "hot", "b", "c", None)
    sizes = (None, -3, 1, 4, 9)
    records = [(n, rng.choice(sources), rng.choice(sizes)) for n in range(9000)]
    config = MixConfig(
        {"hot": 3, "b": 2, None: 1}, budgets=[0.01, 0.4, 1.3], max_epochs=2.5
    )
    columns = "doc_id", "source", "n", "targets", "copies"

    actual = rows(
        with_copy_counts(make_sized_docs(spark, records), col("n"), config), *columns
    )
    with changed_settings(spark, LARGE_SCALE_CONF):
        reversed_docs = with_clashing_columns(make_sized_docs(spark, records[::-1]))
        rerun_df = with_copy_counts(reversed_docs, col("n"), config)
        assert rows(rerun_df, *columns) == actual
        assert_clashing_columns_preserved(rerun_df)

    sampled_sizes = Counter()
    for _, source, size, targets, copies in actual:
        assert copies == sorted(copies) and copies[-1] <= (0 if source == "c" else 3)
        for target, count in zip(targets, copies, strict=True):
            sampled_sizes[source, target] += count * max(size or 0, 0)
    assert all(abs(size - target) <= 4.5 for (_, target), size in sampled_sizes.items())


def test_mix_sources_upsamples_edge_case_rows_unchanged(spark):
    records = [(1, "a", "x y"), (1, "a", "x y"), (None, "a", "z " * 10**5)]
    records += [(2, "a", None), (3, None, ""), (4, "b", "x")]
    docs = with_clashing_columns(
        create_local_df(spark, records, "doc_id bigint, source string, text string")
    )
    docs = docs.withColumn("copies", lit("own"))
    config = MixConfig({"a": 1, None: 1}, [9.0], max_epochs=2)

    mixed_df = mix_sources(docs, word_count(), config)

    assert mixed_df.columns == docs.columns
    assert rows(mixed_df) == rows(docs.union(docs).filter("source = 'a'"))
    assert mix_sources(docs.limit(0), word_count(), MixConfig((1,))).isEmpty()


def test_job_matches_reference_sql_and_meets_targets_within_tolerance(
    spark, sample_dir
):
    mixed_df = source_mix(spark, sample_dir)
    aggregations = F.sum("taken").alias("taken"), F.max("size").alias("top")
    source_totals_df = mixed_df.groupBy("source", "source_size", "target").agg(
        *aggregations
    )

    assert_matches_corpus_sql(source_totals_df, SOURCE_TARGETS_SQL, sample_dir)
    assert source_totals_df.filter("abs(taken - target) > top / 2").isEmpty()
    assert mixed_df.filter("taken NOT IN (0, size, 2 * size)").isEmpty()
