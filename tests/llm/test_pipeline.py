"""Tests for the corpus pipeline. The documents, toxic terms and benchmark item are synthetic."""

from collections import Counter
from random import Random

import corpus_pipeline
from tapeloom.llm.frames import checkpoint_step
from tapeloom.llm.tables import SCHEMAS, read_corpus
from tapeloom.runtime import create_local_df
from tests.llm.support import (
    assert_clashing_columns_preserved,
    apply_random_edits,
    random_words,
    with_clashing_columns,
)
from tests.support import rows


def write_corpus(spark, corpus_dir, **tables):
    for name, records in tables.items():
        create_local_df(spark, records, SCHEMAS[name]).coalesce(2).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )


def test_each_stage_removes_only_expected_rows_and_handles_edge_cases(spark, tmp_path):
    rng = Random(0)
    texts = {n: random_words(rng, 100) for n in range(120)}
    item = random_words(rng, 20)
    texts |= {n: texts[n] + ["grobnik"] for n in range(20)}
    texts |= {
        120: texts[50],
        121: apply_random_edits(rng, texts[50], 1),
        122: item + random_words(rng, 50_000),
    }
    documents = [
        (n, " ".join(words), None, rng.choice(("a", "b", None)), None)
        for n, words in texts.items()
    ]
    documents += [
        (200, None, None, None, None),
        (201, "", "en", "a", 0),
        (None, "no id", None, "a", 5),
        documents[60],
    ]
    labels = [(n, None, int(n < 20)) for n in range(5, 100)]
    write_corpus(
        spark,
        tmp_path,
        documents=documents,
        labels=labels,
        benchmark=[(1, " ".join(item))],
    )
    docs = with_clashing_columns(read_corpus(spark, str(tmp_path), "documents"))

    outputs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(checkpoint_step(stage(spark, outputs[-1], str(tmp_path))))

    raw, non_toxic, deduplicated, decontaminated, mixed, sharded = (
        Counter(n for (n,) in rows(df, "doc_id")) for df in outputs
    )
    assert raw - non_toxic == Counter(range(20))
    assert non_toxic - deduplicated == Counter([60, 120, 121])
    assert deduplicated - decontaminated == Counter([122])
    assert (
        set(mixed) <= set(decontaminated)
        and max(mixed.values()) == 2
        and abs(mixed.total() - 1.5 * decontaminated.total()) < 6
    )
    assert sharded == mixed and outputs[-1].select("shard").distinct().count() == 16
    assert [df.dtypes for df in outputs[1:-1]] == [docs.dtypes] * 4
    assert_clashing_columns_preserved(outputs[-1])


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    write_corpus(spark, tmp_path, documents=[], labels=[], benchmark=[])
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]
