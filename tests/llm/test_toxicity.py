"""Tests for the toxicity classifier. The texts and toxic terms are synthetic."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tapeloom.llm.jobs import toxicity_scores
from tapeloom.llm.tables import read_corpus
from tapeloom.llm.toxicity import train_toxicity
from tapeloom.runtime import create_local_df
from tests.llm.support import make_docs, with_clashing_columns
from tests.support import get_physical_plan, rows, values

WORDS = "the a we you they see make take house garden river stone light green early often".split()


def make_labels(spark, records):
    return with_clashing_columns(
        create_local_df(spark, list(records), "doc_id bigint, toxic int")
    )


def collect_scores(spark, model, *texts):
    return values(
        make_docs(spark, enumerate(texts)).withColumn("score", model.score()),
        "score",
        "doc_id",
    )


@pytest.fixture(scope="module")
def examples(spark):
    rng = Random(0)
    toxic_terms = [
        rng.choice(("grobnik", "Zörbag")) if n % 5 == 0 else "" for n in range(400)
    ]
    texts = [
        " ".join(rng.sample([*rng.choices(WORDS, k=20), term], 21))
        for term in toxic_terms
    ]
    labels = [
        *enumerate(map(int, map(bool, toxic_terms))),
        (0, 1),
        (None, 1),
        (400, 0),
        (401, None),
        (402, 7),
        (999, 1),
    ]
    docs = [
        *enumerate(texts),
        (0, texts[0]),
        (None, "river"),
        (400, None),
        (401, "stone"),
        (402, ""),
    ]
    return make_docs(spark, docs), make_labels(spark, labels)


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity(*examples)


def test_detects_toxic_term_variants_and_term_at_end_of_long_text(spark, model):
    long_text = "the green river " * 100_000
    assert (
        min(
            collect_scores(
                spark, model, "you GROBNIKS!", "ZÖRBAG", long_text + "grobnik"
            )
        )
        > 0.5
    )
    assert max(collect_scores(spark, model, "we see a stone", long_text)) < 0.1


def test_score_is_independent_of_other_rows(spark, model):
    null_score, empty_score, *fragment_scores = collect_scores(
        spark, model, None, "", *["gro", "bnik"] * 3
    )
    assert 0 < null_score == empty_score < 0.1
    assert fragment_scores[:2] == fragment_scores[2:4] == fragment_scores[4:]
    assert "Exchange" not in get_physical_plan(
        make_docs(spark, [(1, "a")]).select(model.score())
    )
    assert collect_scores(spark, model) == []


def test_training_sample_is_bounded_and_independent_of_partitioning(examples):
    docs, labels = examples
    baseline, repartitioned = (
        train_toxicity(df, labels, max_examples=90, max_features=9)
        for df in (docs, docs.repartition(5))
    )
    assert 0 < len(baseline.features) <= 9
    assert (baseline.features.tolist(), baseline.weights.tolist()) == (
        repartitioned.features.tolist(),
        repartitioned.weights.tolist(),
    )


@pytest.mark.parametrize(
    ("labels", "is_toxic"),
    [([], False), ([(1, 0), (2, 0)], False), ([(1, 1), (2, 1)], True)],
)
def test_trains_with_empty_or_single_class_labels(spark, examples, labels, is_toxic):
    [score] = collect_scores(
        spark, train_toxicity(examples[0], make_labels(spark, labels)), "the river"
    )
    assert (score > 0.9) if is_toxic else (score < 0.1)


def test_job_has_high_precision_and_recall_on_held_out_labels(spark, large_sample_dir):
    scored_df = toxicity_scores(spark, large_sample_dir).join(
        read_corpus(spark, large_sample_dir, "labels"), "doc_id"
    )
    predicted, toxic = np.array(
        rows(scored_df.filter(col("held_out")), "predicted", "toxic")
    ).T
    assert min(predicted[toxic == 1].mean(), toxic[predicted == 1].mean()) > 0.88
