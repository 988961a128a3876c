"""Tests for the GRU network and language model scoring, using synthetic texts."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from tapeloom.llm.gru import GruNetwork
from tapeloom.llm.jobs import language_model_scores
from tapeloom.llm.jobs_sql import UNIGRAM_SCORES_SQL
from tapeloom.llm.language_model import (
    TrainingConfig,
    score_documents,
    train_language_model,
)
from tests.llm.support import assert_matches_corpus_sql, make_docs, words_of
from tests.support import assert_same_rows, rows, values

END = 2


@pytest.fixture
def network():
    frequencies = 1 / np.arange(1, 21)
    return GruNetwork(frequencies / frequencies.sum(), END, n_units=4)


@pytest.fixture
def weights(network):
    return np.random.default_rng(0).normal(size=network.initial_weights().shape)


def predict_stepwise(network, flat_weights, stream):
    """Yield the predicted distribution over all symbols at each position, given the preceding symbols."""
    w, previous = network.views(flat_weights), END
    for symbol in stream:
        if previous == END:
            state = np.zeros(network.n_units)
        input_proj = (w.input @ w.embedding[previous] + w.input_bias[:, 0]).reshape(
            3, -1
        )
        hidden_proj = (w.recurrent @ state).reshape(3, -1)
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_exp = np.exp(w.class_output @ state + w.class_bias[:, 0])
        symbol_exp = np.exp(w.symbol_output @ state + w.symbol_bias[:, 0])
        yield symbol_exp * (
            class_exp / class_exp.sum() / np.bincount(network.classes, symbol_exp)
        )[network.classes]
        previous = symbol


def test_backpropagation_matches_finite_differences(network, weights):
    rng = np.random.default_rng(1)
    window = *rng.integers(0, 20, (2, 9, 3)), rng.normal(size=(4, 3))
    window[0][4, 1] = END

    def central_difference(delta):
        return (
            network.gradient(weights + delta, *window)[0]
            - network.gradient(weights - delta, *window)[0]
        ) / 2e-6

    numerical_gradient = [
        central_difference(delta) for delta in 1e-6 * np.eye(len(weights))
    ]
    assert network.gradient(weights, *window)[1] == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_hidden_state_spans_whole_documents_regardless_of_batching(network, weights):
    rng = np.random.default_rng(2)
    stream = np.concatenate(
        [np.append(rng.integers(3, 20, n), END) for n in [0, 9000, 0, *range(60)]]
    )
    expected = np.array(list(predict_stepwise(network, weights / 2, stream)))

    assert expected.sum(axis=1) == pytest.approx(1)
    assert network.log_probabilities(weights / 2, stream) == pytest.approx(
        np.log(expected[range(len(stream)), stream])
    )


def test_model_learns_long_range_dependencies(spark):
    rng = Random(0)
    texts = [
        f"open{n} the same words close{n}" for n in rng.choices(range(4), k=12_000)
    ]
    model = train_language_model(make_docs(spark, enumerate(texts)))

    scored_df = score_documents(
        make_docs(spark, enumerate(f"open1 the same words close{n}" for n in (1, 2))),
        model,
    )

    match_score, mismatch_score = values(scored_df, "score", "doc_id")
    assert match_score > math.log10(1 / 4) - 0.3 and mismatch_score < match_score - 1


def test_broadcast_and_joined_counts_are_exact_for_edge_cases(spark):
    rng = Random(0)
    texts = [
        " ".join(f"W{int(rng.paretovariate(0.5))}" for _ in range(n))
        for n in [20_000, *range(60)]
    ]
    train_records = [*enumerate(texts), (7, texts[7]), (None, "É é"), (90, None)]
    eval_records = [*train_records, (91, "never seen w1"), (None, " ")]
    counts = Counter(
        token for _, text in train_records for token in [*words_of(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    model = train_language_model(
        make_docs(spark, train_records), TrainingConfig(n_symbols=8, n_counts_sent=30)
    )
    actual = rows(score_documents(make_docs(spark, eval_records), model))

    def expected_row(doc_id, text):
        token_counts = [counts[token] for token in [*words_of(text), None]]
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((count + 0.5) / smoothed_total) for count in token_counts),
        )

    assert model.n_tokens == counts.total()
    assert_same_rows(
        [row[:4] for row in actual], [expected_row(*record) for record in eval_records]
    )
    assert all(2 * base_score - 1 < score < 0 for *_, base_score, score in actual)


def test_empty_training_set_treats_all_tokens_as_unknown(spark):
    model = train_language_model(make_docs(spark, []))
    assert rows(score_documents(make_docs(spark, [(1, "a b")]), model)) == [
        pytest.approx((1, 3, 0, 0, 0), abs=1e-6)
    ]
    assert score_documents(make_docs(spark, []), model).isEmpty()


def test_job_matches_reference_sql_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample_dir
):
    scored_df = language_model_scores(spark, sample_dir)
    assert_matches_corpus_sql(scored_df, UNIGRAM_SCORES_SQL, sample_dir)
    assert (
        scored_df.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
        > 0.15
    )
