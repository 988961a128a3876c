"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

See Wang and Manning, "Baselines and Bigrams" (2012). Each feature indicates the presence of a hashed
n-gram in the lowercased text, so its contribution is independent of text length. Features are scaled by
their log-count ratio (how much more likely the n-gram is in toxic texts), so features with strong naive
Bayes evidence are regularized less.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, log, xxhash64

from tapeloom.llm.arrays import (
    lengths_to_offsets,
    distinct,
    from_list_array,
    parent_indices,
    to_list_array,
)
from tapeloom.llm.frames import checkpoint_step
from tapeloom.llm.words import rebatch_by_text_size, chunk_slices
from tapeloom.storage.scratch import scratch_scope

_HASH_BITS = 22
# The 32-bit golden ratio constant and a multiplier from the MurmurHash3 finalizer.
_ROLL = np.uint32(0x9E3779B1)
_SPREAD = np.uint32(0x85EBCA6B)

_SMOOTHING = 4.0
_MIN_LOG_RATIO = 1.0
_MIN_CHI_SQUARE = 4.0
_L1_PENALTY, _L2_PENALTY = 0.3, 0.1
_N_STEPS = 400


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: n-gram lengths, hashed n-gram features, their log-odds weights, and the bias."""

    lengths: Sequence[int]
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the whole text is toxic. Null and empty texts are scored on the bias alone."""

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            feature_lookup = _build_feature_lookup(self.features)
            for texts in batches:
                log_odds = np.full(len(texts), self.bias)
                for chunk in chunk_slices(texts):
                    rows, features = _extract_ngrams(
                        texts[chunk], self.lengths, feature_lookup
                    )
                    log_odds[chunk] += np.bincount(
                        rows,
                        self.weights[feature_lookup[features] - 1],
                        len(texts[chunk]),
                    )
                yield pa.array(_sigmoid(log_odds))

        return toxicity(text)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    ngram_lengths: Sequence[int] = (4, 5, 6),
    max_examples: int = 30_000,
    max_features: int = 2**15,
    max_nonzeros: int = 1_000_000,
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``label_col`` value of 0 or 1 in ``labels``.

    To bound the cost, training samples the ``max_examples`` labels with the lowest id hashes. It uses the
    ``max_features`` most discriminative n-grams, or fewer if the feature matrix would exceed ``max_nonzeros``
    nonzero entries. Examples are deduplicated by text and label. Null ids and other label values are
    ignored. With no training examples, every text scores near 0.
    """
    sampled_labels = (
        labels.filter(col(label_col).isin(0, 1) & col("doc_id").isNotNull())
        .select("doc_id", col(label_col).cast("int").alias("label"))
        .orderBy(xxhash64("doc_id"), "label")
        .limit(max_examples)
    )
    with scratch_scope(docs.sparkSession):
        labeled_docs = docs.select("doc_id", "text").join(
            broadcast(sampled_labels), "doc_id"
        )
        examples = checkpoint_step(labeled_docs.select("text", "label").distinct())
        top_features = _select_top_features(
            _count_ngrams(examples, ngram_lengths), max_features
        )
        top_features = top_features.filter(
            np.cumsum(top_features["n_texts"].to_numpy()) <= max_nonzeros
        )
        features = top_features["feature"].to_numpy()
        ratios = top_features["ratio"].to_numpy()
        matrix = _build_presence_matrix(examples, ngram_lengths, features)
    columns, offsets = from_list_array(matrix["columns"])
    weights, bias = _fit_logistic_regression(
        parent_indices(offsets), columns.to_numpy(), ratios, matrix["label"].to_numpy()
    )
    return ToxicityModel(
        tuple(ngram_lengths),
        features[weights != 0],
        (weights * ratios)[weights != 0],
        bias,
    )


def _extract_ngrams(
    texts: pa.Array,
    ngram_lengths: Sequence[int],
    feature_lookup: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (row, n-gram hash) pairs sorted by row, restricted to ``feature_lookup`` if given."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string()).fill_null("")), "", " "
    )
    code_points = np.frombuffer(
        "".join(padded.to_pylist()).encode("utf-32-le"), np.uint32
    )
    code_points = np.maximum(code_points, ord(" "))
    ends = np.cumsum(pc.utf8_length(padded).to_numpy(), dtype=np.int64)
    packed_pairs = []
    rolling_hash = np.zeros(len(code_points) + 1, np.uint32)
    for length in range(1, max(ngram_lengths) + 1):
        rolling_hash = rolling_hash[:-1] * _ROLL + code_points[length - 1 :]
        if length in ngram_lengths:
            features = (rolling_hash * _SPREAD) >> (32 - _HASH_BITS)
            starts = (
                np.arange(len(features))
                if feature_lookup is None
                else np.flatnonzero(feature_lookup.take(features) > 0)
            )
            rows = np.searchsorted(ends, starts, "right")
            packed_pairs.append(
                (rows << _HASH_BITS | features[starts])[starts + length <= ends[rows]]
            )
    unique_pairs = distinct(np.concatenate(packed_pairs))
    return unique_pairs >> _HASH_BITS, unique_pairs % 2**_HASH_BITS


def _build_feature_lookup(features: np.ndarray) -> np.ndarray:
    """Build a lookup table from each hash to its 1-based index in ``features``, or 0 if absent."""
    feature_lookup = np.zeros(2**_HASH_BITS, np.min_scalar_type(len(features)))
    feature_lookup[features] = np.arange(1, len(features) + 1)
    return feature_lookup


def _count_ngrams(examples: DataFrame, ngram_lengths: Sequence[int]) -> DataFrame:
    """Count the ``clean`` and ``toxic`` examples containing each ``feature``, dropping features seen only once."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2**_HASH_BITS), np.int32)
        for batch in rebatch_by_text_size(batches):
            rows, features = _extract_ngrams(batch["text"], ngram_lengths)
            np.add.at(
                counts.ravel(),
                batch["label"].to_numpy()[rows] << _HASH_BITS | features,
                np.int32(1),
            )
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {"feature": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
        )

    return checkpoint_step(
        examples.mapInArrow(count_partition, "feature bigint, clean int, toxic int")
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .filter(col("clean") + col("toxic") > 1)
    )


def _select_top_features(counts: DataFrame, max_features: int) -> pa.Table:
    """Return the top features in descending chi-square order, with their log-count ratios."""
    clean, toxic = col("clean"), col("toxic")
    total_clean, total_toxic = (
        (total or 0) + 1 for total in counts.agg(F.sum(clean), F.sum(toxic)).first()
    )
    toxic_share = total_toxic / (total_toxic + total_clean)
    ratio = log(
        (toxic / toxic_share + _SMOOTHING) / (clean / (1 - toxic_share) + _SMOOTHING)
    )
    chi_square = (
        (toxic - toxic_share * (clean + toxic)) ** 2
        / (clean + toxic + _SMOOTHING)
        / toxic_share
        / (1 - toxic_share)
    )
    return (
        counts.filter(
            (F.abs(ratio) >= _MIN_LOG_RATIO) & (chi_square >= _MIN_CHI_SQUARE)
        )
        .orderBy(chi_square.desc(), "feature")
        .limit(max_features)
        .select("feature", ratio.alias("ratio"), (clean + toxic).alias("n_texts"))
        .toArrow()
    )


def _build_presence_matrix(
    examples: DataFrame, ngram_lengths: Sequence[int], features: np.ndarray
) -> pa.Table:
    """Return each example's ``label`` and feature indices (``columns``), in a deterministic row order."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_lookup = _build_feature_lookup(features)
        for batch in rebatch_by_text_size(batches):
            rows, hashes = _extract_ngrams(batch["text"], ngram_lengths, feature_lookup)
            offsets = lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
            columns = to_list_array(
                feature_lookup[hashes].astype(np.int64) - 1, offsets
            )
            yield batch.drop_columns("text").append_column("columns", columns)

    keyed = examples.select("text", "label", xxhash64("text", "label").alias("order"))
    return (
        keyed.mapInArrow(vectorize, "label int, order bigint, columns array<bigint>")
        .toArrow()
        .sort_by("order")
    )


def _fit_logistic_regression(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit an elastic-net logistic regression using accelerated proximal gradient descent.

    ``rows`` and ``columns`` index the nonzero entries, and ``values`` holds one value shared by all entries
    of each column. Per-weight step sizes are derived from a curvature bound, so they need no tuning.
    """
    n_rows, n_columns = len(labels), len(values)
    row_norms = np.bincount(rows, np.abs(values)[columns], n_rows) + 1
    step_sizes = 1 / (
        np.abs(values) * np.bincount(columns, row_norms[rows], n_columns) / 4
        + _L2_PENALTY
    )
    bias_step_size = 4 / (row_norms.sum() + 1)
    weights = lookahead = np.zeros(n_columns)
    bias = bias_lookahead = float(
        np.log((labels.sum() + 0.001) / (n_rows - labels.sum() + 1))
    )
    for step in range(_N_STEPS):
        errors = (
            _sigmoid(
                np.bincount(rows, (lookahead * values)[columns], n_rows)
                + bias_lookahead
            )
            - labels
        )
        new_weights = lookahead - step_sizes * (
            values * np.bincount(columns, errors[rows], n_columns)
            + _L2_PENALTY * lookahead
        )
        new_weights = np.sign(new_weights) * np.maximum(
            np.abs(new_weights) - step_sizes * _L1_PENALTY, 0
        )
        new_bias = bias_lookahead - bias_step_size * errors.sum()
        momentum = step / (step + 3)
        lookahead = new_weights + momentum * (new_weights - weights)
        bias_lookahead = new_bias + momentum * (new_bias - bias)
        weights, bias = new_weights, new_bias
    return weights, float(bias)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
