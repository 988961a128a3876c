"""Score whole documents with a recurrent language model trained on the corpus itself.

The network has a separate symbol for each of the most frequent words. All other words share one
out-of-vocabulary symbol, whose probability is split among them by their exact counts. The model is
therefore a distribution over the same tokens as the unigram baseline, and their scores are comparable.

Training runs for a single epoch, in rounds. In each round, tasks train the same initial weights on their
own partitions, and Spark averages the results. Parameter averaging only works from a shared warm start,
so the first round uses at most about a million tokens, and each later round eight times as many.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from tapeloom.llm.arrays import (
    GOLDEN_GAMMA,
    SortedKeyIndex,
    lengths_to_offsets,
    run_offsets,
    to_list_array,
)
from tapeloom.llm.frames import checkpoint_result, checkpoint_step
from tapeloom.llm.gru import GruNetwork
from tapeloom.llm.words import HashLists, rebatch_by_text_size, split_words
from tapeloom.storage.scratch import scratch_scope

_EOS_TOKEN = GOLDEN_GAMMA
_PSEUDOCOUNT = 0.5
_TOKENS_PER_BATCH = 2**22
_TOKENS_PER_TRAINER = 2**20
_ROUND_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class TrainingConfig:
    """Network size, truncated backpropagation ``window`` (in steps), and learning ``rate``.

    Counts for up to ``n_counts_sent`` of the most frequent words are sent to every task; the rest are
    looked up with a join. This setting does not affect the scores.
    """

    n_symbols: int = 2048
    n_units: int = 16
    window: int = 16
    rate: float = 0.02
    n_counts_sent: int = 2**19

    def __post_init__(self) -> None:
        if not 2 <= self.n_symbols <= min(self.n_counts_sent, 2**16):
            raise ValueError(
                "there must be from 2 to 65,536 symbols, and a count sent for each"
            )


class _Vocabulary:
    """Lookup table of counts and symbols for frequent tokens. Index -1 represents all other tokens."""

    def __init__(
        self,
        frequent_tokens: pa.Table,
        n_texts: int,
        smoothed_total: float,
        n_symbols: int,
    ):
        tokens = np.append(
            _EOS_TOKEN, frequent_tokens["token"].to_numpy().view(np.uint64)
        )
        counts = np.append(n_texts, frequent_tokens["count"].to_numpy())
        smoothed_counts = counts[: n_symbols - 1] + _PSEUDOCOUNT
        smoothed_counts = np.append(
            smoothed_counts, max(smoothed_total - smoothed_counts.sum(), _PSEUDOCOUNT)
        )
        count_order = np.argsort(-smoothed_counts, kind="stable")
        symbols = np.argsort(count_order).astype(np.uint16)
        token_order = np.argsort(tokens)
        self.index = SortedKeyIndex(tokens[token_order])
        self.counts = np.append(counts[token_order], 0)
        self.symbols = np.append(symbols.take(token_order, mode="clip"), symbols[-1])
        self.shares = smoothed_counts[count_order] / smoothed_counts.sum()
        self.end_symbol = int(symbols[0])


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the ``count`` of every hashed ``token`` in its training data."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    vocabulary: _Vocabulary
    network: GruNetwork
    weights: np.ndarray


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count the tokens of all rows and train the network on them.

    Text is split on ASCII whitespace, A-Z is lowercased, and an EOS token is appended. Null text is
    treated as empty, and duplicate rows count once per occurrence. The weights depend slightly on how
    the input is partitioned. A model trained on empty input gives every text a score of 0.
    """
    counts = checkpoint_step(_count_tokens(docs.select("text")))
    is_eos = col("token") == int(_EOS_TOKEN.view(np.int64))
    totals = counts.agg(
        F.sum("count"), count("*"), F.sum(when(is_eos, col("count")))
    ).first()
    n_tokens, n_distinct, n_texts = (total or 0 for total in totals)
    frequent_tokens = _most_frequent_tokens(counts.filter(~is_eos), config)
    vocabulary = _Vocabulary(
        frequent_tokens,
        n_texts,
        _smoothed_total(n_tokens, n_distinct),
        config.n_symbols,
    )
    network = GruNetwork(vocabulary.shares, vocabulary.end_symbol, config.n_units)

    def train_recursively(
        texts: DataFrame, estimated_tokens: int, depth: int
    ) -> np.ndarray:
        if estimated_tokens <= _TOKENS_PER_TRAINER:
            return _train_round(
                texts.coalesce(1),
                vocabulary,
                network,
                network.initial_weights(),
                config,
            )
        is_warmup = (
            pmod(xxhash64(lit(depth), "doc_id", "text"), lit(_ROUND_GROWTH_FACTOR)) == 0
        )
        initial_weights = train_recursively(
            checkpoint_step(texts.filter(is_warmup)),
            estimated_tokens // _ROUND_GROWTH_FACTOR,
            depth + 1,
        )
        remaining_texts = texts.filter(~is_warmup).coalesce(
            1 + estimated_tokens // _TOKENS_PER_TRAINER
        )
        return _train_round(
            remaining_texts, vocabulary, network, initial_weights, config
        )

    with scratch_scope(docs.sparkSession):
        weights = train_recursively(docs.select("doc_id", "text"), n_tokens, 0)
    return LanguageModel(counts, n_tokens, n_distinct, vocabulary, network, weights)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each document. Returns one row per input row, with its ``doc_id`` and:

    - ``n_tokens``, the token count including EOS, and ``n_known``, how many of those were seen in training;
    - ``base_score``, the unigram log10 probability of the tokens, with add-0.5 smoothing;
    - ``score``, their log10 probability under the model, whose hidden state carries across the whole text.

    Null text is treated as empty, and duplicate rows are scored separately. Other columns are ignored.
    """
    log_total = float(np.log10(_smoothed_total(model.n_tokens, model.n_distinct)))

    def build_result() -> DataFrame:
        scored = _score_with_network(
            docs, model.vocabulary, model.network, model.weights
        )
        scored = checkpoint_step(
            scored.withColumn("row", monotonically_increasing_id())
        )
        rare_token_stats = (
            scored.select("row", explode("rare").alias("token"))
            .join(model.counts, "token")
            .groupBy("row")
            .agg(
                count("*").alias("n_rare"),
                F.sum(log10(col("count") / _PSEUDOCOUNT + 1)).alias("rare_sum"),
            )
        )
        base_score = (
            col("log_counts")
            + coalesce("rare_sum", lit(0))
            - col("n_tokens") * log_total
        )
        return scored.join(rare_token_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_frequent") + coalesce("n_rare", lit(0))).alias("n_known"),
            base_score.alias("base_score"),
            least(base_score + col("gain"), lit(0.0)).alias("score"),
        )

    return checkpoint_result(docs.sparkSession, build_result)


def _smoothed_total(n_tokens: int, n_distinct: int) -> float:
    return n_tokens + _PSEUDOCOUNT * (n_distinct + 1)


def _tokenize(texts: pa.Array) -> HashLists:
    words, offsets = split_words(texts)
    return HashLists(
        np.insert(words, offsets[1:], _EOS_TOKEN), offsets + np.arange(len(offsets))
    )


def _concat_into_batches(chunks: Iterable[tuple]) -> Iterator[tuple[np.ndarray, list]]:
    """Concatenate ``(array, metadata)`` pairs into batches of a few million values, each with its metadata list."""
    arrays, batch_metadata, n_values = [], [], 0
    for array, metadata in chunks:
        if n_values >= _TOKENS_PER_BATCH:
            yield np.concatenate(arrays), batch_metadata
            arrays, batch_metadata, n_values = [], [], 0
        arrays.append(array)
        batch_metadata.append(metadata)
        n_values += len(array)
    if arrays:
        yield np.concatenate(arrays), batch_metadata


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, _ in _concat_into_batches(
            _tokenize(batch["text"]) for batch in rebatch_by_text_size(batches)
        ):
            tokens.sort()
            offsets = run_offsets(tokens)
            yield pa.record_batch(
                {
                    "token": tokens[offsets[:-1]].view(np.int64),
                    "count": np.diff(offsets),
                }
            )

    partial_counts = texts.mapInArrow(count_partition, "token bigint, count bigint")
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _most_frequent_tokens(counts: DataFrame, config: TrainingConfig) -> pa.Table:
    """Collect the tokens that get a symbol, plus as many more as ``n_counts_sent`` allows, by descending count."""
    # Safe to collect: N tokens have fewer than sqrt(2 * N) distinct counts.
    count_histogram = (
        counts.groupBy("count")
        .agg(count("*").alias("n"))
        .orderBy(desc("count"))
        .toArrow()
    )
    cumulative_sizes = np.cumsum(count_histogram["n"].to_numpy())
    valid_cutoffs = np.flatnonzero(
        (cumulative_sizes >= config.n_symbols)
        & (cumulative_sizes <= config.n_counts_sent)
    )
    if len(valid_cutoffs):
        top_tokens = counts.filter(
            col("count") >= count_histogram["count"][valid_cutoffs[-1]].as_py()
        )
    else:
        top_tokens = counts.orderBy(desc("count"), "token").limit(config.n_symbols)
    return top_tokens.toArrow().sort_by(
        [("count", "descending"), ("token", "ascending")]
    )


def _train_round(
    texts: DataFrame,
    vocabulary: _Vocabulary,
    network: GruNetwork,
    initial_weights: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Train on each partition from ``initial_weights`` and average the results, weighted by token count."""

    def encode_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, None]:
        return (
            vocabulary.symbols[vocabulary.index.find(_tokenize(batch["text"]).values)],
            None,
        )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, n_tokens = initial_weights.copy(), 0
        for symbols, _ in _concat_into_batches(
            map(encode_batch, rebatch_by_text_size(batches))
        ):
            n_tokens += len(symbols)
            network.train(
                weights, symbols, config.window, config.rate * len(symbols) / n_tokens
            )
        if n_tokens:
            indices = np.arange(len(weights))
            yield pa.record_batch(
                {
                    "place": indices,
                    "weight": weights,
                    "n_tokens": np.full_like(indices, n_tokens),
                }
            )

    # Sum as decimals so the result does not depend on aggregation order.
    weighted_mean = F.sum(col("weight").cast("decimal(12,7)") * col("n_tokens")).cast(
        "double"
    ) / F.sum("n_tokens")
    partition_weights = texts.mapInArrow(
        train_partition, "place bigint, weight float, n_tokens bigint"
    )
    mean_weights = (
        partition_weights.groupBy("place")
        .agg(weighted_mean.alias("weight"))
        .toArrow()
        .sort_by("place")
    )
    return (
        mean_weights["weight"].to_numpy().astype(np.float32)
        if len(mean_weights)
        else initial_weights
    )


def _score_with_network(
    docs: DataFrame, vocabulary: _Vocabulary, network: GruNetwork, weights: np.ndarray
) -> DataFrame:
    """Score each text, treating ``rare`` tokens as unseen. ``gain`` is the network's log10 gain over the unigram score."""

    def encode_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.RecordBatch]:
        tokens, offsets = _tokenize(batch["text"])
        indices = vocabulary.index.find(tokens)
        counts = vocabulary.counts[indices]
        return vocabulary.symbols[indices], pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_frequent": np.diff(lengths_to_offsets(counts > 0)[offsets]),
                "log_counts": np.add.reduceat(
                    np.log10(counts + _PSEUDOCOUNT), offsets[:-1]
                ),
                "rare": to_list_array(
                    tokens[indices < 0].view(np.int64),
                    lengths_to_offsets(indices < 0)[offsets],
                ),
            }
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unigram_log_probs = np.log(network.shares).astype(np.float32)
        for symbols, stats_batches in _concat_into_batches(
            map(encode_batch, rebatch_by_text_size(batches))
        ):
            doc_stats = pa.concat_batches(stats_batches)
            gains = (
                network.log_probabilities(weights, symbols) - unigram_log_probs[symbols]
            )
            doc_starts = lengths_to_offsets(doc_stats["n_tokens"].to_numpy())[:-1]
            yield doc_stats.append_column(
                "gain",
                pa.array(
                    np.add.reduceat(gains, doc_starts, dtype=np.float64) / np.log(10)
                ),
            )

    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        score_partition,
        "doc_id bigint, n_tokens bigint, n_frequent bigint, log_counts double, rare array<bigint>, gain double",
    )
