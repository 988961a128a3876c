"""Predefined jobs that run on a corpus directory. Each job is a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    crc32,
    lit,
    regexp_count,
    size,
    xxhash64,
)

from tapeloom.llm.chat import format_windows
from tapeloom.llm.decontamination import with_leaks
from tapeloom.llm.frames import checkpoint_step
from tapeloom.llm.jaccard import JaccardConfig, cluster_documents
from tapeloom.llm.language_model import score_documents, train_language_model
from tapeloom.llm.mixing import MixConfig, with_copy_counts
from tapeloom.llm.passages import find_duplicate_passages, remove_duplicate_passages
from tapeloom.llm.sharding import assign_shards, document_size
from tapeloom.llm.tables import read_corpus
from tapeloom.llm.token_counts import SENTENCE_PATTERN, TokenizerFile, count_tokens
from tapeloom.llm.toxicity import train_toxicity
from tapeloom.llm.vector_search import build_index, to_fixed_point, search_top_k
from tapeloom.llm.words import WORD_PATTERN
from tapeloom.partitioning import ensure_parallelism

TOXICITY_THRESHOLD = 0.3
N_SHARDS = 16
MIX_CONFIG = MixConfig(weights=(5, 2, 1), budgets=(1.5,), max_epochs=2)


def word_count() -> Column:
    """Return the number of words in a document's text, or 0 if the text is null."""
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("bigint")


def chat_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations as training windows, with a loss mask selecting the assistant turns."""
    return format_windows(read_corpus(spark, data_dir, "conversations"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbors of every 50th embedding by fixed-point inner product, excluding itself."""
    vectors = read_corpus(spark, data_dir, "embeddings").select(
        "vec_id", to_fixed_point("embedding").alias("vector")
    )
    return search_top_k(
        build_index(vectors), vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items, and report the matched items and their positions."""
    docs_with_leaks = with_leaks(
        _read_repartitioned_documents(spark, data_dir),
        read_corpus(spark, data_dir, "benchmark"),
    )
    return docs_with_leaks.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
        "leaks",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards balanced by byte size, keeping identical texts in the same shard."""
    digests = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        document_size().alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        xxhash64("text").alias("text_hash"),
    )
    return assign_shards(
        checkpoint_step(digests), N_SHARDS, col("size"), col("text_hash")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 90% over three-word shingles."""
    clusters = cluster_documents(
        read_corpus(spark, data_dir, "documents"),
        JaccardConfig(shingle_words=3, percent=90),
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on 80% of the documents and return the log10 probability of every document."""
    held_out = _assign_fold(5) == 1
    model = train_language_model(
        read_corpus(spark, data_dir, "documents").filter(~held_out)
    )
    return score_documents(
        _read_repartitioned_documents(spark, data_dir), model
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels of 75% of the documents and score every document."""
    held_out = _assign_fold(4) == 2
    docs = _read_repartitioned_documents(spark, data_dir)
    model = train_toxicity(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the passages that also appear in an earlier document."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = remove_duplicate_passages(docs, find_duplicate_passages(docs))
    has_repeats = col("n_removed_words") > 0
    return deduplicated.select(
        "doc_id",
        has_repeats.alias("has_repeats"),
        "n_removed_words",
        "source_ids",
        "text",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix 1.5 times the size of the corpus."""
    sizes = read_corpus(spark, data_dir, "documents").select(
        "doc_id", "source", word_count().alias("size")
    )
    return with_copy_counts(checkpoint_step(sizes), col("size"), MIX_CONFIG).select(
        "doc_id",
        "size",
        "source_size",
        col("targets")[0].alias("target"),
        (col("copies")[0] * col("size")).alias("taken"),
        "source",
    )


def sentence_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's byte-level BPE tokens, with a breakdown by sentence."""
    counts = count_tokens(
        "text",
        SENTENCE_PATTERN,
        TokenizerFile.read("byte_bpe_50k.tiktoken", tokenizer_dir),
    )
    return (
        _read_repartitioned_documents(spark, data_dir)
        .select("doc_id", counts.alias("counts"))
        .select("doc_id", "counts.*")
    )


JOBS = (
    chat_windows,
    nearest_vectors,
    benchmark_leaks,
    document_shards,
    jaccard_components,
    language_model_scores,
    toxicity_scores,
    deduplicated_passages,
    source_mix,
    sentence_tokens,
)


def _read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_corpus(spark, data_dir, "documents"), "doc_id")


def _assign_fold(n_folds: int) -> Column:
    """Assign a fold from the CRC32 of ``doc_id`` cast to a string. Null ids go to fold 0."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % n_folds, lit(0)
    )
