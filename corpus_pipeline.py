"""Build balanced shards of training documents from a raw corpus: ``corpus_pipeline.py CORPUS OUTPUT``.

``sf_dir`` is a corpus directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Each stage
consumes the full output of the previous one. All input columns pass through unchanged, regardless of their
names, and empty input produces empty output.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from tapeloom.llm.decontamination import drop_contaminated
from tapeloom.llm.frames import checkpoint_result
from tapeloom.llm.jaccard import JaccardConfig, drop_near_duplicates
from tapeloom.llm.jobs import N_SHARDS, MIX_CONFIG, TOXICITY_THRESHOLD, word_count
from tapeloom.llm.mixing import mix_sources
from tapeloom.llm.sharding import shard_documents, write_shards
from tapeloom.llm.tables import read_corpus
from tapeloom.llm.toxicity import train_toxicity
from tapeloom.session import build_session
from tapeloom.storage.scratch import scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop toxic ones. Null text is treated as empty."""
    model = train_toxicity(docs, read_corpus(spark, sf_dir, "labels"))
    return docs.filter(model.score() < TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster. Texts with no words are kept; duplicate rows are kept once."""
    return drop_near_duplicates(docs, JaccardConfig(shingle_words=5, percent=80))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target share of the word count."""
    return mix_sources(docs, word_count(), MIX_CONFIG)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every row, including duplicates, overwriting columns with those names."""
    return shard_documents(docs, N_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, checkpointing each stage's output as Parquet in shared scratch storage."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_result(spark, lambda: stage(spark, docs, sf_dir))
    return docs


def main(corpus_dir: str, output_dir: str) -> None:
    """Run the pipeline and write one directory per shard."""
    spark = build_session()
    with scratch_scope(spark):
        write_shards(run(spark, corpus_dir), output_dir)


if __name__ == "__main__":
    main(*sys.argv[1:])
