"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct, xxhash64

from tapeloom.session import changed_settings
from tapeloom.storage.scratch import materialize, new_scratch_path, scratch_scope

# Joins on a word or an n-gram rely on AQE skew join handling to split hot keys. Shuffle files can be
# cleaned up because nothing reads them once a step is checkpointed.
_CHECKPOINT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def checkpoint_step(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to shared scratch storage and clean up its shuffle files."""
    with changed_settings(df.sparkSession, _CHECKPOINT_CONF):
        return materialize(df)


def checkpoint_result(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by ``build_fn`` and delete its intermediate checkpoints."""
    output_path = new_scratch_path(spark, "outcome")
    with scratch_scope(spark):
        df = build_fn()
        with changed_settings(spark, _CHECKPOINT_CONF):
            df.write.parquet(output_path)
    return spark.read.schema(df.schema).parquet(output_path)


def document_key() -> Column:
    """Return a composite key that identifies a document even if its ID is null or shared with another text."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def hash_join_documents(
    docs: DataFrame, annotations_df: DataFrame, on: str, how: str
) -> DataFrame:
    """Join documents to a narrow annotations table using a shuffle hash join, to avoid sorting the text."""
    return docs.join(annotations_df.hint("shuffle_hash"), on, how)


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total UTF-8 size of the ``text`` column. Compressed file size is a poor proxy for it."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0
