"""Shared scratch space that is accessible to all executors and survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tapeloom.partitioning import rebalance_for_write
from tapeloom.storage import paths

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path under the shared folder that ``spark.checkpoint.dir`` names."""
    parent = _scope_folder.get() or _get_scratch_root(spark).rstrip("/")
    return f"{parent}/tapeloom-{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, split_by: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch space and read it back.

    This truncates the lineage, freezes non-deterministic values, and gives the optimizer accurate
    size statistics. The copy still supports column pruning and filter pushdown. If ``split_by`` is
    set, the copy is partitioned by that column, so filters on it benefit from partition pruning.
    """
    folder = new_scratch_path(rows.sparkSession, "stage")
    output_df = rebalance_for_write(rows, split_by) if split_by else rows
    output_df.write.parquet(folder, partitionBy=split_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Put all scratch files created within the block in a new folder, and delete that folder on exit.

    DataFrames backed by those files are unusable afterwards, so write any results inside the block.
    """
    scope_folder = new_scratch_path(spark, "scope")
    token = _scope_folder.set(scope_folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, scope_path = paths.resolve(spark, scope_folder)
        file_system.delete(scope_path, True)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tapeloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()
