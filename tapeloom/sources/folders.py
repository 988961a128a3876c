"""Read archives stored as individual files in year folders.

Spark's file sources skip empty files and can't open file names containing a colon, which every
snapshot timestamp has. Tasks therefore list and read the files directly through Arrow's file
systems, from either a shared mount or an object store.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import partial
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tapeloom.runtime import register_pickle_by_value, create_local_df
from tapeloom.sizing import get_total_cores
from tapeloom.sources.archive import SnapshotArchive, Decoder
from tapeloom.sources.json_snapshots import decode_json
from tapeloom.sources.manifest import DEFAULT_SELECTION, FileSelection
from tapeloom.storage import paths
from tapeloom.storage.scratch import materialize

register_pickle_by_value(__name__)

_BYTES_PER_TASK = 32 * 2**20
_FILE_OPEN_COST_BYTES = 8 * 2**10
_BYTES_PER_BATCH = 32 * 2**20
_NAMES_PER_BATCH = 10_000


def load_folder_archive(
    spark: SparkSession,
    root: str,
    decoder: Decoder = decode_json,
    selection: FileSelection = DEFAULT_SELECTION,
) -> SnapshotArchive:
    """Return an archive of the files currently in the selected year folders of ``root``.

    Each file has a ``path`` relative to the root and a ``size``. Files are opened only when they are
    decoded, so a nightly load doesn't re-read files that are already loaded.
    """
    if not paths.exists(spark, root):
        raise FileNotFoundError(f"there is no archive at {root}")
    uri = to_arrow_uri(spark, root)
    folders_df = create_local_df(
        spark, [[str(year)] for year in set(selection.years)], "folder string"
    )
    files_df = materialize(
        folders_df.mapInArrow(
            partial(_list_folders, uri=uri), "path string, size bigint"
        )
    )
    return SnapshotArchive(
        files_df,
        lambda described: decoder(_with_file_content(described, uri)),
        selection,
    )


def to_arrow_uri(spark: SparkSession, location: str) -> str:
    """Convert a Hadoop location to a ``pyarrow.fs`` URI."""
    qualified_path = paths.qualify_path(spark, location).replace("s3a://", "s3://", 1)
    return quote(qualified_path, safe="/:@")


def _with_file_content(files_df: DataFrame, uri: str) -> DataFrame:
    """Add a ``content`` column, reading the files in size-bounded tasks that are range-partitioned by time."""
    total_cost_bytes = (
        files_df.agg(F.sum(col("size") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    n_tasks = max(
        get_total_cores(files_df.sparkSession),
        math.ceil(total_cost_bytes / _BYTES_PER_TASK),
    )
    schema = f"{files_df.schema.toDDL()}, content binary"
    return files_df.repartitionByRange(n_tasks, "ts", "path").mapInArrow(
        partial(_read_files, uri=uri), schema
    )


def _list_folders(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    file_system, root = fs.FileSystem.from_uri(uri)
    for batch in batches:
        for folder in batch["folder"].to_pylist():
            for files in batched(
                _list_files(file_system, f"{root}/{folder}"), _NAMES_PER_BATCH
            ):
                names, sizes = zip(*files, strict=True)
                yield pa.record_batch(
                    {
                        "path": [f"{folder}/{name}" for name in names],
                        "size": list(sizes),
                    }
                )


def _list_files(file_system: fs.FileSystem, folder: str) -> Iterator[tuple[str, int]]:
    """Yield the name and size of each file in a folder.

    Arrow loads the whole listing at once, so local mounts are streamed with ``os.scandir`` instead.
    """
    if not isinstance(file_system, fs.LocalFileSystem):
        entries = file_system.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        )
        yield from ((entry.base_name, entry.size) for entry in entries if entry.is_file)
    elif os.path.isdir(folder):
        with os.scandir(folder) as entries:
            yield from (
                (entry.name, entry.stat().st_size)
                for entry in entries
                if entry.is_file()
            )


def _read_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    """Append each file's bytes as ``content``. A read error fails the task, so it is retried rather than recorded."""
    file_system, root = fs.FileSystem.from_uri(uri)
    for batch in batches:
        contents, n_bytes = [], 0
        for end, path in enumerate(batch["path"].to_pylist(), 1):
            with file_system.open_input_file(f"{root}/{path}") as file:
                contents.append(file.read())
            n_bytes += len(contents[-1])
            if n_bytes >= _BYTES_PER_BATCH or end == len(batch):
                chunk = batch.slice(end - len(contents), len(contents))
                yield chunk.append_column("content", pa.array(contents, pa.binary()))
                contents, n_bytes = [], 0
