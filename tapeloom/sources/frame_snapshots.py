"""Snapshots whose content is a pickle of a pandas data frame, packed or not.

Loading a pickle can run any code, so the caller has to declare the archive trusted.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import partial
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from tapeloom.runtime import register_pickle_by_value
from tapeloom.sources.archive import (
    MISSING_MODULE,
    Decoder,
    explode_quotes,
    prepare_for_decoding,
)
from tapeloom.sources.packing import decompress_file

register_pickle_by_value(__name__)

_DECODE_RESULT_SCHEMA = (
    "failure string, lacks_module boolean, "
    "quotes array<struct<index_symbol: string, symbol: string, name: string, last_raw: string, volume: bigint>>"
)
_FILES_PER_BATCH = 128


def make_frame_decoder(*, trusted: bool = False, ending: str | None = None) -> Decoder:
    """The decoder for pickled frames. Each is unpacked by its own ending, or all as if they had ``ending``."""
    if not trusted:
        raise PermissionError(
            "a pickle can run code when loaded, so its source must be declared trusted"
        )
    return partial(_decode_frames, ending=ending)


def extract_quotes(frame: pd.DataFrame) -> pa.StructArray:
    """A snapshot's rows. Whole columns are converted at once, unless their values are of mixed kinds."""
    if not isinstance(frame, pd.DataFrame):
        raise TypeError(f"a snapshot is a data frame, not a {type(frame).__name__}")
    found = {name: column.to_numpy() for name, column in frame.items()}
    symbol, name, last, volume = (
        found.get(column, np.full(len(frame), np.nan))
        for column in ("symbol", "name", "last", "volume")
    )
    columns = [
        *map(_to_string_array, (frame.index.to_numpy(), symbol, name, last)),
        _to_int64_array(volume),
    ]
    return pa.StructArray.from_arrays(
        columns, ["index_symbol", "symbol", "name", "last_raw", "volume"]
    )


def _decode_frames(described: DataFrame, ending: str | None) -> DataFrame:
    files = prepare_for_decoding(described)
    frames = files.mapInArrow(
        partial(_unpickle_batches, ending=ending),
        f"{files.drop('content').schema.toDDL()}, {_DECODE_RESULT_SCHEMA}",
    )
    was_tried = col("reason").isNull() & (col("n_bytes") > 0)
    verdict = {
        "reason": coalesce("reason", when(col("lacks_module"), MISSING_MODULE)),
        "error": when(was_tried, col("failure")),
    }
    return explode_quotes(frames.withColumns(verdict))


def _unpickle_batches(
    batches: Iterator[pa.RecordBatch], ending: str | None
) -> Iterator[pa.RecordBatch]:
    no_quotes = extract_quotes(pd.DataFrame())

    def load(
        path: str, content: bytes | None
    ) -> tuple[pa.StructArray, str | None, bool]:
        try:
            frame = pd.read_pickle(
                io.BytesIO(decompress_file(content or b"", ending or path)),
                compression=None,
            )
            return extract_quotes(frame), None, False
        except MemoryError:
            # The executor's trouble, not the file's: fail the task so that it is tried again.
            raise
        except Exception as error:
            # A damaged pickle can raise an error of any type.
            return no_quotes, type(error).__name__, isinstance(error, ImportError)

    for batch in batches:
        for start in range(0, len(batch), _FILES_PER_BATCH):
            files = batch.slice(start, _FILES_PER_BATCH)
            frames, errors, lacks_module = zip(
                *map(load, files["path"].to_pylist(), files["content"].to_pylist())
            )
            failures = pa.array(errors, pa.string())
            bounds = np.cumsum([0, *map(len, frames)], dtype=np.int32)
            quotes = pa.ListArray.from_arrays(
                bounds, pa.concat_arrays(frames), mask=failures.is_valid()
            )
            kept = files.drop_columns("content")
            names = [*kept.column_names, "failure", "lacks_module", "quotes"]
            yield pa.record_batch(
                [*kept.columns, failures, pa.array(lacks_module), quotes], names
            )


def _to_string_array(values: np.ndarray) -> pa.Array:
    if values.dtype.kind in "iuf":
        return pa.array(values, from_pandas=True).cast(pa.string())
    try:
        return pa.array(values, pa.string(), from_pandas=True)
    except (pa.ArrowException, UnicodeError):
        texts = pd.array(values, "string[python]").to_numpy(na_value=None)
    try:
        return pa.array(texts, pa.string())
    except UnicodeError:
        # Arrow refuses a lone surrogate.
        return pa.array(
            [text and text.encode(errors="replace") for text in texts], pa.string()
        )


def _to_int64_array(values: np.ndarray) -> pa.Array:
    if values.dtype.kind not in "iuf":
        return pa.array(map(_to_int64, values.astype(object)), pa.int64())
    fits = (values >= -(2**63)) & (values < 2**63) & (values == values.round())
    return pa.array(np.where(fits, values, 0).astype(np.int64), mask=~fits)


def _to_int64(value: Any) -> int | None:
    if isinstance(value, bool) or not isinstance(
        value, (int, float, np.integer, np.floating)
    ):
        return None
    return int(value) if -(2**63) <= value < 2**63 and value == int(value) else None
