"""Table versioning, which makes overwrites atomic and lets in-flight reads of the old version finish.

Each version is stored in a *slot*, a subdirectory of the table. A slot goes live when a marker file with the
next version number is written to it. A write reuses a slot whose retention period has expired, or creates one.
"""

from __future__ import annotations

import time
from collections import defaultdict
from datetime import timedelta
from itertools import count, pairwise
from typing import NamedTuple

from pyspark.sql import SparkSession

from tapeloom.storage import paths

RETENTION_CONFIG_KEY = "spark.tapeloom.table.keepMinutes"

_VERSION_MARKER_PREFIX = "_version_"


class VersionState(NamedTuple):
    """The current version (0 until one is published), its slot, and a free slot for the next version."""

    version: int = 0
    live: str = "slot=0"
    free: str = "slot=1"


def get_retention_period(spark: SparkSession) -> timedelta:
    """Return how long a superseded version stays readable."""
    return timedelta(minutes=float(spark.conf.get(RETENTION_CONFIG_KEY, "60")))


def read_version_states(
    spark: SparkSession, dir_pattern: str
) -> defaultdict[str, VersionState]:
    """Return the version state of each directory matching a glob pattern, keyed by directory name."""
    markers_by_dir = defaultdict(list)
    for (*_, dir_name, slot, marker), created_at in paths.glob_files(
        spark, f"{dir_pattern}/*/{_VERSION_MARKER_PREFIX}*"
    ):
        markers_by_dir[dir_name].append(
            (int(marker.removeprefix(_VERSION_MARKER_PREFIX)), slot, created_at)
        )
    cutoff = time.time() - get_retention_period(spark).total_seconds()

    states = defaultdict(VersionState)
    for dir_name, markers in markers_by_dir.items():
        history = [(0, VersionState().live, 0), *sorted(markers)]
        version, live_slot, _ = history[-1]
        retained_slots = {live_slot} | {
            slot
            for (_, slot, _), (*_, replaced_at) in pairwise(history)
            if replaced_at > cutoff
        }
        states[dir_name] = VersionState(
            version,
            live_slot,
            next(f"slot={n}" for n in count() if f"slot={n}" not in retained_slots),
        )
    return states


def publish_version(spark: SparkSession, directory: str, state: VersionState) -> None:
    """Publish the directory's free slot as the live version by writing its marker file."""
    paths.create_empty_file(
        spark, f"{directory}/{state.free}/{_VERSION_MARKER_PREFIX}{state.version + 1}"
    )
