"""A hash-bucketed table that supports updates by key, rewriting only the affected buckets."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tapeloom.storage.tables import TableStore
from tapeloom.storage.versions import publish_version, read_version_states


class BucketedTable:
    """A table hash-partitioned on ``key`` into ``n_buckets`` buckets. The bucket count must never change.

    Each bucket is versioned independently and replaced atomically, and old versions have the same retention
    as those of a ``Table``. An interrupted write may leave only some of its buckets updated.
    """

    def __init__(
        self, store: TableStore, name: str, schema: str, key: str, n_buckets: int
    ):
        self._spark = store.spark
        self._schema = schema
        self._location = store.folder_of(name)
        self._bucket = pmod(xxhash64(key), lit(n_buckets))

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the distinct buckets that the keys in ``df`` hash to."""
        return [bucket for (bucket,) in df.select(self._bucket).distinct().collect()]

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the current version of the given buckets, or of all buckets by default."""
        folders = [
            f"{self._location}/{name}/{state.live}"
            for name, state in read_version_states(
                self._spark, f"{self._location}/bucket=*"
            ).items()
            if buckets is None or int(name.removeprefix("bucket=")) in buckets
        ]
        return self._spark.read.schema(self._schema).parquet(*folders)

    def replace(self, df: DataFrame, buckets: Collection[int]) -> None:
        """Overwrite ``buckets`` with ``df``. They must be exactly the buckets that its keys hash to."""
        states = read_version_states(self._spark, f"{self._location}/bucket=*")
        free_slots = [
            states[f"bucket={bucket}"].free.removeprefix("slot=")
            for bucket in range(max(buckets) + 1)
        ]
        bucketed_df = df.withColumn("bucket", self._bucket).withColumn(
            "slot", lit(free_slots)[col("bucket")]
        )
        writer = bucketed_df.repartition(len(buckets), "bucket").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self._location, "overwrite", ["bucket", "slot"])
        for name in (f"bucket={bucket}" for bucket in buckets):
            publish_version(self._spark, f"{self._location}/{name}", states[name])
