"""Read input tables from a dataset: a folder with one ``<name>.parquet`` file or folder per table.

A loaded warehouse can also be used as a dataset, in which case its landed quotes are read as the raw quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapeloom.loading.landing import read_landed_as_raw_quotes
from tapeloom.schemas import INPUT_TABLES
from tapeloom.storage import paths
from tapeloom.storage.warehouse import Warehouse

# Prevents a backlog from becoming one huge micro-batch that must be reprocessed after an interruption.
BYTES_PER_MICRO_BATCH = 256 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    path = f"{data_dir}/{name}.parquet"
    if paths.exists(spark, path) or not Warehouse.is_at(spark, data_dir):
        return spark.read.schema(INPUT_TABLES[name]).parquet(path)
    warehouse = Warehouse(spark, data_dir)
    return (
        read_landed_as_raw_quotes(warehouse).drop("path", "row_no")
        if name == "raw_quotes"
        else warehouse.read(name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream that picks up files as they are added."""
    # The streaming file source rejects a path to a single file, but accepts a glob that matches one.
    return (
        spark.readStream.schema(INPUT_TABLES[name])
        .option("maxBytesPerTrigger", BYTES_PER_MICRO_BATCH)
        .option("maxFileAge", "36500d")
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
