"""Deduplicate a warehouse that was loaded more than once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tapeloom.operators.companies import with_company_id
from tapeloom.operators.skew import skew_aware_join
from tapeloom.runtime import run_concurrently
from tapeloom.storage.scratch import materialize
from tapeloom.storage.warehouse import Warehouse


def build_surviving_id_map(companies: DataFrame) -> DataFrame:
    """Map each company to the lowest id for its symbol, as ``(cid, surviving_id, symbol)``.

    A company without a symbol keeps its own id.
    """
    return with_company_id(companies.select("id", "symbol"), companies).select(
        col("id").alias("cid"), coalesce("cid", "id").alias("surviving_id"), "symbol"
    )


def merge_facts(facts: DataFrame, id_map: DataFrame) -> DataFrame:
    """Remap facts to the surviving company ids and drop exact duplicates.

    Facts with no matching company are not deduplicated, since identical rows may belong to different listings.
    """
    id_lookup = id_map.select("cid", "surviving_id")
    remapped = skew_aware_join(facts, id_lookup, "cid", "inner").withColumn(
        "cid", col("surviving_id")
    )
    return (
        remapped.select(*facts.columns)
        .distinct()
        .unionByName(skew_aware_join(facts, id_lookup, "cid", "left_anti"))
    )


def repair_duplicate_companies(
    companies: DataFrame, ticks: DataFrame, bars: DataFrame, target: Warehouse
) -> DataFrame:
    """Write the deduplicated tables and the ``merged_companies`` mapping, and return the surviving id map.

    ``target`` should differ from the source warehouse, which then remains as a fallback. The companies
    table is written last, so no stored fact ever references a deleted company.
    """
    id_map = materialize(build_surviving_id_map(companies))
    duplicates = id_map.filter(col("cid") != col("surviving_id"))
    run_concurrently(
        target.spark,
        partial(target.stocks.replace_periods, merge_facts(ticks, id_map)),
        partial(target.daystocks.replace_periods, merge_facts(bars, id_map)),
        partial(
            target.save,
            "merged_companies",
            duplicates.withColumnRenamed("cid", "removed_id"),
        ),
    )
    target.companies.replace(
        companies.join(duplicates.select(col("cid").alias("id")), "id", "left_anti")
    )
    return id_map
