"""Weighted sampling of data sources, using only built-in Spark functions and without sorting documents.

Each document gets a deterministic random draw from a hash of its id. A source is repeated for as many full
epochs as fit in its target size, and the remainder is sampled by applying a threshold to the draw. The
threshold comes from a histogram of sizes over the draw's leading bits, in which only the boundary bucket is
refined with further bits. A larger budget only raises thresholds, so its mix is a superset of every smaller one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    posexplode,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tapeloom.llm.frames import checkpoint_result, checkpoint_step
from tapeloom.operators.frames import make_unique_column_name
from tapeloom.operators.series import with_global_row_number
from tapeloom.operators.skew import skew_aware_join

_DRAW_BITS = 60
_BUCKET_BITS = 10


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size budgets for a data mix.

    ``weights`` maps sources to weights, and unlisted sources get 0. A sequence is instead assigned round-robin
    to the sources in code point order, nulls last. Each entry of ``budgets`` is the size of one mix, as a
    multiple of the total corpus size. The budget is allocated by weight, with each source capped at
    ``max_epochs`` times its own size; any excess is redistributed to the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budgets: Sequence[float] = (1.0,)
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or not self.budgets
            or min(*weights, *self.budgets, self.max_epochs) < 0
        ):
            raise ValueError(
                "a recipe needs weights and budgets, and nothing in it may be negative"
            )


def with_copy_counts(docs: DataFrame, size: Column, config: MixConfig) -> DataFrame:
    """Add ``source_size`` and the per-budget arrays ``targets`` (source target size) and ``copies`` (row copy count).

    The sampled size of a source is within half a document of its target. A null source is treated like any
    other, and a null or negative ``size`` counts as 0. Rows with the same ``doc_id``, or with a null id and
    the same size, are counted individually but sampled together. The result is independent of row order.
    Other columns pass through, and empty input produces empty output.
    """
    source = col("source").cast("string")
    clamped_size = greatest(size.cast("bigint"), lit(0))
    # Non-null join key that preserves the sort order of the sources, nulls last.
    source_key = coalesce(concat(lit("+"), source), lit("-"))
    draw = xxhash64(
        lit(config.seed),
        "doc_id",
        when(col("doc_id").isNull(), clamped_size.cast("string")),
    )
    draw = shiftrightunsigned(draw, 64 - _DRAW_BITS)

    def build_sampling_plans() -> DataFrame:
        draws = checkpoint_step(
            docs.select(
                source_key.alias("key"), draw.alias("draw"), clamped_size.alias("size")
            )
        )
        quotas = checkpoint_step(
            _compute_quotas(_assign_source_weights(draws, config), config)
        )
        rule = struct(
            "budget",
            "target",
            "epochs",
            coalesce("threshold", lit(0)).alias("threshold"),
        )
        plan = struct(
            F.max("source_size").alias("size"),
            sort_array(collect_list(rule)).alias("rules"),
        )
        rules = quotas.join(
            _compute_sampling_thresholds(draws, quotas), ["key", "budget"], "left"
        )
        return rules.groupBy("key").agg(plan.alias("plan"))

    key_col = make_unique_column_name(docs, "key")
    plan_col = make_unique_column_name(docs, "plan")
    rules = col(plan_col)["rules"]
    output_columns = {
        "source_size": col(plan_col)["size"],
        "targets": rules["target"],
        "copies": transform(
            rules, lambda rule: rule["epochs"] + (draw < rule["threshold"]).cast("int")
        ),
    }
    plans = checkpoint_result(docs.sparkSession, build_sampling_plans).toDF(
        key_col, plan_col
    )
    return (
        skew_aware_join(docs.withColumn(key_col, source_key), plans, key_col)
        .withColumns(output_columns)
        .drop(key_col, plan_col)
    )


def mix_sources(docs: DataFrame, size: Column, config: MixConfig) -> DataFrame:
    """Return the mix for the first budget, repeating each row unchanged by its count from ``with_copy_counts``."""
    row_col = make_unique_column_name(docs, "row")
    counted = with_copy_counts(docs.withColumn(row_col, struct("*")), size, config)
    return counted.select(inline(array_repeat(row_col, col("copies")[0])))


def _assign_source_weights(draws: DataFrame, config: MixConfig) -> DataFrame:
    sources = draws.groupBy("key").agg(F.sum("size").alias("source_size"))
    if isinstance(config.weights, Mapping):
        keys = ["-" if source is None else f"+{source}" for source in config.weights]
        weights = map_from_arrays(
            lit(keys), lit([float(weight) for weight in config.weights.values()])
        )
        return checkpoint_step(
            sources.withColumn("weight", coalesce(weights[col("key")], lit(0.0)))
        )
    weight_index = ((col("position") - 1) % len(config.weights)).cast("int")
    return with_global_row_number(sources, ["key"]).withColumn(
        "weight", lit([float(w) for w in config.weights])[weight_index]
    )


def _compute_quotas(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the ``target`` size per source and budget, split into full ``epochs`` and a ``needed`` remainder."""
    size = col("source_size")
    weight = col("weight")
    size_cap = size * float(config.max_epochs)
    total_size = sources.agg(F.sum(size)).first()[0] or 0

    def solve_size_per_weight(budget: float) -> float:
        """Solve by water-filling: redistribute the excess of capped sources until no more reach their cap."""
        level, n_capped = 0.0, None
        while True:
            is_capped = size_cap <= weight * level
            stats = sources.agg(
                count_if(is_capped),
                F.sum(when(is_capped, size_cap)),
                F.sum(when(~is_capped, weight)),
            ).first()
            if stats[0] == n_capped or not stats[2]:
                return level
            level = max(level, (budget * total_size - (stats[1] or 0)) / stats[2])
            n_capped = stats[0]

    targets = array(
        *(
            least(size_cap, weight * solve_size_per_weight(budget))
            for budget in config.budgets
        )
    )
    return (
        sources.select(
            "key", "source_size", posexplode(targets).alias("budget", "target")
        )
        .withColumn("epochs", floor(col("target") / greatest(size, lit(1))).cast("int"))
        .withColumn("needed", col("target") - col("epochs") * size)
    )


def _compute_sampling_thresholds(draws: DataFrame, quotas: DataFrame) -> DataFrame:
    """For each quota, find the draw threshold below which the total size is closest to ``needed``."""
    empty_prefix = lit(0).cast("bigint").alias("prefix")
    pending = quotas.filter(col("needed") > 0).select(
        "key", "budget", "needed", empty_prefix
    )
    cumulative_window = Window.partitionBy("key", "budget").orderBy("bucket")
    is_resolved = col("least") == col("greatest")
    resolved = []
    for shift in range(_DRAW_BITS, 0, -_BUCKET_BITS):
        candidates = skew_aware_join(
            draws.withColumn("prefix", shiftright("draw", shift)),
            pending,
            ["key", "prefix"],
            "inner",
        )
        boundary_buckets = checkpoint_step(
            candidates.groupBy(
                "key",
                "budget",
                "needed",
                shiftright("draw", shift - _BUCKET_BITS).alias("bucket"),
            )
            .agg(
                F.sum("size").alias("size"),
                F.min("draw").alias("least"),
                F.max("draw").alias("greatest"),
            )
            .withColumn(
                "needed",
                col("needed") - (F.sum("size").over(cumulative_window) - col("size")),
            )
            .filter((col("needed") > 0) & (col("needed") <= col("size")))
        )
        resolved.append(boundary_buckets.filter(is_resolved))
        pending = boundary_buckets.filter(~is_resolved).select(
            "key", "budget", "needed", col("bucket").alias("prefix")
        )
        if pending.isEmpty():
            break
    threshold = col("least") + (2 * col("needed") >= col("size")).cast("int")
    return reduce(DataFrame.union, resolved).select(
        "key", "budget", threshold.alias("threshold")
    )
