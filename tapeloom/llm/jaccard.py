"""Exact Jaccard similarity self-join, computed as a blocked product of the document-shingle matrix with itself.

Nearly all entries of that product are far below the threshold. Bounds derived from the set sizes prune
those blocks without losing a link (a pair at or above the threshold):

1. A row can only have a link if the fraction of its shingles shared with other rows reaches the
   threshold. Identical rows are deduplicated.
2. Prefix filtering: with shingles sorted by ascending frequency, two linked rows share a shingle in
   their prefixes. The minimum row id with a given prefix shingle is the blocking key (``home``) of all
   rows with that prefix shingle, so linked rows share a blocking key.
3. The rows of each blocking key are split into blocks of bounded size. Each block pair is multiplied in
   its own task, which emits link counts and a spanning forest instead of pairs.
4. When only the components are needed, rows already known to be in the same component are not compared.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tapeloom.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    from_list_array,
    mix64,
    parent_indices,
    run_offsets,
    to_list_array,
)
from tapeloom.llm.exchange import (
    PACKED_RECORDS_SCHEMA,
    hash_to_bucket,
    estimate_bucket_count,
    pack_records,
    process_duplicate_keys,
    unpack_records,
)
from tapeloom.llm.frames import (
    document_key,
    hash_join_documents,
    checkpoint_result,
    checkpoint_step,
)
from tapeloom.llm.incidence import (
    connected_components,
    summarize_adjacency,
    overlap_counts,
)
from tapeloom.llm.words import HashLists, rebatch_by_text_size, shingles, split_words
from tapeloom.operators.components import find_connected_components
from tapeloom.operators.frames import make_unique_column_name
from tapeloom.sizing import get_shuffle_partitions

_ENTRY = np.dtype([("key", "<u4"), ("doc_id", "<i8")])
_SET_HASH = ["set_sum", "set_mixed_sum"]
_MIN_BLOCK_ROWS = 48
_BLOCK_ENTRIES = 250_000
_PIVOTS_PER_HOME = 128
_LINKS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class JaccardConfig:
    """Two documents are linked if the Jaccard similarity of their word shingle sets is at least ``percent`` percent."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )


def cluster_documents(
    docs: DataFrame,
    likeness: JaccardConfig = JaccardConfig(),
    block_rows: int = 1024,
    count_links: bool = True,
) -> DataFrame:
    """Cluster directly or transitively linked documents into components. Returns one row per input row:

    - ``doc_id`` and ``text_hash`` (the ``xxhash64`` of the text) identify the row;
    - ``n_shingles`` is the size of its shingle set, and ``n_links`` the number of other rows linked to it;
    - ``component_id`` is the minimum ``doc_id`` in its component, null only if all are null;
    - ``is_first`` flags the document with that id.

    Text is split into words on ASCII whitespace, and A-Z is lowercased. A text shorter than one shingle
    forms a single shingle. Null texts and texts without words have no links. Duplicate rows are treated
    like any other copy. ``block_rows`` limits the rows per block and does not affect the result.

    Counting links is quadratic in the number of distinct near-duplicates. With ``count_links=False``,
    ``n_links`` is omitted; the components are the same, and a densely connected one has linear cost.
    """

    def build_result() -> DataFrame:
        shingle_sets = checkpoint_step(_build_shingle_sets(docs, likeness))
        distinct_sets = checkpoint_step(_deduplicate_sets(shingle_sets))
        candidates = _assign_blocking_keys(distinct_sets, likeness).withColumn(
            "home", explode("homes")
        )

        def compute_products(subset: DataFrame, is_probe: Column) -> DataFrame:
            return checkpoint_step(
                _multiply(
                    _blocks(distinct_sets, subset, is_probe, block_rows), likeness
                )
            )

        if count_links:
            return _join_components_to_documents(
                shingle_sets,
                _summarize_components(
                    distinct_sets, compute_products(candidates, lit(True))
                ),
            )
        products = _spanning_products(
            candidates, compute_products, min(block_rows, _PIVOTS_PER_HOME)
        )
        return _join_components_to_documents(
            shingle_sets, _summarize_components(distinct_sets, products)
        ).drop("n_links")

    return checkpoint_result(docs.sparkSession, build_result)


def drop_near_duplicates(
    docs: DataFrame, likeness: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep one unmodified row for the first document of each component found by ``cluster_documents``."""
    key_col = make_unique_column_name(docs, "key")
    rank_col = make_unique_column_name(docs, "rank")
    clusters = cluster_documents(docs, likeness, count_links=False)
    first_keys = clusters.filter("is_first").select(
        struct("doc_id", "text_hash").alias(key_col)
    )
    non_text_cols = docs.drop("text").columns
    dedup_window = Window.partitionBy(key_col).orderBy(
        struct(*(docs[f"`{name}`"] for name in non_text_cols)).cast("string")
    )
    return (
        hash_join_documents(
            docs.withColumn(key_col, document_key()), first_keys, key_col, "left_semi"
        )
        .withColumn(rank_col, row_number().over(dedup_window))
        .filter(col(rank_col) == 1)
        .drop(key_col, rank_col)
    )


def _hash_shingle_sets(texts: pa.Array, shingle_words: int) -> HashLists:
    hashes, offsets = shingles(split_words(texts), shingle_words)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_mask = run_start_mask(hashes, parent_indices(offsets))
    return HashLists(hashes[distinct_mask], lengths_to_offsets(distinct_mask)[offsets])


def _count_shared_shingles(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return, per ``label``, an upper bound on the number of shingles its documents share with other rows."""
    n_buckets = estimate_bucket_count(docs)

    def build_records(
        doc_ids: np.ndarray, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, offsets = _hash_shingle_sets(texts, shingle_words)
        records = np.empty(len(keys), _ENTRY)
        records["key"], records["doc_id"] = keys, np.repeat(doc_ids, np.diff(offsets))
        return keys, records

    def pack_doc_ids(shared_records: np.ndarray) -> pa.RecordBatch:
        doc_ids = np.sort(shared_records["doc_id"])
        return pack_records(
            doc_ids, hash_to_bucket(mix64(doc_ids.view(np.uint64)), n_buckets)
        )

    def count_by_label(bucket: pa.Table) -> pa.Table:
        doc_ids = np.sort(unpack_records(bucket, _ENTRY["doc_id"]))
        offsets = run_offsets(doc_ids)
        return pa.table({"label": doc_ids[offsets[:-1]], "n_shared": np.diff(offsets)})

    packed_ids = process_duplicate_keys(
        docs, build_records, _ENTRY, n_buckets, pack_doc_ids, PACKED_RECORDS_SCHEMA
    )
    return packed_ids.groupBy("bucket").applyInArrow(
        count_by_label, "label bigint, n_shared bigint"
    )


def _build_shingle_sets(docs: DataFrame, likeness: JaccardConfig) -> DataFrame:
    """Compute each row's set ``size`` and set hash, plus its ``shingles`` if it shares enough to have a link."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            hashes, offsets = _hash_shingle_sets(batch["text"], likeness.shingle_words)
            sizes = np.diff(offsets)
            may_link = (sizes > 0) & (
                100 * batch["n_shared"].fill_null(0).to_numpy()
                >= likeness.percent * sizes
            )
            hash_sums = [
                np.diff(lengths_to_offsets(values.view(np.int64))[offsets])
                for values in (hashes, mix64(hashes))
            ]
            candidate_shingles = to_list_array(
                hashes.view(np.int64)[np.repeat(may_link, sizes)],
                lengths_to_offsets(sizes * may_link),
            )
            column_names = ["key", "size", "may_link", *_SET_HASH, "shingles"]
            yield pa.record_batch(
                [batch["key"], sizes, may_link, *hash_sums, candidate_shingles],
                column_names,
            )

    label = coalesce(col("doc_id").cast("bigint"), xxhash64("text"))
    shared_counts = checkpoint_step(
        _count_shared_shingles(
            docs.select(label.alias("doc_id"), "text"), likeness.shingle_words
        )
    )
    labelled_docs = docs.select(
        label.alias("label"), document_key().alias("key"), "text"
    )
    return hash_join_documents(
        labelled_docs, shared_counts, "label", "left"
    ).mapInArrow(
        shingle_batches,
        "key struct<doc_id: bigint, text_hash: bigint>, size bigint, may_link boolean, "
        "set_sum bigint, set_mixed_sum bigint, shingles array<bigint>",
    )


def _deduplicate_sets(shingle_sets: DataFrame) -> DataFrame:
    """Return each distinct set that may have a link, with a matrix ``row`` id and its ``first`` document."""
    sort_key = struct(col("key.doc_id").isNull().alias("lacks_id"), "key")
    return (
        shingle_sets.filter("may_link")
        .groupBy(*_SET_HASH, "size")
        .agg(
            count("*").alias("copies"),
            F.min(sort_key).alias("first"),
            first("shingles").alias("shingles"),
        )
        .withColumn("row", monotonically_increasing_id())
    )


def _assign_blocking_keys(
    distinct_sets: DataFrame, likeness: JaccardConfig
) -> DataFrame:
    """Return the blocking keys (``homes``) of each row, omitting rows that have none."""
    entries = distinct_sets.select("row", "size", explode("shingles").alias("shingle"))
    frequencies = checkpoint_step(
        entries.groupBy("shingle").count().filter(col("count") > 1)
    )
    # Prefix filter: if two rows share n shingles, the rarest of them is not among the last n - 1 of either row.
    prefix_length = (
        F.size("shared") - expr(f"(size * {likeness.percent} + 99) div 100") + 1
    )
    prefixes = checkpoint_step(
        entries.join(frequencies, "shingle")
        .groupBy("row", "size")
        .agg(sort_array(collect_list(struct("count", "shingle"))).alias("shared"))
        .filter(prefix_length > 0)
        .select(
            "row",
            "size",
            explode(F.slice("shared.shingle", 1, prefix_length.cast("int"))).alias(
                "shingle"
            ),
        )
    )
    prefix_stats = prefixes.groupBy("shingle").agg(
        F.min("row").alias("home"), count("*").alias("n_rows")
    )
    blocking_keys = checkpoint_step(
        prefix_stats.filter(col("n_rows") > 1).drop("n_rows")
    )
    return checkpoint_step(
        prefixes.join(blocking_keys, "shingle")
        .groupBy("row", "size")
        .agg(collect_set("home").alias("homes"))
    )


def _spanning_products(
    candidates: DataFrame,
    compute_products: Callable[[DataFrame, Column], DataFrame],
    n_pivots: int,
) -> DataFrame:
    """Compute enough of the matrix product to connect every component.

    For each blocking key, about ``n_pivots`` pivot rows are first compared with all rows, which connects
    most of a large near-duplicate cluster. Non-pivot rows outside the key's largest component are then
    compared with all non-pivot rows. Any pair that was skipped is already connected.
    """
    strides = checkpoint_step(
        candidates.groupBy("home").agg(ceil(count("*") / n_pivots).alias("stride"))
    )
    candidates = candidates.join(strides, "home")
    is_pivot = pmod(xxhash64("row"), "stride") == 0
    products = compute_products(candidates, is_pivot)
    if strides.filter(col("stride") > 1).isEmpty():
        return products
    non_pivots = checkpoint_step(
        _with_component_roots(candidates.filter(~is_pivot), products)
    )
    component_sizes = non_pivots.groupBy("home", "root").count()
    largest_components = checkpoint_step(
        component_sizes.groupBy("home").agg(max_by("root", "count").alias("largest"))
    )
    return products.union(
        compute_products(
            non_pivots.join(largest_components, "home"), col("root") != col("largest")
        )
    )


def _blocks(
    distinct_sets: DataFrame, candidates: DataFrame, is_probe: Column, block_rows: int
) -> DataFrame:
    """Split each blocking key's rows into blocks, each to be compared with the key's first ``n_partners`` blocks.

    Probe rows fill the first blocks and are compared with all rows. Other rows are not compared with each other.
    """
    # Larger blocks are replicated less often, but a block pair should not exceed the average partition size.
    rows_per_partition = candidates.count() // get_shuffle_partitions(
        distinct_sets.sparkSession
    )
    block_rows = min(block_rows, max(rows_per_partition // 2, _MIN_BLOCK_ROWS))

    def count_blocks(condition: Column) -> Column:
        size = when(condition, col("size"))
        return ceil(
            greatest(count(size) / block_rows, F.sum(size) / _BLOCK_ENTRIES)
        ).cast("int")

    block_counts = candidates.groupBy("home").agg(
        count_blocks(is_probe).alias("n_open"),
        count_blocks(~is_probe).alias("n_closed"),
    )
    n_probe_blocks = col("n_open")
    n_other_blocks = col("n_closed")
    block_id = when(is_probe, pmod(F.hash("row"), n_probe_blocks)).otherwise(
        n_probe_blocks + pmod(F.hash("row"), n_other_blocks)
    )
    n_partners = when(is_probe, n_probe_blocks + n_other_blocks).otherwise(
        n_probe_blocks
    )
    # A pair that shares several blocking keys is counted only under the smallest one.
    smaller_keys = F.filter("homes", lambda key: key < col("home"))
    member = struct(
        "row", "size", "copies", "shingles", smaller_keys.alias("lesser_homes")
    )
    return (
        candidates.join(
            checkpoint_step(block_counts.filter(n_probe_blocks > 0)), "home"
        )
        .join(distinct_sets.select("row", "copies", "shingles").hint("merge"), "row")
        .groupBy("home", block_id.alias("block"), n_partners.alias("n_partners"))
        .agg(collect_list(member).alias("members"))
    )


def _multiply(blocks: DataFrame, likeness: JaccardConfig) -> DataFrame:
    """Multiply each block pair, returning each linked ``row`` with its link count and a ``parent`` in its component."""

    def multiply_block_pair(
        key: tuple[pa.Scalar, ...], block_pair: pa.Table
    ) -> pa.Table:
        block_ids = [scalar.as_py() for scalar in key[1:]]
        members, offsets = from_list_array(block_pair["members"])
        left, right = (
            np.flatnonzero(
                block_pair["block"].to_numpy()[parent_indices(offsets)] == block_id
            )
            for block_id in block_ids
        )
        row_ids, sizes, copies = (
            members.field(name).to_numpy() for name in ("row", "size", "copies")
        )
        overlap, smaller_key_overlap = (
            overlap_counts(
                members.field(name).take(left), members.field(name).take(right)
            )
            for name in ("shingles", "lesser_homes")
        )
        adjacency = (
            100 * overlap
            >= likeness.percent * (sizes[left, None] + sizes[right] - overlap)
        ) & (smaller_key_overlap == 0)
        if block_ids[0] == block_ids[1]:
            adjacency = np.triu(adjacency, 1)
        parents, n_links = summarize_adjacency(adjacency, left, right, copies)
        columns = {"row": row_ids, "parent": row_ids[parents], "n_links": n_links}
        return pa.table({name: values[n_links > 0] for name, values in columns.items()})

    pair_key = ["home", "left", "right"]
    return (
        blocks.withColumn("partner", explode(sequence(lit(0), col("n_partners") - 1)))
        .withColumns(
            {"left": least("block", "partner"), "right": greatest("block", "partner")}
        )
        .repartition(get_shuffle_partitions(blocks.sparkSession), *pair_key)
        .groupBy(*pair_key)
        .applyInArrow(multiply_block_pair, "row bigint, parent bigint, n_links bigint")
    )


def _with_component_roots(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add each ``row``'s component ``root``. Edges are first contracted to star graphs in buckets of bounded size."""

    def contract_edges(bucket: pa.Table) -> pa.Table:
        return pa.table(
            list(
                connected_components(
                    bucket["row"].to_numpy(), bucket["parent"].to_numpy()
                )
            ),
            ["row", "parent"],
        )

    edges = products.filter(col("row") != col("parent"))
    bucket_id = pmod(F.hash("row"), lit(1 + edges.count() // _LINKS_PER_TASK)).alias(
        "lot"
    )
    star_edges = (
        edges.select(bucket_id, "row", "parent")
        .groupBy("lot")
        .applyInArrow(contract_edges, "row bigint, parent bigint")
    )
    roots = find_connected_components(star_edges).withColumnRenamed("node", "row")
    return df.join(roots, "row", "left").withColumn("root", coalesce("root", "row"))


def _summarize_components(distinct_sets: DataFrame, products: DataFrame) -> DataFrame:
    """Return, for each distinct set, the ``first`` document of its component and the ``n_links`` of each copy."""
    degrees = products.groupBy("row").agg(F.sum("n_links").alias("n_links"))
    sets_with_roots = checkpoint_step(
        _with_component_roots(distinct_sets.drop("shingles"), products)
        .join(degrees, "row", "left")
        .withColumn("n_links", coalesce("n_links", lit(0)) + col("copies") - 1)
    )
    first_docs = checkpoint_step(
        sets_with_roots.groupBy("root").agg(F.min("first").alias("first"))
    )
    return (
        sets_with_roots.drop("first")
        .join(first_docs, "root")
        .select(*_SET_HASH, "first", "n_links")
    )


def _join_components_to_documents(
    shingle_sets: DataFrame, components: DataFrame
) -> DataFrame:
    first_key = coalesce("first.key", "key")
    return shingle_sets.join(components, _SET_HASH, "left").select(
        "key.*",
        col("size").alias("n_shingles"),
        first_key["doc_id"].alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        (first_key == col("key")).alias("is_first"),
    )
