"""Passage-level deduplication: find and remove exact and near-duplicate passages of earlier documents.

1. Each text is sampled by winnowing, which selects the same positions in identical word sequences. Each
   position yields a short seed, which tolerates edits, and a passage-length seed, which avoids spurious
   matches on common phrases.
2. Each seed is joined only to its first occurrence in the corpus, so the match count is linear: a passage
   shared by a million documents produces a million matches.
3. The matches between two documents are chained, and each chain is aligned using only the surrounding words.
4. This first pass finds most duplicates cheaply. A second pass searches the remaining words, using every
   short seed and all earlier documents that contain it; see ``contexts``.

To limit disk usage, each step shuffles only the texts it affects, and a seed is resolved in the first bucket
it is sent to, unless it is frequent enough to be spread across several buckets.
Seeds and matches stay packed in binary batches until chaining, because per-row overhead would exceed the search cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    greatest,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tapeloom.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    deserialize_record_lists,
    from_list_array,
    group_indices,
    parent_indices,
    concat_ranges,
    serialize_record_lists,
    to_records,
)
from tapeloom.llm.chaining import MAX_ALIGNMENT_WORDS, Match, Passage, align_chains
from tapeloom.llm.contexts import (
    MARKED_SEED_DTYPE,
    SEED_COUNTS_SCHEMA,
    find_context_matches,
    tally,
)
from tapeloom.llm.exchange import (
    PACKED_RECORDS_SCHEMA,
    append_deferred_records,
    estimate_bucket_count,
    route_deferred_records,
    process_duplicate_keys,
)
from tapeloom.llm.frames import (
    document_key,
    hash_join_documents,
    checkpoint_result,
    checkpoint_step,
)
from tapeloom.llm.matches import MATCH_DTYPE, chain_matches, pack_matches
from tapeloom.llm.words import (
    HashLists,
    hash_spans,
    rebatch_by_text_size,
    chunk_slices,
    concat_text_bytes,
    split_words,
    word_byte_mask,
)
from tapeloom.operators.frames import union_by_name, make_unique_column_name
from tapeloom.operators.sieve import BloomFilter, split_by_bloom_filters
from tapeloom.sizing import get_shuffle_partitions

# Second-pass seeds are larger than the text itself, so process them in waves that each free their disk space.
_N_WAVES = 2
_POSITION_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("length", "<i2")])
_SEED_DTYPE = np.dtype([("key", "<i8"), *_POSITION_DTYPE.descr, ("scattered", "?")])
_WORD_DTYPE = np.dtype("<i4")
_PASSAGE_COLUMNS = ("doc_id", "text_hash", "source_id", *Passage._fields)


@dataclass(frozen=True)
class PassageDedupConfig:
    """Matching thresholds: a duplicate passage has at least ``min_words`` words, ``percent`` percent of them unedited.

    The first pass samples one seed of ``seed_words`` words from every ``window`` consecutive seeds; the second
    pass uses all of them. Exact duplicates are always found. A near-duplicate is aligned if it contains two
    intact, collinear, non-overlapping seeds. When several sources share exactly the same seeds with a position,
    only the first is used.
    """

    min_words: int = 43
    percent: int = 80
    seed_words: int = 5
    window: int = 8

    def __post_init__(self) -> None:
        if (
            min(self.seed_words, self.window) < 1
            or self.min_words < self.seed_words + self.window
        ):
            raise ValueError("a passage must be longer than a window of seeds")


def find_duplicate_passages(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return one row per passage that a document shares with a source document, which has a lower ``doc_id``.

    ``doc_id`` and ``text_hash`` (the ``xxhash64`` of the text) identify the document. ``start`` and ``end``
    are zero-based word offsets, end exclusive; ``source_id``, ``source_start`` and ``source_end`` locate the
    passage in the source. ``n_edits`` is the number of differing words. A document's passages may overlap.

    Words are split on ASCII whitespace, with A to Z lowercased. Rows with a null id or text are skipped.
    Rows with the same id are never matched to each other, so duplicate rows count once. Other columns
    are ignored, and empty input produces empty output.
    """
    rows = docs.select(col("doc_id").cast("bigint"), "text")
    texts = rows.dropna()
    first_pass_min_span = config.min_words // 3
    second_pass_min_span = min(2 * config.seed_words, first_pass_min_span)
    max_drift = config.min_words * (100 - config.percent) // 100

    def chain_and_align(matches: DataFrame, min_span: int) -> DataFrame:
        return _align_passages(
            _with_context_words(
                checkpoint_step(chain_matches(matches, config.min_words, min_span)),
                texts,
            ),
            config,
        )

    def run_first_pass(n_buckets: int) -> DataFrame:
        return chain_and_align(
            _collect_seed_matches(
                checkpoint_step(_find_shared_seeds(texts, config, n_buckets)), n_buckets
            ),
            first_pass_min_span,
        )

    def run_both_passes() -> DataFrame:
        n_buckets = estimate_bucket_count(texts)
        first_pass_passages = checkpoint_result(
            docs.sparkSession, partial(run_first_pass, n_buckets)
        )
        seeds = _find_marked_seeds(
            texts, _number_text_variants(rows), first_pass_passages, config, n_buckets
        )
        matches = find_context_matches(
            seeds,
            config.seed_words,
            config.min_words,
            max_drift,
            second_pass_min_span,
            n_buckets,
        )
        return first_pass_passages.union(
            chain_and_align(matches, second_pass_min_span)
        ).distinct()

    return checkpoint_result(docs.sparkSession, run_both_passes)


def remove_duplicate_passages(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Remove the passages found by ``find_duplicate_passages`` from ``text``, including their trailing whitespace.

    Keeps every row and adds ``n_removed_words`` and the sorted ``source_ids`` of the removed passages.
    A null text or one without duplicate passages is unchanged; a fully duplicated text is left with no words.
    """

    @arrow_udf("text string, n_words bigint")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_cut(texts[chunk], spans[chunk]) for chunk in chunk_slices(texts)]
        )

    key_col, spans_col, sources_col, cleaned_col = (
        make_unique_column_name(docs, base_name)
        for base_name in ("key", "spans", "sources", "rest")
    )
    spans_by_document = duplicates.groupBy(
        struct("doc_id", "text_hash").alias(key_col)
    ).agg(
        collect_set(array("start", "end")).alias(spans_col),
        collect_set("source_id").alias(sources_col),
    )
    output_columns = {
        "text": coalesce(col(cleaned_col)["text"], "text"),
        "n_removed_words": col(cleaned_col)["n_words"],
        "source_ids": sort_array(coalesce(sources_col, array())),
    }
    return (
        _left_join_findings(
            docs.withColumn(key_col, document_key()), spans_by_document, key_col
        )
        .withColumn(
            cleaned_col,
            remove_spans(when(col(spans_col).isNotNull(), col("text")), spans_col),
        )
        .withColumns(output_columns)
        .drop(key_col, spans_col, sources_col, cleaned_col)
    )


def _left_join_findings(
    docs: DataFrame, findings: DataFrame, join_key: str
) -> DataFrame:
    """Left join ``findings`` to ``docs``, using a Bloom filter so that nearly all unmatched documents skip the shuffle."""
    findings = checkpoint_step(findings)
    candidates, unmatched = split_by_bloom_filters(
        docs, BloomFilter(findings, [join_key])
    )
    return union_by_name(
        hash_join_documents(candidates, findings, join_key, "left"), unmatched
    )


def _find_shared_seeds(
    texts: DataFrame, config: PassageDedupConfig, n_buckets: int
) -> DataFrame:
    def extract_seeds(
        doc_ids: np.ndarray, batch: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = split_words(batch)
        positions = _winnow(words, offsets, config)
        rows = np.searchsorted(offsets, positions, "right") - 1
        selected = np.append(
            np.arange(len(positions)),
            np.flatnonzero(positions + config.min_words <= offsets[rows + 1]),
        )
        lengths = np.where(
            np.arange(len(selected)) < len(positions),
            config.seed_words,
            config.min_words,
        )
        positions = positions[selected]
        rows = rows[selected]
        keys = hash_spans(words, positions, positions + lengths)
        records = np.empty(len(keys), _SEED_DTYPE)
        records["key"], records["doc_id"] = keys.view(np.int64), doc_ids[rows]
        records["start"], records["length"] = positions - offsets[rows], lengths
        return keys, records

    schema = f"{PACKED_RECORDS_SCHEMA}, key bigint, source_id bigint, source_start int, last_id bigint"
    return process_duplicate_keys(
        texts,
        extract_seeds,
        _SEED_DTYPE,
        n_buckets,
        partial(_match_first_occurrences, n_buckets=n_buckets),
        schema,
    )


def _match_first_occurrences(seeds: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Match each seed in a bucket to its first occurrence and return the packed matches.

    A seed that also occurs in other buckets is deferred instead: its positions are serialized along with its
    first occurrence and last document id in this bucket.
    """
    order, offsets = group_indices(seeds["key"])
    seeds = seeds.take(order)
    group_starts = offsets[:-1]
    group_ids = parent_indices(offsets)
    first_ids = np.minimum.reduceat(seeds["doc_id"], group_starts)
    in_later_doc = seeds["doc_id"] > first_ids[group_ids]
    first_starts = np.minimum.reduceat(
        np.where(in_later_doc, np.iinfo(np.int32).max, seeds["start"]), group_starts
    )
    first_occurrences = {"source_id": first_ids, "source_start": first_starts}
    is_scattered = np.logical_or.reduceat(seeds["scattered"], group_starts)

    resolved = np.flatnonzero(in_later_doc & ~is_scattered[group_ids])
    matches = to_records(
        MATCH_DTYPE,
        seeds.take(resolved),
        **{
            name: column[group_ids[resolved]]
            for name, column in first_occurrences.items()
        },
    )
    packed_positions = serialize_record_lists(
        to_records(_POSITION_DTYPE, seeds.compress(is_scattered[group_ids])),
        lengths_to_offsets(np.diff(offsets)[is_scattered]),
    )
    partial_aggregates = {
        "key": seeds["key"][group_starts],
        **first_occurrences,
        "last_id": np.maximum.reduceat(seeds["doc_id"], group_starts),
    }
    deferred = {"records": packed_positions} | {
        name: column[is_scattered] for name, column in partial_aggregates.items()
    }
    return append_deferred_records(pack_matches(matches, n_buckets), deferred)


def _number_text_variants(docs: DataFrame) -> DataFrame:
    """For each duplicated ``doc_id``, number its distinct texts and ``count`` the rows with each text."""
    duplicate_ids = checkpoint_step(
        docs.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    keys = (
        docs.dropna()
        .select("doc_id", document_key().alias("key"))
        .join(duplicate_ids, "doc_id")
        .select("key")
    )
    variant = (
        row_number().over(Window.partitionBy("key.doc_id").orderBy("key.text_hash")) - 1
    )
    return checkpoint_step(keys.groupBy("key").count().withColumn("variant", variant))


def _find_marked_seeds(
    texts: DataFrame,
    variants: DataFrame,
    known_passages: DataFrame,
    config: PassageDedupConfig,
    n_buckets: int,
) -> DataFrame:
    """Find all repeated short seeds, marking a seed ``open`` if any of its words is not covered by ``known_passages``.

    Seeds in the interior of an exact duplicate are skipped, because the source has them in the same context.
    ``variants`` distinguishes texts that share an id, and duplicate rows emit their seeds only once.
    """

    def extract_seeds(
        wave: int,
        doc_ids: np.ndarray,
        batch: pa.Array,
        variants: pa.Array,
        spans: pa.Array,
    ) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = split_words(batch)
        passages, passage_offsets = from_list_array(spans)
        starts, ends = (
            passages.field(name).to_numpy() + offsets[parent_indices(passage_offsets)]
            for name in ("start", "end")
        )
        cumulative_uncovered = lengths_to_offsets(
            ~_span_coverage_mask(starts, ends, len(words))
        )
        margin = config.min_words + config.seed_words
        is_long_exact = (passages.field("n_edits").to_numpy() == 0) & (
            ends - starts > 2 * margin
        )
        positions = concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - config.seed_words + 1, 0)
        )
        positions = positions[
            ~_span_coverage_mask(
                starts[is_long_exact] + margin, ends[is_long_exact] - margin, len(words)
            )[positions]
        ]
        keys = hash_spans(words, positions, positions + config.seed_words)
        in_wave = np.flatnonzero(keys % _N_WAVES == wave)
        positions = positions[in_wave]
        keys = keys[in_wave]
        rows = parent_indices(offsets)[positions]
        records = np.empty(len(keys), MARKED_SEED_DTYPE)
        records["key"], records["doc_id"] = keys.view(np.int64), doc_ids[rows]
        records["variant"], records["start"] = (
            variants.fill_null(0).to_numpy()[rows],
            positions - offsets[rows],
        )
        records["open"] = (
            cumulative_uncovered[positions + config.seed_words]
            > cumulative_uncovered[positions]
        )
        context_starts = np.maximum(positions - config.min_words, offsets[rows])
        records["near_open"] = (
            cumulative_uncovered[np.minimum(positions + margin, offsets[rows + 1])]
            > cumulative_uncovered[context_starts]
        )
        return keys, records

    keyed = texts.withColumn("key", document_key())
    spans = known_passages.groupBy(struct("doc_id", "text_hash").alias("key")).agg(
        collect_set(struct("start", "end", "n_edits")).alias("spans")
    )
    annotated = _left_join_findings(keyed, spans.join(variants, "key", "full"), "key")
    is_duplicate = coalesce("count", lit(1)) > 1
    if not variants.filter(is_duplicate).isEmpty():
        annotated = union_by_name(
            annotated.filter(~is_duplicate),
            annotated.filter(is_duplicate).dropDuplicates(["key"]),
        )
    count_seeds = partial(tally, n_buckets=n_buckets)

    def process_wave(wave: int) -> DataFrame:
        extract = partial(extract_seeds, wave)
        buckets_per_wave = -(-n_buckets // _N_WAVES)
        return process_duplicate_keys(
            annotated,
            extract,
            MARKED_SEED_DTYPE,
            buckets_per_wave,
            count_seeds,
            SEED_COUNTS_SCHEMA,
            ("variant", "spans"),
        )

    return union_by_name(
        *(checkpoint_step(process_wave(wave)) for wave in range(_N_WAVES))
    )


def _span_coverage_mask(
    starts: np.ndarray, ends: np.ndarray, n_positions: int
) -> np.ndarray:
    """Return a boolean mask of the positions covered by at least one span."""
    endpoints = np.concatenate(([0], starts, ends))
    order = np.argsort(endpoints, kind="stable")
    depths = np.cumsum(np.repeat([0, 1, -1], [1, len(starts), len(ends)])[order])
    return np.repeat(depths > 0, np.diff(endpoints[order], append=n_positions))


def _winnow(
    words: np.ndarray, offsets: np.ndarray, config: PassageDedupConfig
) -> np.ndarray:
    """Return the positions of the seeds with the minimum hash in each window of a text; ties go to the first."""
    positions = np.arange(max(len(words) - config.seed_words + 1, 0))
    window_minima = (
        hash_spans(words, positions, positions + config.seed_words) << 32
    ).view(np.int64) | positions
    for _ in range(config.window - 1):
        window_minima = np.minimum(window_minima[:-1], window_minima[1:])
    n_windows = np.maximum(np.diff(offsets) - config.seed_words - config.window + 2, 0)
    selected = window_minima[concat_ranges(offsets[:-1], n_windows)] % 2**32
    return selected[run_start_mask(selected)]


def _collect_seed_matches(seeds: DataFrame, n_buckets: int) -> DataFrame:
    """Return the packed matches between each seed and its first occurrence, where that is in another document."""
    deferred = seeds.filter(col("bucket").isNull())
    first_occurrences = checkpoint_step(
        deferred.groupBy("key")
        .agg(
            F.min(struct("source_id", "source_start")).alias("first"),
            F.max("last_id").alias("last_id"),
        )
        .filter(col("first.source_id") < col("last_id"))
        .select("key", "first.*")
    )
    joined = deferred.select("key", "records").join(first_occurrences, "key")
    packed_matches = route_deferred_records(
        joined, _POSITION_DTYPE, MATCH_DTYPE, partial(pack_matches, n_buckets=n_buckets)
    )
    return packed_matches.union(
        seeds.filter(col("bucket").isNotNull()).select(*packed_matches.columns)
    )


def _with_context_words(chains: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach the word hashes within alignment range of each chain, from both the document and the source."""

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words, offsets = split_words(batch["text"])
            yield batch.drop_columns("text").append_column(
                "words", serialize_record_lists(words.astype(_WORD_DTYPE), offsets)
            )

    def build_context_range(id_col: str, start_field: str) -> Column:
        first = col("chain")[0]
        last = element_at("chain", -1)
        begin = greatest(first[start_field] - MAX_ALIGNMENT_WORDS, lit(0))
        n_words = last[start_field] + last["length"] + MAX_ALIGNMENT_WORDS - begin
        return struct(
            col(id_col).alias("owner"), begin.alias("begin"), n_words.alias("n_words")
        )

    keyed_texts = texts.select(col("doc_id").alias("owner"), "text")
    referenced_ids = chains.select(
        explode(array("doc_id", "source_id")).alias("owner")
    ).distinct()
    candidate_texts, _ = split_by_bloom_filters(
        keyed_texts, BloomFilter(referenced_ids, ["owner"])
    )
    word_hashes = candidate_texts.select(
        "owner", xxhash64("text").alias("text_hash"), "text"
    ).mapInArrow(hash_words, "owner bigint, text_hash bigint, words binary")
    context_words = substring(
        "words",
        col("begin") * _WORD_DTYPE.itemsize + 1,
        col("n_words") * _WORD_DTYPE.itemsize,
    )
    excerpt = struct("text_hash", "begin", context_words.alias("words"))
    chain_key = ["doc_id", "source_id", "chain"]
    return (
        chains.select(
            "*",
            inline(
                array(
                    build_context_range("doc_id", "start"),
                    build_context_range("source_id", "source_start"),
                )
            ),
        )
        .join(word_hashes.hint("merge"), "owner")
        .select(*chain_key, "owner", excerpt.alias("excerpt"))
        .repartition(get_shuffle_partitions(chains.sparkSession), *chain_key)
        .groupBy(*chain_key)
        .agg(
            collect_set(when(col("owner") == col("doc_id"), col("excerpt"))).alias(
                "own"
            ),
            collect_set(when(col("owner") == col("source_id"), col("excerpt"))).alias(
                "source"
            ),
        )
        .withColumn("own", explode("own"))
        .withColumn("source", explode("source"))
    )


def _align_passages(chains: DataFrame, config: PassageDedupConfig) -> DataFrame:
    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            excerpts = doc_excerpt, _ = batch["own"], batch["source"]
            doc_words, source_words = (
                HashLists(
                    *deserialize_record_lists(excerpt.field("words"), _WORD_DTYPE)
                )
                for excerpt in excerpts
            )
            excerpt_starts = np.column_stack(
                [excerpt.field("begin").to_numpy() for excerpt in excerpts]
            )
            match_structs, offsets = from_list_array(batch["chain"])
            matches = np.column_stack(
                [match_structs.field(name).to_numpy() for name in Match._fields]
            )
            matches[:, :2] -= excerpt_starts[parent_indices(offsets)]
            rows, spans = align_chains(
                doc_words,
                source_words,
                parent_indices(offsets),
                matches,
                config.percent,
            )
            spans[:, :4] += np.repeat(excerpt_starts[rows], 2, axis=1)
            id_columns = [
                column.take(rows)
                for column in (
                    batch["doc_id"],
                    doc_excerpt.field("text_hash"),
                    batch["source_id"],
                )
            ]
            meets_min_length = spans[:, 1] - spans[:, 0] >= config.min_words
            yield pa.record_batch(
                [*id_columns, *spans.T.copy()], list(_PASSAGE_COLUMNS)
            ).filter(meets_min_length)

    return chains.mapInArrow(
        align_batches, ", ".join(f"{name} bigint" for name in _PASSAGE_COLUMNS)
    )


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the given word spans from each text, returning the remaining text and the number of words removed."""
    data, byte_offsets = concat_text_bytes(texts)
    word_starts = np.flatnonzero(np.diff(word_byte_mask(data), prepend=False))[::2]
    word_offsets = np.searchsorted(word_starts, byte_offsets)
    span_pairs, span_offsets = from_list_array(spans)
    rows = parent_indices(span_offsets)
    separator_positions = byte_offsets[1:] - 1
    word_spans = np.minimum(
        span_pairs.flatten().to_numpy().reshape(-1, 2).T + word_offsets[rows],
        word_offsets[rows + 1],
    )
    n_removed_words = np.diff(
        lengths_to_offsets(_span_coverage_mask(*word_spans, len(word_starts)))[
            word_offsets
        ]
    )
    keep_mask = ~_span_coverage_mask(
        *np.minimum(
            np.append(word_starts, len(data))[word_spans], separator_positions[rows]
        ),
        len(data),
    )
    keep_mask[separator_positions] = False
    sizes = np.add.reduceat(keep_mask, byte_offsets[:-1], dtype=np.int32)
    cleaned_texts = pc.if_else(
        texts.is_valid(),
        serialize_record_lists(data[keep_mask], lengths_to_offsets(sizes)).view(
            pa.string()
        ),
        None,
    )
    return pa.StructArray.from_arrays(
        [cleaned_texts, n_removed_words], ["text", "n_words"]
    )
