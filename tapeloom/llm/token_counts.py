"""Per-section token counts for documents.

Encoding each section separately would count tokens that the model never sees, since tokens merge across
boundaries. Instead, the full text is encoded once. The tokens' character spans are joined to the sections'
spans, and an attribution rule assigns the tokens that overlap multiple sections.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import Literal, NamedTuple, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    struct,
)

from tapeloom.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    from_list_array,
    parent_indices,
    concat_ranges,
    to_list_array,
)
from tapeloom.llm.words import chunk_slices

AttributionRule = Literal["first", "last", "most", "split"]

LINE_PATTERN = r"(?P<line>[^\n]*\n|[^\n]+)"
SENTENCE_PATTERN = r"(?P<sentence>(?:[^.!?\n]+[.!?]*|[.!?]+|\n)\s*)"

TOKEN_COUNTS_SCHEMA = (
    "n_tokens bigint, n_crossing bigint, n_outside bigint, "
    "sections array<struct<name: string, start: bigint, end: bigint, n_tokens: double>>"
)

# Standard byte-level BPE pre-tokenization. Whitespace runs are capped to avoid overflowing the regex engine's stack.
_PRETOKENIZE_PATTERN = r"""(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s{1,500000}(?!\S)|\s+"""


class _Spans(NamedTuple):
    """Code point spans into a chunk's concatenated texts. ``bounds`` holds the offsets that group the spans by text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file, serialized with the tasks so that executors need no local copy."""

    content: bytes
    ending: str

    @classmethod
    def read(cls, filename: str, directory: str | None = None) -> TokenizerFile:
        """Read a ``.tiktoken`` rank file, a ``tokenizers`` JSON file or a SentencePiece ``.model``.

        ``directory`` defaults to ``$TOKENIZER_DIR``.
        """
        path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
        if path.suffix not in _ENCODER_BUILDERS:
            raise ValueError(
                f"{filename} must end in one of {', '.join(_ENCODER_BUILDERS)}"
            )
        return cls(path.read_bytes(), path.suffix)

    def encoder(self) -> Callable[[list[str]], _Spans]:
        """Build a function that maps texts to token spans. Special token strings are encoded as ordinary text."""
        return _ENCODER_BUILDERS[self.ending](self.content)


def count_tokens(
    text: Column | str,
    sections: Column | str,
    tokenizer_file: TokenizerFile,
    rule: AttributionRule = "most",
) -> Column:
    """Return a struct with the text's total ``n_tokens`` and its ordered ``sections``, each with its own ``n_tokens``.

    ``sections`` is either a regular expression, whose matches are named after their capture group, or an array
    column of ``(name, start, end)`` in zero-based code points. Sections are clipped to the text and trimmed so that
    they don't overlap any section that starts earlier. A null start means 0, and a null end makes the section empty.

    ``n_crossing`` counts tokens that overlap multiple sections. ``rule`` attributes such a token to the ``first``
    or ``last`` section, to the one containing ``most`` of its characters (ties go to the first), or will ``split``
    it in proportion to characters. ``n_outside`` counts tokens in no section; together with the section counts it
    sums to the total. A null text is treated as empty, and long texts are encoded in full. Each row's result is
    independent of other rows and columns.
    """
    if rule not in get_args(AttributionRule):
        raise ValueError(f"the rule must be one of {get_args(AttributionRule)}")
    pattern = re.compile(sections) if isinstance(sections, str) else None

    @arrow_udf(TOKEN_COUNTS_SCHEMA)
    def token_counts(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encode = tokenizer_file.encoder()
        for texts, section_lists in batches:
            chunk_counts = []
            for chunk in chunk_slices(texts):
                chunk_texts = texts[chunk].fill_null("")
                strings = chunk_texts.to_pylist()
                chunk_sections = (
                    _find_regex_sections(pattern, strings)
                    if pattern
                    else section_lists[chunk]
                )
                chunk_counts.append(
                    _attribute_tokens(
                        encode(strings),
                        chunk_sections,
                        lengths_to_offsets(pc.utf8_length(chunk_texts).to_numpy()),
                        rule,
                    )
                )
            yield pa.concat_arrays(chunk_counts)

    explicit_sections = lit(None) if pattern else sections
    return token_counts(
        text,
        explicit_sections.cast(
            "array<struct<name: string, start: bigint, end: bigint>>"
        ),
    )


def concat_fields(*fields: str, separator: str = "\n") -> tuple[Column, Column]:
    """Concatenate fields with ``separator``, returning the text and one section per field. Nulls are treated as empty."""
    texts = [coalesce(col(name).cast("string"), lit("")) for name in fields]
    sections, start = [], lit(0)
    for name, text in zip(fields, texts, strict=True):
        end = start + length(text)
        sections.append(
            struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return concat_ws(separator, *texts), array(*sections)


def _build_tiktoken_encoder(content: bytes) -> Callable[[list[str]], _Spans]:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    token_byte_lengths = np.zeros(max(ranks.values()) + 1, np.int32)
    token_byte_lengths[list(ranks.values())] = list(map(len, ranks))

    def encode(texts: list[str]) -> _Spans:
        token_ids = [
            encoding.encode_to_numpy(text, disallowed_special=()) for text in texts
        ]
        byte_offsets = lengths_to_offsets(
            token_byte_lengths.take(np.concatenate(token_ids))
        )
        # A token that covers only part of a multi-byte character spans the whole character.
        cumulative_chars = np.cumsum(
            np.frombuffer("".join(texts).encode(), np.uint8) & 0xC0 != 0x80
        )
        return _Spans(
            cumulative_chars[byte_offsets[:-1]] - 1,
            cumulative_chars[byte_offsets[1:] - 1],
            lengths_to_offsets([len(ids) for ids in token_ids]),
        )

    return encode


def _build_json_encoder(content: bytes) -> Callable[[list[str]], _Spans]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> _Spans:
        return _to_global_offsets(
            texts,
            [
                tokenizer.encode(text, add_special_tokens=False).offsets
                for text in texts
            ],
        )

    return encode


def _build_sentencepiece_encoder(content: bytes) -> Callable[[list[str]], _Spans]:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)

    def encode(texts: list[str]) -> _Spans:
        spans = _to_global_offsets(
            texts,
            [
                processor.encode(text, return_type="offset_mapping")["offsets"]
                for text in texts
            ],
        )
        # A character's leading bytes and the dummy prefix space have zero-width spans. Attribute them to what follows.
        return spans._replace(ends=np.maximum(spans.ends, spans.starts + 1))

    return encode


_ENCODER_BUILDERS = {
    ".tiktoken": _build_tiktoken_encoder,
    ".json": _build_json_encoder,
    ".model": _build_sentencepiece_encoder,
}


def _to_global_offsets(
    texts: list[str], offsets: list[list[tuple[int, int]]]
) -> _Spans:
    """Convert per-text offsets to offsets into the concatenated texts."""
    bounds = lengths_to_offsets([len(token_offsets) for token_offsets in offsets])
    spans = np.array(list(chain.from_iterable(offsets)), np.int64).reshape(-1, 2)
    return _Spans(
        *(
            spans.T
            + lengths_to_offsets([len(text) for text in texts])[parent_indices(bounds)]
        ),
        bounds,
    )


def _find_regex_sections(pattern: re.Pattern, texts: list[str]) -> pa.Array:
    section_lists = [
        [(match.lastgroup, *match.span()) for match in pattern.finditer(text)]
        for text in texts
    ]
    return pa.array(
        section_lists,
        pa.list_(
            pa.struct({"name": pa.string(), "start": pa.int64(), "end": pa.int64()})
        ),
    )


def _attribute_tokens(
    tokens: _Spans,
    section_lists: pa.Array,
    text_offsets: np.ndarray,
    rule: AttributionRule,
) -> pa.StructArray:
    """Range-join tokens to sections and count them. Both are sorted, so binary search finds each token's sections."""
    names, sections = _make_sections_disjoint(section_lists, text_offsets)
    non_empty = np.flatnonzero(sections.ends > sections.starts)
    starts = sections.starts[non_empty]
    ends = sections.ends[non_empty]
    first_section = np.searchsorted(ends, tokens.starts, "right")
    n_sections = np.searchsorted(starts, tokens.ends) - first_section

    crossing = np.flatnonzero(n_sections > 1)
    token_indices = np.repeat(crossing, n_sections[crossing])
    section_indices = concat_ranges(first_section[crossing], n_sections[crossing])
    overlap = np.minimum(
        tokens.ends[token_indices], ends[section_indices]
    ) - np.maximum(tokens.starts[token_indices], starts[section_indices])
    counts = np.zeros(len(names))
    counts[non_empty] = np.bincount(
        first_section[n_sections == 1], minlength=len(non_empty)
    )
    counts[non_empty] += np.bincount(
        section_indices,
        _attribution_weights(token_indices, overlap, rule),
        len(non_empty),
    )

    text_starts = text_offsets[parent_indices(sections.bounds)]
    fields = {
        "name": names,
        "start": sections.starts - text_starts,
        "end": sections.ends - text_starts,
        "n_tokens": counts,
    }
    totals = {
        "n_tokens": np.diff(tokens.bounds),
        "n_crossing": np.diff(np.searchsorted(crossing, tokens.bounds)),
        "n_outside": np.diff(
            np.searchsorted(np.flatnonzero(n_sections < 1), tokens.bounds)
        ),
        "sections": to_list_array(
            pa.record_batch(fields).to_struct_array(), sections.bounds
        ),
    }
    return pa.record_batch(totals).to_struct_array()


def _make_sections_disjoint(
    section_lists: pa.Array, text_offsets: np.ndarray
) -> tuple[pa.Array, _Spans]:
    """Return the section names and spans, sorted by start and trimmed to remove overlaps."""
    sections, bounds = from_list_array(section_lists)
    names, *endpoints = sections.flatten()
    text_starts = text_offsets[parent_indices(bounds)]
    text_lengths = np.diff(text_offsets)[parent_indices(bounds)]
    starts, ends = (
        text_starts + np.clip(endpoint.fill_null(0).to_numpy(), 0, text_lengths)
        for endpoint in endpoints
    )
    order = np.argsort(starts, kind="stable")
    ends = np.maximum.accumulate(np.maximum(starts, ends)[order])
    return names.take(order), _Spans(
        np.maximum(starts[order], np.append(0, ends)[:-1]), ends, bounds
    )


def _attribution_weights(
    token_indices: np.ndarray, overlap: np.ndarray, rule: AttributionRule
) -> np.ndarray:
    """For each sorted (token, section) pair, return the fraction of the token attributed to the section."""
    is_first = run_start_mask(token_indices)
    if rule == "first":
        return is_first
    if rule == "last":
        return np.roll(is_first, -1)
    if rule == "most":
        return is_first[np.argsort(np.lexsort((-overlap, token_indices)))]
    group_ids = np.cumsum(is_first) - 1
    return overlap / np.bincount(group_ids, overlap)[group_ids]
