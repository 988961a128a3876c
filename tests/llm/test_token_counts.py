"""Tests for per-section token counts against a reference tokenizer's offsets, using synthetic texts."""

import os
from random import Random

import pytest
from pyspark.sql.functions import aggregate, col, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tapeloom.llm.jobs import sentence_tokens
from tapeloom.llm.tables import read_corpus
from tapeloom.llm.token_counts import (
    LINE_PATTERN,
    TokenizerFile,
    count_tokens,
    concat_fields,
)
from tapeloom.runtime import create_local_df
from tests.llm.support import make_docs
from tests.support import rows


@pytest.fixture(scope="module")
def ranks():
    return TokenizerFile.read("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def tokenizer():
    hf_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    hf_tokenizer.encode_special_tokens, hf_tokenizer.post_processor = True, None
    return hf_tokenizer


def collect_token_counts(df, *args):
    return [row[0] for row in df.select(count_tokens(*args)).collect()]


@pytest.mark.parametrize("rule", ["first", "last", "most", "split"])
def test_token_attribution_rules_match_brute_force(spark, ranks, tokenizer, rule):
    rng, records, expected = Random(0), [], []
    for _ in range(40):
        text = "".join(
            rng.choices(
                ["information ", "é", "😀", " the", "\n\n", "<|endoftext|>", "12"], k=12
            )
        )
        boundaries = sorted(rng.choices(range(len(text) + 1), k=12))
        spans = [span for span in zip(boundaries, boundaries[1:]) if rng.random() < 0.8]
        records.append(
            (
                text,
                [{"name": "part", "start": start, "end": end} for start, end in spans],
            )
        )
        counts, sections_per_token = [0.0] * len(spans), []
        for start, end in tokenizer.encode(text).offsets:
            overlaps = {
                n: size
                for n, (a, b) in enumerate(spans)
                if (size := min(end, b) - max(start, a)) > 0
            }
            sections_per_token.append(len(overlaps))
            for n, size in overlaps.items():
                section_by_rule = {
                    "first": min(overlaps),
                    "last": max(overlaps),
                    "most": max(overlaps, key=overlaps.get),
                }
                counts[n] += (
                    size / sum(overlaps.values())
                    if rule == "split"
                    else n == section_by_rule[rule]
                )
        expected.append(
            (
                len(sections_per_token),
                sum(n > 1 for n in sections_per_token),
                sections_per_token.count(0),
                pytest.approx(counts),
            )
        )
    df = create_local_df(
        spark,
        records,
        "text string, parts array<struct<name: string, start: int, end: int>>",
    )

    actual = collect_token_counts(df.coalesce(1), "text", col("parts"), ranks, rule)

    assert [
        (*row[:3], [section.n_tokens for section in row.sections]) for row in actual
    ] == expected


@pytest.mark.parametrize("file", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json"])
def test_token_can_span_concatenated_fields(spark, file):
    df = create_local_df(
        spark, [("in", "formation", None)], "head string, body string, note string"
    )
    [counts] = collect_token_counts(
        df,
        *concat_fields("head", "body", "note", separator=""),
        TokenizerFile.read(file),
    )
    assert counts == (
        1,
        1,
        0,
        [("head", 0, 2, 0), ("body", 2, 11, 1), ("note", 11, 11, 0)],
    )


def test_sentencepiece_attributes_byte_fallback_tokens_to_correct_line(spark):
    model_file = TokenizerFile.read("piece_bpe_32k.model")
    processor = SentencePieceProcessor(model_proto=model_file.content)
    texts = ["𠜎\n𠜎", None, "", " ", "  héllo 😀\n\n<s> world ", "word\n" * 10**4]

    actual = collect_token_counts(
        make_docs(spark, enumerate(texts)), "text", LINE_PATTERN, model_file
    )

    assert [section.n_tokens for section in actual[0].sections] == [1 + 4 + 1, 4]
    for text, row in zip(texts, actual, strict=True):
        assert (
            row.n_tokens
            == sum(section.n_tokens for section in row.sections)
            == len(processor.encode(text or ""))
        )


def test_invalid_sections_are_clamped_to_text_bounds_without_overlap(spark, ranks):
    sections_sql = (
        "array(('late', 5, 99), ('early', NULL, 7), NULL, ('reversed', 9, 2))"
    )
    df = spark.sql(
        f"SELECT 'one two three' AS text, {sections_sql} AS parts UNION ALL SELECT 'one', NULL"
    )
    assert collect_token_counts(df, "text", col("parts"), ranks) == [
        (
            3,
            0,
            0,
            [
                ("early", 0, 7, 2),
                (None, 7, 7, 0),
                ("late", 7, 13, 1),
                ("reversed", 13, 13, 0),
            ],
        ),
        (1, 0, 1, []),
    ]


def test_handles_null_empty_duplicate_and_very_long_texts(spark, ranks):
    long_records = [(3, "word\n" * 10**5), (4, " " * 1_100_000 + "a")]
    docs = make_docs(
        spark, [(None, None), (1, ""), (2, "a\nb"), (2, "a\nb"), *long_records]
    )
    actual = collect_token_counts(docs, "text", LINE_PATTERN, ranks)

    assert [(row.n_tokens, len(row.sections)) for row in actual] == [
        *[(0, 0)] * 2,
        *[(3, 2)] * 2,
        (200_000, 100_000),
        (1_100_000, 1),
    ]
    assert collect_token_counts(make_docs(spark, []), "text", LINE_PATTERN, ranks) == []


def test_job_counts_all_tokens_and_assigns_each_to_one_sentence(
    spark, sample_dir, tokenizer
):
    docs = rows(read_corpus(spark, sample_dir, "documents"), "doc_id", "text")
    sentence_token_sum = aggregate(
        "sections.n_tokens", lit(0.0), lambda acc, n: acc + n
    )

    actual = rows(
        sentence_tokens(spark, sample_dir).select(
            "doc_id", "n_tokens", sentence_token_sum
        )
    )

    assert actual == [
        (doc_id, *[len(tokenizer.encode(text))] * 2) for doc_id, text in docs
    ]
