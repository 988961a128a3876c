"""Tests for match chaining, alignment and passage deduplication, using synthetic texts."""

from random import Random

from hypothesis import given
from hypothesis import strategies as st

from tapeloom.llm.chaining import (
    MAX_ALIGNMENT_WORDS,
    Match,
    Passage,
    _iter_wavefronts,
    _extend_alignment,
    align_chain,
    compute_chain_scores,
    build_chains,
    drop_covered_matches,
)
from tapeloom.llm.jobs import deduplicated_passages
from tapeloom.llm.passages import find_duplicate_passages, remove_duplicate_passages
from tapeloom.llm.tables import read_corpus
from tapeloom.session import changed_settings
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_docs,
    apply_random_edits,
    random_words,
    words_of,
)
from tests.support import assert_same_rows, largest_shuffle_reads, rows

MATCHES = st.lists(
    st.builds(Match, st.integers(0, 150), st.integers(0, 150), st.integers(1, 12)),
    max_size=25,
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def get_covered_positions(matches):
    return {position for match in matches for position in range(match.start, match.end)}


@given(MATCHES)
def test_fenwick_tree_chain_scores_match_brute_force(matches):
    best = {}
    for match in sorted(matches):
        gaps = {
            prev: (match.start - prev.end, match.source_start - prev.source_end)
            for prev in best
        }
        best[match] = 8 * match.length + max(
            [0, *(best[prev] - sum(gap) for prev, gap in gaps.items() if min(gap) >= 0)]
        )

    assert compute_chain_scores(matches)[0] == [best[match] for match in matches]
    assert sorted(
        match for chain in build_chains(matches) for match in chain
    ) == sorted(matches)


@given(MATCHES)
def test_drop_covered_matches_preserves_coverage(matches):
    remaining = drop_covered_matches(matches, 6)
    assert get_covered_positions(remaining) == get_covered_positions(matches)
    assert get_covered_positions(
        m for m in remaining if m.length >= 6
    ) == get_covered_positions(m for m in matches if m.length >= 6)


def test_alignment_spans_edits_extends_both_ends_and_splits_at_unrelated_text():
    source = list(range(100))
    words = [
        -1,
        *source[5:20],
        -2,
        *source[21:30],
        *source[32:50],
        *range(-30, -10),
        *source[50:70],
        -3,
    ]
    chain = [Match(6, 10, 5), Match(30, 36, 5), Match(70, 56, 5), Match(80, 90, 5)]
    assert list(align_chain(words, source, chain, 80)) == [
        Passage(1, 44, 5, 50, 3),
        Passage(64, 84, 50, 70, 0),
    ]


def test_extend_alignment_matches_full_wavefront_search():
    rng = Random(5)
    for _ in range(3000):
        vocab_size, edit_rate = rng.choice([2, 5, 50, 10**6]), rng.choice(
            [0.05, 0.2, 0.3, 1]
        )
        source = [rng.randrange(vocab_size) for _ in range(rng.randrange(65))]
        words = [-1] * rng.choice([0, 0, rng.randrange(12)])
        for word in source[len(words) :]:
            new_word = rng.randrange(vocab_size)
            words += (
                rng.choice([[], [new_word], [word, new_word]])
                if rng.random() < edit_rate
                else [word]
            )
        percent = rng.choice([60, 80, 80, 100])
        assert (
            _extend_alignment(words, source, percent)
            == max(_iter_wavefronts(words, source, percent))[1:]
        )


def test_unique_texts_and_unqueried_seeds_are_not_shuffled_as_rows(spark):
    rng = Random(6)
    texts = [" ".join(random_words(rng, 90)) for _ in range(400)]
    docs = make_docs(spark, enumerate(texts + texts[:40]))

    with changed_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "1",
        },
    ):
        with largest_shuffle_reads(spark) as detection_reads:
            passages_df = find_duplicate_passages(docs)
        with largest_shuffle_reads(spark) as removal_reads:
            removed_counts = rows(
                remove_duplicate_passages(docs, passages_df),
                "doc_id",
                "n_removed_words",
            )

    assert removed_counts == [(n, 90 * (n >= 400)) for n in range(440)]
    assert 0 < max(detection_reads) < 40 * 90
    assert 0 < max(removal_reads) < len(texts) / 2


def test_seeds_of_frequent_line_are_not_shuffled_individually(spark):
    rng = Random(7)
    line = random_words(rng, 40)
    passage = random_words(rng, 120)
    texts = [line + random_words(rng, 70) + passage for _ in range(300)]
    docs = make_docs(spark, enumerate(map(" ".join, texts)))

    with changed_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "1",
        },
    ):
        with largest_shuffle_reads(spark) as shuffle_reads:
            passages_df = find_duplicate_passages(docs)

    remaining_words = {
        doc_id: text.split()
        for doc_id, text in rows(
            remove_duplicate_passages(docs, passages_df), "doc_id", "text"
        )
    }
    assert remaining_words == {
        n: words[:110] if n else words for n, words in enumerate(texts)
    }
    assert 0 < max(shuffle_reads) < 10 * len(texts)


def test_align_chain_matches_wavefront_search_of_gap_and_both_ends():
    rng = Random(8)
    for _ in range(1500):
        vocab_size, edit_rate = rng.choice([2, 5, 50, 10**6]), rng.choice(
            [0.05, 0.2, 0.3, 1]
        )
        percent = rng.choice([60, 80, 80, 100])
        source_parts = [
            [rng.randrange(vocab_size) for _ in range(rng.randrange(n))]
            for n in (65, 12, 65)
        ]
        doc_parts = [[], [], []]
        for doc_part, source_part in zip(doc_parts, source_parts):
            for word in source_part:
                new_word = rng.randrange(vocab_size)
                doc_part += (
                    rng.choice([[], [new_word], [word, new_word]])
                    if rng.random() < edit_rate
                    else [word]
                )
        gap_edits = [
            edits
            for _, i, j, edits in _iter_wavefronts(
                doc_parts[1], source_parts[1], percent
            )
            if not doc_parts[1][i:] + source_parts[1][j:]
        ]
        words, source = (
            [*head[::-1], *[-1] * 60, *gap, *[-2] * 60, *tail]
            for head, gap, tail in (doc_parts, source_parts)
        )
        chain = [Match(words.index(word), source.index(word), 60) for word in (-1, -2)]

        passages = list(align_chain(words, source, chain, percent))

        backward, forward = (
            max(
                _iter_wavefronts(
                    doc_parts[n][:MAX_ALIGNMENT_WORDS], source_parts[n], percent
                )
            )[1:]
            for n in (0, 2)
        )
        assert (
            chain[0].start - passages[0].start,
            chain[0].source_start - passages[0].source_start,
        ) == backward[:2]
        assert (
            passages[-1].end - chain[1].end,
            passages[-1].source_end - chain[1].source_end,
        ) == forward[:2]
        if gap_edits and (percent < 100 or not gap_edits[0]):
            assert [passage.n_edits for passage in passages] == [
                backward[2] + gap_edits[0] + forward[2]
            ]
        else:
            assert len(passages) == 2


def test_duplicate_rows_do_not_affect_detected_passages(spark):
    rng = Random(9)
    lines = [random_words(rng, 12) for _ in range(5)]
    pages = (
        apply_random_edits(
            rng, [word for line in rng.choices(lines, k=6) for word in line], 4
        )
        for _ in range(150)
    )
    records = list(enumerate(map(" ".join, pages), -20))

    baseline, with_duplicates = (
        rows(find_duplicate_passages(make_docs(spark, dataset)))
        for dataset in (records, records * 2 + records[::3])
    )

    assert len(baseline) > 20
    assert_same_rows(with_duplicates, baseline)


def test_removes_duplicate_passages_from_later_documents_and_preserves_other_text(
    spark,
):
    rng = Random(0)
    passage, short_text, long_text = (
        " ".join(random_words(rng, count)) for count in (50, 30, 60_000)
    )
    halves = " ".join(passage.split()[:30]), " ".join(passage.split()[20:])
    unchanged = [
        *enumerate(halves),
        (2, f"first {passage}"),
        (3, short_text),
        (4, f"{short_text} again"),
        (5, long_text),
        (6, None),
    ]
    unchanged += [
        (7, ""),
        (None, passage),
        (8, "la " * 5000),
        (9, "shares its id with a copy"),
    ]
    expected_changes = {
        (9, f" before\n{passage.upper()}\nafter"): (" before\nafter", 50, [2]),
        (10, f"{long_text} own {passage}"): ("own ", 60_050, [2, 5]),
        (11, "la " * 7000): ("", 7000, [8]),
    }
    expected_changes |= {
        (n, f"w{n} {passage}"): (f"w{n} ", 50, [2]) for n in range(20, 320)
    }
    records = [*unchanged, *expected_changes, unchanged[2], *list(expected_changes)[:1]]
    docs = make_docs(spark, records)

    result_df = remove_duplicate_passages(docs, find_duplicate_passages(docs))

    expected = [
        (doc_id, *expected_changes.get((doc_id, text), (text, 0, [])))
        for doc_id, text in records
    ]
    assert_same_rows(
        rows(result_df, "doc_id", "text", "n_removed_words", "source_ids"), expected
    )
    assert_clashing_columns_preserved(result_df)


def test_detects_edited_passages_with_valid_alignments(spark):
    rng = Random(1)
    sources = [random_words(rng, 160) for _ in range(60)]
    copies = [
        random_words(rng, 25)
        + apply_random_edits(rng, words[30:130], 6)
        + random_words(rng, 9)
        for words in sources
    ]
    texts = sources + copies

    passages = find_duplicate_passages(
        make_docs(spark, enumerate(map(" ".join, texts)))
    ).collect()

    long_match_pairs = {
        (row.doc_id, row.source_id) for row in passages if row.end - row.start >= 85
    }
    assert long_match_pairs == {(n + 60, n) for n in range(60)}
    for row in passages:
        words, source = (
            texts[row.doc_id][row.start : row.end],
            texts[row.source_id][row.source_start : row.source_end],
        )
        assert (
            edit_distance(words, source)
            <= row.n_edits
            <= 0.1 * (len(words) + len(source))
        )


def test_detects_edited_passage_whose_parts_appear_in_earlier_documents(spark):
    rng = Random(2)
    texts = []
    for _ in range(20):
        head = random_words(rng, 30)
        tail = random_words(rng, 30)
        texts += [head, tail, head + tail, [*head[:20], "changed", *head[21:], *tail]]

    passages_df = find_duplicate_passages(
        make_docs(spark, enumerate(map(" ".join, texts)))
    )

    expected = [(n + 3, n + 2, 0, 60, 1) for n in range(0, 80, 4)]
    assert_same_rows(
        rows(passages_df, "doc_id", "source_id", "start", "end", "n_edits"), expected
    )


def test_finds_correct_source_among_many_partial_matches(spark):
    rng = Random(3)
    lines = [random_words(rng, 16) for _ in range(3)]
    unrelated = random_words(rng, 70)

    def make_page(missing_line=None):
        parts = (
            random_words(rng, 16) if n == missing_line else line
            for n, line in enumerate(lines)
        )
        return [word for part in parts for word in (*part, *random_words(rng, 1))]

    texts = [
        unrelated,
        *(make_page(n % 3) for n in range(300)),
        make_page(),
        *(make_page(n % 3) for n in range(300)),
    ]
    records = [*enumerate(texts), (1000, make_page()), (1000, unrelated)]

    passages_df = find_duplicate_passages(
        make_docs(spark, ((doc_id, " ".join(words)) for doc_id, words in records))
    )

    assert_same_rows(
        rows(passages_df, "doc_id", "source_id", "start", "end"),
        [(1000, 0, 0, 70), (1000, 301, 0, 50)],
    )


def test_detects_short_heavily_edited_passages(spark):
    rng = Random(4)
    every_eighth_word = range(7, 60, 8)
    all_but_two_seeds = (5, *range(11, 60, 5))
    sources = [random_words(rng, 61) for _ in range(80)]
    copies = [
        [
            f"changed{n}" if position in edit_positions else word
            for position, word in enumerate(source)
        ]
        for n, (source, edit_positions) in enumerate(
            zip(sources, [every_eighth_word, all_but_two_seeds] * 40)
        )
    ]

    passages_df = find_duplicate_passages(
        make_docs(spark, enumerate(map(" ".join, sources + copies)))
    )

    assert_same_rows(
        rows(passages_df, "doc_id", "source_id", "start", "end"),
        [(n + 80, n, 0, 61) for n in range(80)],
    )


def test_empty_input_returns_empty_result(spark):
    docs = make_docs(spark, [])
    assert remove_duplicate_passages(docs, find_duplicate_passages(docs)).isEmpty()


def test_job_flags_all_50_word_duplicates_and_no_unique_documents(spark, sample_dir):
    docs = [
        (n, words_of(text))
        for n, text in rows(
            read_corpus(spark, sample_dir, "documents"), "doc_id", "text"
        )
    ]

    def ids_with_duplicate_ngrams(length):
        first_seen = {}
        ngrams = (
            (doc_id, ngram)
            for doc_id, words in docs
            for ngram in zip(*(words[i:] for i in range(length)))
        )
        return {
            doc_id
            for doc_id, ngram in ngrams
            if first_seen.setdefault(hash(ngram), doc_id) != doc_id
        }

    flagged_ids = {
        doc_id
        for doc_id, hit in rows(
            deduplicated_passages(spark, sample_dir), "doc_id", "has_repeats"
        )
        if hit
    }

    assert (
        set()
        < ids_with_duplicate_ngrams(50)
        <= flagged_ids
        <= ids_with_duplicate_ngrams(12)
    )
