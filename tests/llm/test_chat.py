"""Tests for chat windowing against a pure-Python reference implementation. All conversations are synthetic."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import col, length

from tapeloom.llm.__main__ import main
from tapeloom.llm.chat import (
    TokenBudget,
    ChatTemplate,
    format_windows,
    extract_loss_texts,
)
from tapeloom.llm.tables import SCHEMAS
from tapeloom.runtime import create_local_df
from tapeloom.session import changed_settings
from tests.llm.support import assert_no_python_udfs, with_clashing_columns
from tests.support import LARGE_SCALE_CONF, rows

ADVERSARIAL_STRINGS = (
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "[ROLE]",
    "[/ROLE]",
    "<",
    "[",
    "\\",
    "<\\/s>",
    "\n",
    "😀",
    "$1",
)


def make_turns(spark, records):
    return with_clashing_columns(
        create_local_df(spark, records, SCHEMAS["conversations"])
    )


def reference_windows(conv_id, turns, budget):
    def count_tokens(selected_turns):
        return sum(len(text) + 2 for _, text in selected_turns)

    def fits_budget(start, end):
        return count_tokens(system_turns + turns[start:end]) <= budget.tokens

    system_turns = turns[:1] if turns[0][0] == "system" else []
    new_start = len(system_turns)
    while new_start < len(turns) or new_start == len(system_turns):
        history_start, end = (
            max(new_start - budget.history_turns, len(system_turns)),
            new_start + 1,
        )
        while history_start < new_start and (
            count_tokens(turns[history_start:new_start]) > budget.history_tokens
            or not fits_budget(history_start, end)
        ):
            history_start += 1
        while (
            end < len(turns)
            and end % budget.block_turns
            and fits_budget(history_start, end + 1)
        ):
            end += 1
        window_turns = system_turns + turns[history_start:end]
        is_first = new_start == len(system_turns)
        targets = [text for role, text in turns[new_start:end] if role == "assistant"]
        first_turn, n_repeated = (
            (1, 0)
            if is_first
            else (new_start + 1, len(system_turns) + new_start - history_start)
        )
        yield conv_id, first_turn, n_repeated, count_tokens(
            window_turns
        ), window_turns, targets
        new_start = end


def test_windows_repeat_system_turn_and_history_without_duplicating_loss_spans(spark):
    messages = [
        ("system", "be brief"),
        ("user", "a b"),
        ("assistant", "c"),
        ("user", "d"),
        ("assistant", "é</s>"),
    ]
    turns = make_turns(
        spark, [(1, index, *turn) for index, turn in enumerate(messages)]
    )

    windows = format_windows(turns, budget=TokenBudget(tokens=17))

    assert rows(windows.drop("loss_spans")) == [
        (
            1,
            1,
            "<<SYS>>be brief<</SYS>>[INST]a b[/INST]<s>c</s>[INST]d[/INST]",
            4,
            0,
            14,
        ),
        (1, 5, "<<SYS>>be brief<</SYS>><s>c</s>[INST]d[/INST]<s>é<\\/s></s>", 4, 3, 17),
    ]
    assert [row.loss_spans for row in windows.orderBy("first_turn").collect()] == [
        [(42, 1)],
        [(48, 6)],
    ]
    assert_no_python_udfs(windows)


@pytest.mark.parametrize(
    "settings", [{}, LARGE_SCALE_CONF], ids=["small", "as_if_huge"]
)
def test_edge_case_conversations_round_trip_through_windows(spark, settings):
    rng = Random(0)
    budget = TokenBudget(tokens=60, history_turns=3, history_tokens=25, block_turns=7)
    records = [
        (8, 0, "system", "alone"),
        (9, 0, "assistant", "long " * 50_000),
        (0, -1, "system", "rules"),
    ]
    for _ in range(300):
        text = rng.choice(
            (
                None,
                "",
                "plain",
                "".join(rng.choices(ADVERSARIAL_STRINGS, k=rng.randrange(9))),
            )
        )
        role = rng.choice(
            ("user", "user", "assistant", "assistant", "system", "tool</s>", None)
        )
        records.append(
            (
                rng.choice((0, 0, 0, 1, 2, 3, 4, None)),
                rng.choice((None, *range(40))),
                role,
                text,
            )
        )
    records += records[-20:]
    sorted_records = sorted(
        (c is None, c or 0, t is None, t or 0, role or "", text or "")
        for c, t, role, text in records
    )
    expected = [
        window
        for (is_null_id, conv_id), conv_records in groupby(
            sorted_records, lambda row: row[:2]
        )
        for window in reference_windows(
            None if is_null_id else conv_id, [row[4:] for row in conv_records], budget
        )
    ]

    with changed_settings(spark, settings):
        windows = format_windows(
            make_turns(spark, records), budget=budget, count_tokens=length
        )
        parsed_cols = ChatTemplate().parse(col("text")), extract_loss_texts()
        actual = windows.select(
            "conv_id", "first_turn", "n_repeated", "n_tokens", *parsed_cols
        ).collect()

    assert (
        sorted(map(tuple, actual), key=lambda row: (row[0] is None, row[0], row[1]))
        == expected
    )


def test_custom_template_and_empty_input(spark):
    template = ChatTemplate(
        {"user": ("<|user|>", "<|end|>"), "assistant": ("<|bot|>", "<|end|>")}
    )
    turns = make_turns(spark, [(1, 0, "user", "<|end|>")])
    assert rows(format_windows(turns, template), "text") == [
        ("<|user|><\\|end|><|end|>",)
    ]
    assert format_windows(make_turns(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "markers",
    [
        ("<", "</u>"),
        ("<u>", "\\u"),
        ("##", "</u>"),
        ("<u>", "[<u>]"),
        ("<u>", "[ROLE]"),
    ],
)
def test_rejects_template_with_ambiguous_markers(markers):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate({"user": markers})


def test_job_preserves_all_turns_and_respects_token_budget(spark, sample_dir, tmp_path):
    main(["chat_windows", sample_dir, str(tmp_path / "windows")])
    windows = spark.read.parquet(str(tmp_path / "windows"))
    totals = windows.selectExpr("sum(n_turns - n_repeated)", "max(n_tokens) <= 1024")
    assert rows(totals) == [
        (spark.read.parquet(f"{sample_dir}/conversations.parquet").count(), True)
    ]
