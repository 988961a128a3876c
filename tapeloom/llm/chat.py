"""Format conversations as training examples within a token budget, using only built-in Spark functions."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    expr,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from tapeloom.functions.columns import evaluate_once
from tapeloom.operators.series import apply_series_window
from tapeloom.operators.skew import skew_aware_join

_ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
_TURN_ORDER = ["unnumbered", "turn", "role", "text"]


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings before and after the text of each role.

    Any other role is written as ``other[0] + role + other[1] + text + other[2]``. Inside texts, a
    backslash is doubled, and one is put after the first character of each control string. No text can
    therefore forge a turn, and each can be restored.
    """

    roles: Mapping[str, tuple[str, str]] = field(default_factory=_ROLE_MARKERS.copy)
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")

    def __post_init__(self) -> None:
        controls = set(self._controls())
        for control in controls:
            suffixes = [control[start:] for start in range(1, len(control))]
            overlaps = any(
                c.startswith(tuple(suffixes)) or (c != control and c in control)
                for c in controls
            )
            is_reused_opener = (
                control in self._openers() and self._controls().count(control) > 1
            )
            if not suffixes or "\\" in control or overlaps or is_reused_opener:
                raise ValueError(
                    f"the control string {control!r} can't be told from text or from another one"
                )

    def escape(self, text: Column) -> Column:
        """The text without any control string."""
        doubled = replace(text, lit("\\"), lit("\\\\"))
        return regexp_replace(
            doubled, f"(?s)(?={_regex_alternation(self._controls())})(.)", r"$1\\"
        )

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``, restoring the original text."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def markers(self, role: Column) -> Column:
        """Return the opening and closing markers for ``role`` as a two-element array."""
        opener, separator, closer = map(lit, self.other)
        pair = array(concat(opener, self.escape(role), separator), closer)
        for name, role_markers in self.roles.items():
            pair = when(role == name, lit(list(role_markers))).otherwise(pair)
        return pair

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``(role, text)`` structs, one per turn."""

        def unwrap(text: Column, opener: str, closer: str) -> Column:
            return self.unescape(
                substring(text, len(opener) + 1, length(text) - len(opener + closer))
            )

        def make_turn(role: Column, text: Column) -> Column:
            return struct(role.alias("role"), text.alias("text"))

        def parse_turn(segment: Column) -> Column:
            opener, separator, closer = self.other
            header = substring_index(segment, separator, 1)
            body = substring_index(segment, separator, -1)
            parsed = make_turn(unwrap(header, opener, ""), unwrap(body, "", closer))
            for name, role_markers in self.roles.items():
                parsed = when(
                    segment.startswith(role_markers[0]),
                    make_turn(lit(name), unwrap(segment, *role_markers)),
                ).otherwise(parsed)
            return parsed

        return transform(
            split(formatted, f"(?={_regex_alternation(self._openers())})"), parse_turn
        )

    def _openers(self) -> list[str]:
        return [markers[0] for markers in (*self.roles.values(), self.other)]

    def _controls(self) -> list[str]:
        return [
            control
            for markers in (*self.roles.values(), self.other)
            for control in markers
        ]


@dataclass(frozen=True)
class TokenBudget:
    """Limits on the ``tokens`` per window and on how much conversation history a window may repeat.

    A window also ends after every ``block_turns`` turns of its conversation, so that very long
    conversations can be split into blocks and formatted independently.
    """

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256
    block_turns: int = 256


def rough_tokens(text: Column) -> Column:
    """Estimate the token count as one per alphanumeric run and one per other non-whitespace character."""
    return regexp_count(text, lit(r"[\p{L}\p{N}]+|\S"))


def format_windows(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    budget: TokenBudget = TokenBudget(),
    count_tokens: Callable[[Column], Column] = rough_tokens,
) -> DataFrame:
    """Format rows of (``conv_id``, ``turn``, ``role``, ``text``) as windows of complete turns.

    Each window holds as many new turns as fit. They are preceded by the system turn, if the conversation
    starts with one, and as much recent history as the budget allows. A turn costs the tokens of its text
    plus two for its markers. Returns one row per window:

    - ``conv_id``, and ``first_turn``, the 1-based position of the first new turn in the conversation;
    - ``text``, which contains ``n_turns`` turns, the first ``n_repeated`` of them repeated as context;
    - ``loss_spans``, the 0-based ``start`` and the ``length``, in code points, of each new assistant text;
    - ``n_tokens``, which exceeds the budget only if a single new turn doesn't fit. Turns are never truncated.

    Rows are ordered by ``turn`` (nulls last), then by role and text; duplicates are kept. A null role or text
    is treated as empty. Rows with a null ``conv_id`` form a single conversation. Other columns are ignored,
    and empty input produces no windows.
    """
    turns_df = turns.select(
        struct("conv_id").alias("conversation"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )

    def render_turn(role: Column, text: Column) -> Column:
        markers = template.markers(role)
        return struct(
            markers[0].alias("opener"),
            template.escape(text).alias("body"),
            markers[1].alias("closer"),
            (count_tokens(text).cast("bigint") + 2).alias("n_tokens"),
            (role == "assistant").alias("is_target"),
        )

    blocks_df = skew_aware_join(
        _blocks(turns_df, budget),
        _multi_block_system_turns(turns_df, budget),
        "conversation",
    )
    system_texts = array_compact(array(coalesce("system", "opening_system")))
    blocks_df = blocks_df.select(
        "conversation",
        "block",
        "n_lent",
        transform(system_texts, lambda text: render_turn(lit("system"), text)).alias(
            "system"
        ),
        evaluate_once(
            transform("turns", lambda turn: render_turn(turn["role"], turn["text"]))
        ).alias("turns"),
    )
    return _assemble_windows(_spans(blocks_df, budget), budget)


def extract_loss_texts(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped texts covered by ``loss_spans`` in a row of ``format_windows`` output."""
    return transform(
        "loss_spans",
        lambda span: template.unescape(
            substring("text", span["start"] + 1, span["length"])
        ),
    )


def _regex_alternation(strings: Sequence[str]) -> str:
    return "|".join(map(re.escape, strings))


def _prefix_sums(values: Column) -> Column:
    initial = array(lit(0).cast("bigint"))
    return aggregate(
        values, initial, lambda acc, x: array_append(acc, element_at(acc, -1) + x)
    )


def _blocks(turns_df: DataFrame, budget: TokenBudget) -> DataFrame:
    """Collect the ordered ``turns`` of each ``block``, with the ``system`` turn in a separate column.

    The first ``n_lent`` turns are history copied from earlier blocks.
    """

    def block_index(offset: int) -> Column:
        return expr(f"(position - 1 + {offset}) div {budget.block_turns}")

    is_system = (col("position") == 1) & (col("role") == "system")
    is_own_block = col("block") == block_index(0)
    return (
        apply_series_window(turns_df, ["conversation"], _TURN_ORDER)
        .withColumn(
            "block",
            explode(sequence(block_index(0), block_index(budget.history_turns))),
        )
        .groupBy("conversation", "block")
        .agg(
            sort_array(
                collect_list(when(~is_system, struct("position", "role", "text")))
            ).alias("turns"),
            F.max(when(is_system, col("text"))).alias("system"),
            count_if(~is_own_block & ~is_system).cast("int").alias("n_lent"),
            bool_or(is_own_block).alias("exists"),
        )
        .filter("exists")
    )


def _multi_block_system_turns(turns_df: DataFrame, budget: TokenBudget) -> DataFrame:
    """Return the ``opening_system`` turn of each conversation that spans multiple blocks."""
    masked_df = turns_df.withColumn("text", when(col("role") == "system", col("text")))
    return (
        masked_df.groupBy("conversation")
        .agg(F.min(struct(*_TURN_ORDER)).alias("first"), count("*").alias("n_turns"))
        .filter((col("n_turns") > budget.block_turns) & (col("first.role") == "system"))
        .select("conversation", col("first.text").alias("opening_system"))
    )


def _spans(blocks_df: DataFrame, budget: TokenBudget) -> DataFrame:
    """Return one row per window, with history from turn ``old`` and new turns from ``new`` to ``end`` (exclusive)."""
    token_sums = col("sums")
    available_tokens = budget.tokens - coalesce(get("system", 0)["n_tokens"], lit(0))

    def open_window(start: Column) -> Column:
        def fits_budget(history_start: Column) -> Column:
            return (
                token_sums[start] - token_sums[history_start] <= budget.history_tokens
            ) & (
                get(token_sums, start + 1) - token_sums[history_start]
                <= available_tokens
            )

        candidates = sequence(greatest(start - budget.history_turns, lit(0)), start)
        return struct(
            coalesce(array_min(F.filter(candidates, fits_budget)), start).alias("old"),
            start.alias("new"),
        )

    def add_turn(acc: Column, turn_index: Column) -> Column:
        current = element_at(acc, -1)
        overflows = (turn_index > current["new"]) & (
            token_sums[turn_index + 1] - token_sums[current["old"]] > available_tokens
        )
        return when(overflows, array_append(acc, open_window(turn_index))).otherwise(
            acc
        )

    def close_windows(acc: Column) -> Column:
        return transform(
            acc,
            lambda span, i: span.withField(
                "end", coalesce(get(acc, i + 1)["new"], size("turns"))
            ),
        )

    initial = array(open_window(col("n_lent"))).cast(
        "array<struct<old: int, new: int>>"
    )
    spans = aggregate(
        transform("turns", lambda _, i: i), initial, add_turn, close_windows
    )
    with_sums_df = blocks_df.withColumn(
        "sums", evaluate_once(_prefix_sums(col("turns.n_tokens")))
    )
    # Slice each window's turns before exploding, so output rows don't each carry a copy of the whole block.
    windows = transform(
        spans,
        lambda span: span.withField(
            "turns", F.slice("turns", span["old"] + 1, span["end"] - span["old"])
        ),
    )
    return with_sums_df.select(
        "conversation", "block", "n_lent", "system", inline(windows)
    )


def _assemble_windows(spans_df: DataFrame, budget: TokenBudget) -> DataFrame:
    is_first_window = (col("block") == 0) & (col("new") == 0)
    block_offset = when(col("block") == 0, size("system")).otherwise(
        col("block") * budget.block_turns
    )
    windows_df = spans_df.select(
        "conversation.conv_id",
        when(is_first_window, 1)
        .otherwise(block_offset + col("new") - col("n_lent") + 1)
        .alias("first_turn"),
        when(is_first_window, 0)
        .otherwise(size("system") + col("new") - col("old"))
        .alias("n_repeated"),
        evaluate_once(concat("system", "turns")).alias("turns"),
    )
    segments = transform(
        "turns", lambda turn: concat(turn["opener"], turn["body"], turn["closer"])
    )

    def loss_span(turn: Column, i: Column) -> Column:
        start = (col("offsets")[i] + length(turn["opener"])).cast("int")
        span = struct(start.alias("start"), length(turn["body"]).alias("length"))
        return when(turn["is_target"] & (i >= col("n_repeated")), span)

    return windows_df.withColumn(
        "offsets", evaluate_once(_prefix_sums(transform(segments, length)))
    ).select(
        "conv_id",
        "first_turn",
        array_join(segments, "").alias("text"),
        size("turns").alias("n_turns"),
        "n_repeated",
        array_compact(transform("turns", loss_span)).alias("loss_spans"),
        aggregate(
            "turns.n_tokens", lit(0).cast("bigint"), lambda acc, x: acc + x
        ).alias("n_tokens"),
    )
