r"""Format conversations for training using only native Spark expressions.

Turns are collected and sorted, consecutive turns with the same role are merged into a message,
and each message is rendered as

    <|im_start|>role\nfirst text<|im_sep|>second text<|im_end|>\n

Every `<|` in a role or text is escaped with a trailing backslash to prevent marker injection.
The encoding is lossless: `parse_turns` recovers the original turns.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    flatten,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    zip_with,
)

from wayclock.llm.joins import skew_join
from wayclock.llm.spans import extract_span_texts, let, offsets_of, span
from wayclock.operators.ranking import add_exclusive_prefix_sum
from wayclock.runtime import materialize

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
TURNS_PER_PART = 1000
# A turn's weight increases by one per this many bytes, which also bounds a part's byte size.
BYTES_PER_TURN = 8192

_OPENER = "<|"
_ESCAPED_OPENER = "<|\\"
_ESCAPED_NEWLINE = "<|n"
_TURN_SORT_KEYS = ("unnumbered", "turn", "role", "text")
_ADJACENT_ROLE_COLUMNS = ("role_before", "role_after")


def _escape(text: Column) -> Column:
    return replace(text, lit(_OPENER), lit(_ESCAPED_OPENER))


def _unescape(text: Column) -> Column:
    return replace(text, lit(_ESCAPED_OPENER), lit(_OPENER))


def _with_adjacent_roles(turns: DataFrame) -> DataFrame:
    """Add `role_before` (the previous part's last role) and `role_after` (the next part's first)."""
    part_keys = ["conv_id", "part"]
    sort_key = struct("unnumbered", "turn", "role")
    boundaries_df = turns.groupBy(*part_keys).agg(
        F.min(sort_key).alias("head"), F.max(sort_key).alias("tail")
    )
    stack_expr = "stack(2, part + 1, tail.role, NULL, part - 1, NULL, head.role)"
    roles_df = boundaries_df.selectExpr(
        "conv_id", f"{stack_expr} AS (part, role_before, role_after)"
    )
    roles_df = roles_df.groupBy(*part_keys).agg(
        *(F.max(name).alias(name) for name in _ADJACENT_ROLE_COLUMNS)
    )
    return skew_join(
        turns, materialize(roles_df, "neighbouring-roles"), part_keys, "turn"
    )


def _with_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each turn's `part`, the roles adjacent to that part, and its conversation's `n_parts`.

    Long conversations are numbered with a range-partitioned sort, so no task holds all their turns.
    """
    single_part_cols = {"part": lit(0).cast("bigint"), "n_parts": lit(1).cast("bigint")}
    single_part_cols |= dict.fromkeys(_ADJACENT_ROLE_COLUMNS, lit(None).cast("string"))
    byte_size = "bigint(octet_length(role)) + octet_length(text)"
    weight = f"least(1 + ({byte_size}) div {BYTES_PER_TURN}, {turns_per_part})"
    oversized_df = turns.groupBy("conv_id").agg(expr(f"sum({weight}) AS count"))
    oversized_df = oversized_df.filter(col("count") > turns_per_part)
    if oversized_df.isEmpty():
        return turns.withColumns(single_part_cols)
    oversized_df = add_exclusive_prefix_sum(
        oversized_df, ["conv_id"], col("count"), "earlier"
    )
    joined_df = skew_join(turns, oversized_df, ["conv_id"], "turn")
    # Add a unique tiebreaker so that large groups of duplicate rows are split too. Materialize it
    # to keep the IDs stable across task retries.
    split_df = joined_df.filter("count IS NOT NULL").withColumn(
        "twin", monotonically_increasing_id()
    )
    split_df = materialize(split_df, "long-conversations")
    split_df = add_exclusive_prefix_sum(
        split_df, ["conv_id", *_TURN_SORT_KEYS, "twin"], expr(weight), "place"
    ).selectExpr(
        *turns.columns,
        f"(place - earlier + {weight} - 1) div {turns_per_part} AS part",
        f"(count - 1) div {turns_per_part} + 1 AS n_parts",
    )
    split_df = _with_adjacent_roles(split_df)
    return (
        joined_df.filter("count IS NULL")
        .select(turns.columns)
        .withColumns(single_part_cols)
        .unionByName(split_df)
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive same-role turns of a sorted array into messages of `role` and `texts`."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last = try_element_at(messages, lit(-1))
        updated_last = last.withField(
            "texts", array_append(last["texts"], turn["text"])
        )
        merged = array_append(F.slice(messages, 1, size(messages) - 1), updated_last)
        new_message = struct(
            turn["role"].alias("role"), array(turn["text"]).alias("texts")
        )
        same_role = last["role"] == turn["role"]
        return when(same_role, merged).otherwise(array_append(messages, new_message))

    empty_messages = array().cast("array<struct<role: string, texts: array<string>>>")
    return aggregate(turns, empty_messages, append_turn)


def _build_turn_segments(
    message: Column, trained_role: str, emit_header: Column, emit_end: Column
) -> Column:
    """Build one segment per turn of a message: its escaped text and the surrounding markers.

    If a message spans parts, `emit_header` is true only in the first and `emit_end` in the last.
    """
    role = replace(_escape(message["role"]), lit("\n"), lit(_ESCAPED_NEWLINE))
    header = concat(lit(START), role, lit("\n"))

    def build_segment(text: Column, index: Column) -> Column:
        is_last = index == size(message["texts"]) - 1
        return struct(
            when(emit_header & (index == 0), header)
            .otherwise(SEPARATOR)
            .alias("before"),
            _escape(text).alias("text"),
            when(emit_end & is_last, END).otherwise("").alias("after"),
            (message["role"] == trained_role).alias("trained"),
        )

    return transform(message["texts"], build_segment)


def _render_segment(piece: Column) -> Column:
    return concat(piece["before"], piece["text"], piece["after"])


def _loss_spans(segments: Column) -> Column:
    def to_loss_span(piece: Column, offset: Column) -> Column:
        start = offset + length(piece["before"])
        return when(piece["trained"], span(start, start + length(piece["text"])))

    offsets = offsets_of(
        transform(segments, lambda piece: length(_render_segment(piece)))
    )
    return F.filter(
        zip_with(segments, offsets, to_loss_span),
        lambda loss_span: loss_span.isNotNull(),
    )


def format_conversations(
    turns: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format `turns` (`conv_id`, `turn`, `role`, `text`). Other columns are ignored.

    Returns `conv_id`, `part`, `n_parts`, `n_messages`, `text`, `loss_spans` and `continued_role`.
    Loss spans cover the texts of `trained_role`, excluding markers. A conversation with more than
    `turns_per_part` turns is split into zero-indexed parts whose texts concatenate to the full
    text. A long turn counts as several turns, based on `BYTES_PER_TURN`, but is never split.

    A message is counted in the part where it starts. A part that starts mid-message has that
    message's role as its `continued_role`, which is null otherwise.

    Turns are ordered by `turn` (nulls last), then by role and text. Null roles and texts become
    empty strings, duplicate rows are kept, and rows with a null `conv_id` form one conversation.
    """
    turns = turns.selectExpr(
        "conv_id",
        "turn IS NULL AS unnumbered",
        "turn",
        "ifnull(role, '') AS role",
        "ifnull(text, '') AS text",
    )
    part_keys = ["conv_id", "part", "n_parts"]
    sorted_turns = sort_array(collect_list(struct(*_TURN_SORT_KEYS)))
    parts = _with_parts(turns, turns_per_part).groupBy(
        *part_keys, *_ADJACENT_ROLE_COLUMNS
    )
    parts = parts.agg(_merge_consecutive_turns(sorted_turns).alias("messages"))
    message_count = size("messages")
    roles = col("messages.role")
    continues_previous = col("role_before").eqNullSafe(element_at(roles, 1))
    continues_in_next = col("role_after").eqNullSafe(element_at(roles, -1))

    def build_message_segments(message: Column, index: Column) -> Column:
        emit_header = (index > 0) | ~continues_previous
        emit_end = (index < message_count - 1) | ~continues_in_next
        return _build_turn_segments(message, trained_role, emit_header, emit_end)

    parts = parts.select(
        *part_keys,
        (message_count - continues_previous.cast("int")).alias("n_messages"),
        flatten(transform("messages", build_message_segments)).alias("pieces"),
        when(continues_previous, col("role_before")).alias("continued_role"),
    )
    text = array_join(transform("pieces", _render_segment), "").alias("text")
    spans = _loss_spans(col("pieces")).alias("loss_spans")
    return parts.select(*part_keys, "n_messages", text, spans, "continued_role")


def parse_turns(text: Column, continued_role: Column | None = None) -> Column:
    """Parse a formatted chat, or one of its parts, into the `role` and `text` of each turn.

    Turns before a part's first header are assigned `continued_role`, or null if none is given.
    """

    def split_turns(role: Column, content: Column) -> Column:
        role, texts = role.alias("role"), split(content, re.escape(SEPARATOR))
        return transform(
            texts, lambda body: struct(role, _unescape(body).alias("text"))
        )

    def parse_header_and_content(sections: Column) -> Column:
        role = substr(sections[0], lit(len(START) + 1))
        role = _unescape(replace(role, lit(_ESCAPED_NEWLINE), lit("\n")))
        return split_turns(role, sections[1])

    def parse_message(message: Column) -> Column:
        content = substr(message, lit(len(SEPARATOR) + 1))
        continued_turns = split_turns(lit(continued_role).cast("string"), content)
        new_message_turns = let(split(message, "\n", 2), parse_header_and_content)
        return when(message.startswith(SEPARATOR), continued_turns).otherwise(
            new_message_turns
        )

    return flatten(
        transform(array_remove(split(text, re.escape(END)), ""), parse_message)
    )


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each loss span in a formatted chat."""
    return transform(extract_span_texts(text, loss_spans), _unescape)
