"""Format conversations for training using a declarative chat template.

The template defines a finite-state machine that validates turn order, with the previous turn's role as its state,
and the segments that each turn is rendered as, each with its own loss mask flag.
"""

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    expr,
    first,
    flatten,
    get,
    inline,
    isnull,
    lag,
    last,
    length,
    lit,
    nvl,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from lodework.functions.literals import nested_literal
from lodework.llm.columns import bind_once, text_or_empty
from lodework.llm.crowds import number_hot_key_rows
from lodework.operators.batches import arrow_schema, slice_batches

# Conversations are split into parts of this many turns, so that no task holds a very long one in memory.
TURNS_PER_PART = 1024

_ROWS_PER_BATCH = 256
_PLACEHOLDER = re.compile(r"(\{role\}|\{text\})")
_AUDIT_SCHEMA = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint,
    violation string, complete boolean
"""


class Segment(NamedTuple):
    """A piece of a turn: a pattern with ``{role}`` and ``{text}`` placeholders, and the roles it incurs loss for."""

    pattern: str
    trained_roles: tuple[str, ...] = ()


@dataclass(frozen=True)
class ChatTemplate:
    """Defines how turns are rendered and which role transitions are valid.

    The ``segments`` must contain ``{role}`` and then ``{text}`` exactly once, with a control string after the text. A
    conversation starts with one of the ``opening_roles``, follows ``next_roles``, and is complete after a closing role.
    """

    segments: tuple[Segment, ...]
    control_strings: tuple[str, ...]
    opening_roles: tuple[str, ...]
    next_roles: Mapping[str, tuple[str, ...]]
    closing_roles: tuple[str, ...]

    def escape(self, text: Column) -> Column:
        """Escape control strings by inserting a backslash after their first character.

        Already escaped ones get another backslash, which keeps escaping reversible. All other text is unchanged.
        """
        return regexp_replace(text, self._inside_control_strings(""), r"\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._inside_control_strings(r"\\"), "")

    def allows(self, state: Column, role: Column) -> Column:
        """Check whether the transition from ``state`` to ``role`` is valid. The state is null before the first turn."""
        transitions = nested_literal(
            dict(self.next_roles), "map<string, array<string>>"
        )
        allowed_roles = when(state.isNull(), lit(list(self.opening_roles))).otherwise(
            transitions[state]
        )
        return coalesce(array_contains(allowed_roles, role), lit(False))

    def emit(self, turn: Column) -> Column:
        """Render a turn's ``role`` and ``text`` as an array of segments, each with ``text`` and ``loss``."""
        values = {"{role}": url_encode(turn.role), "{text}": self.escape(turn.text)}

        def render_segment(segment: Segment) -> Column:
            parts = (
                values.get(part, lit(part))
                for part in _PLACEHOLDER.split(segment.pattern)
                if part
            )
            return struct(
                concat(*parts).alias("text"),
                turn.role.isin(*segment.trained_roles).alias("loss"),
            )

        return array(*map(render_segment, self.segments))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of turns, each with ``role`` and ``text``."""
        parts = _PLACEHOLDER.split(
            "".join(segment.pattern for segment in self.segments)
        )
        turn_regex = "(?s)" + "".join(
            "(.*?)" if _PLACEHOLDER.fullmatch(part) else re.escape(part)
            for part in parts
        )
        return zip_with(
            *(
                regexp_extract_all(formatted, lit(turn_regex), group)
                for group in (1, 2)
            ),
            lambda role, text: struct(
                url_decode(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def _inside_control_strings(self, pattern: str) -> str:
        return "|".join(
            rf"(?<={re.escape(c[0])}){pattern}(?=\\*+{re.escape(c[1:])})"
            for c in self.control_strings
        )


CHAT_MARKUP = ChatTemplate(
    segments=(
        Segment("<|im_start|>{role}\n"),
        Segment("{text}", ("assistant",)),
        Segment("<|im_end|>\n"),
    ),
    control_strings=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
    opening_roles=("system", "user"),
    next_roles={
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
    closing_roles=("assistant",),
)


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = CHAT_MARKUP
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``segments`` of ``text`` and ``loss``.

    Each conversation produces one row, or ``n_parts`` rows if it has more than ``TURNS_PER_PART`` turns; ``part`` is
    the zero-based index. Invalid conversations are formatted too. ``violation`` describes the first invalid role
    transition, such as 'user after user', or is null; ``complete`` is true if the last turn has a closing role.

    A null text or role is treated as empty, and texts are never truncated. Null turn numbers sort last, ties are broken
    by role and text, and duplicate rows become duplicate turns. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input gives empty output.
    """
    turns_df = turns_df.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    turns_df = turns_df.withColumn(
        "turn", struct(isnull("turn").alias("unnumbered"), "turn")
    )
    numbered_df = number_hot_key_rows(
        turns_df, "conv_id", ["turn", "role", "text"], TURNS_PER_PART
    )
    # A struct join key is null-safe, so rows with a null conv_id still match.
    keyed_df = numbered_df.withColumn(
        "key", struct("conv_id", expr(f"ordinal DIV {TURNS_PER_PART} AS part"))
    )
    sorted_turns = sort_array(collect_list(struct("turn", "role", "text")))
    parts_df = keyed_df.groupBy("key").agg(
        flatten(transform(sorted_turns, template.emit)).alias("segments")
    )
    validated_df = parts_df.join(
        _validate_role_transitions(keyed_df, template).hint("shuffle_hash"), "key"
    )
    return validated_df.select("key.*", "n_parts", "segments", "violation", "complete")


def formatted_text(segments: Column) -> Column:
    return array_join(segments.text, "")


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = CHAT_MARKUP
) -> DataFrame:
    """Parse formatted conversations back to check for lost text, injected turns and incorrect loss masking.

    Returns per ``conv_id``: ``n_turns`` and ``turns_sha256``, over the role, newline, text and newline of each parsed
    turn; ``loss_chars`` and ``loss_sha256``, over the unescaped text included in the loss; and ``formatted_chars``.
    """
    schema = arrow_schema(_AUDIT_SCHEMA)

    def parse_part(text: Column) -> Column:
        turns = transform(
            template.parse(text),
            lambda turn: concat_ws("\n", turn.role, turn.text, lit("")),
        )
        return struct(turns.alias("turns"), length(text).alias("formatted_chars"))

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches, _ROWS_PER_BATCH)
        )
        buffer = []
        for _, conversation_parts in groupby(rows, itemgetter("conv_id")):
            buffer.append(_digest_conversation(conversation_parts))
            if len(buffer) == _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer = []
        yield pa.RecordBatch.from_pylist(buffer, schema)

    loss_texts = transform(
        F.filter("segments", lambda segment: segment.loss).text, template.unescape
    )
    parts_df = formatted_df.select(
        *("conv_id", "part", "n_parts", "violation", "complete"),
        array_join(loss_texts, "").alias("trained"),
        inline(array(bind_once(formatted_text(col("segments")), parse_part))),
    )
    # Hashing is sequential, so the rare multipart conversations are repartitioned and streamed in part order.
    multipart_df = (
        parts_df.filter("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        parts_df.filter("n_parts = 1")
        .mapInArrow(digest_batches, _AUDIT_SCHEMA)
        .union(multipart_df.mapInArrow(digest_batches, _AUDIT_SCHEMA))
    )


def _validate_role_transitions(
    keyed_df: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Validate role transitions within each part, then across the boundaries between consecutive parts."""

    def describe_violation(state: Column, role: Column) -> Column:
        return when(
            ~template.allows(state, role),
            concat(role, lit(" after "), nvl(state, lit("the start"))),
        )

    roles = col("roles")
    violations = transform(
        F.slice(roles, 2, size(roles)),
        lambda role, i: describe_violation(roles[i], role),
    )
    roles_df = keyed_df.groupBy("key").agg(
        sort_array(collect_list(struct("turn", "role"))).role.alias("roles")
    )
    summary_df = roles_df.select(
        "key",
        roles[0].alias("first"),
        element_at(roles, -1).alias("last"),
        get(array_compact(violations), 0),
    ).toDF("key", "first", "last", "within")

    ordered_window = Window.partitionBy("key.conv_id").orderBy("key.part")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_state_df = summary_df.withColumn("state", lag("last").over(ordered_window))
    part_violation = coalesce(describe_violation(col("state"), col("first")), "within")
    return with_state_df.select(
        "key",
        count("*").over(full_window).alias("n_parts"),
        first(part_violation, ignorenulls=True).over(full_window).alias("violation"),
        last("last").over(full_window).isin(*template.closing_roles).alias("complete"),
    )


def _digest_conversation(parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        turns_hash.update("".join(part["turns"]).encode())
        loss_hash.update(part["trained"].encode())
        counts["n_turns"] += len(part["turns"])
        counts["loss_chars"] += len(part["trained"])
        counts["formatted_chars"] += part["formatted_chars"]
    metadata = {name: part[name] for name in ("conv_id", "violation", "complete")}
    return (
        metadata
        | counts
        | {"turns_sha256": turns_hash.hexdigest(), "loss_sha256": loss_hash.hexdigest()}
    )
