"""Format conversations for training and parse them back, using only Spark expressions."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.llm.offsets import with_offset
from tilth.operators.columns import union_all
from tilth.session import staged

_TEXT_CHUNK_CHARS = 256


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format.

    A conversation consists of ``begin``, its messages and ``end``. A message consists of ``open``, the role, ``body``,
    the texts of its turns separated by ``also``, and ``close``. The ``reserved`` strings are escaped too.
    """

    begin: str = "<s>"
    open: str = "<|role|>"
    body: str = "<|text|>"
    also: str = "<|more|>"
    close: str = "<|end|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self):
        controls = self._controls()
        first_chars = {control[:1] for control in controls}
        for i, control in enumerate(controls):
            is_prefix = any(
                other.startswith(control) for other in controls[:i] + controls[i + 1 :]
            )
            if (
                len(control) < 2
                or "\\" in control
                or first_chars & set(control[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"The control string {control!r} could be confused with text or with another one"
                )

    def escape(self, text: Column) -> Column:
        """Insert a backslash after the first character of every control string, including already escaped ones."""
        return F.regexp_replace(text, self._initials(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Undo :meth:`escape`."""
        return F.regexp_replace(text, self._initials() + r"\\", "$1")

    def _controls(self) -> tuple[str, ...]:
        return (
            self.begin,
            self.open,
            self.body,
            self.also,
            self.close,
            self.end,
            *self.reserved,
        )

    def _initials(self) -> str:
        patterns = (
            rf"{re.escape(control[0])}(?=\\*{re.escape(control[1:])})"
            for control in self._controls()
        )
        return f"({'|'.join(patterns)})"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_row: int = 1024,
    bytes_per_row: int = 4 << 20,
) -> DataFrame:
    """Convert rows of ``conv_id, turn, role, text`` into training texts with loss masks.

    Adjacent turns with the same role are merged into one message, preserving turn boundaries. A conversation that
    exceeds ``turns_per_row`` turns or about ``bytes_per_row`` bytes is split into parts, so that no task collects
    all of it. Splits fall between turns, and concatenating the parts gives the same text regardless of the limits.

    Returns ``conv_id``, ``part``, ``parts``, the conversation's ``n_bytes``, ``open_role`` (the last role of the
    previous part), ``n_messages`` (those started in this part), ``text``, and ``loss_spans``: the ``start`` and
    exclusive ``end``, in code points from the start of the part, of every text whose role is in ``loss_roles``.

    A null text or role is treated as empty, and a long text is never split. Turns are ordered by number (nulls last),
    then by role and text; duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, regardless of name. Empty input returns no rows.
    """
    if turns_per_row < 1 or bytes_per_row < 1:
        raise ValueError("turns_per_row and bytes_per_row must be at least 1")
    role, text = (
        F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")
    )
    entries = turns.select(
        "conv_id",
        F.struct(F.isnull("turn").alias("last"), "turn", role, text).alias("entry"),
    )
    body = F.array_join(
        F.transform(
            "pieces", lambda segment: F.concat(segment["lead"], segment["text"])
        ),
        "",
    )
    suffix = F.when(
        F.col("part") == F.col("parts") - 1, template.close + template.end
    ).otherwise("")
    return (
        _assign_parts(entries, turns_per_row, bytes_per_row)
        .groupBy("conv_id", "part", "parts", "long_bytes")
        .agg(
            _merge_adjacent_turns(F.sort_array(F.collect_list("entry"))).alias(
                "messages"
            ),
            F.sum(_entry_bytes()).alias("own_bytes"),
            F.max("open_role").alias("open_role"),
        )
        .withColumn(
            "pieces",
            _render_turns(F.col("messages"), F.col("open_role"), template, loss_roles),
        )
        .select(
            "conv_id",
            "part",
            "parts",
            F.coalesce("long_bytes", "own_bytes").alias("n_bytes"),
            "open_role",
            F.size(F.array_remove("pieces.opens", False)).alias("n_messages"),
            F.concat(body, suffix).alias("text"),
            _compute_loss_spans(F.col("pieces")).alias("loss_spans"),
        )
    )


def parse_turns(
    text: Column,
    open_role: Column | None = None,
    template: ChatTemplate = ChatTemplate(),
) -> Column:
    """Parse a formatted text, or a part with its ``open_role``, back into turns of ``role`` and ``text``."""

    def parse_message(message: Column, index: Column) -> Column:
        role = F.when(index == 0, open_role).otherwise(
            template.unescape(F.substring_index(message, template.body, 1))
        )
        body = F.substring_index(
            F.substring_index(message, template.close, 1), template.body, -1
        )
        # Before the first header, only text after an ``also`` is a turn. It continues the previous part's message.
        texts = F.filter(
            F.split(body, re.escape(template.also)),
            lambda _, turn_idx: (index > 0) | (turn_idx > 0),
        )
        return F.transform(
            texts,
            lambda turn: F.struct(
                role.alias("role"), template.unescape(turn).alias("text")
            ),
        )

    return F.flatten(
        F.transform(F.split(text, re.escape(template.open)), parse_message)
    )


def extract_loss_texts(
    text: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return an array of the original texts covered by the loss mask of a formatted text.

    Locating a code point requires a scan from the start of the string, so the text is first split into short chunks,
    once for all spans.
    """

    def extract_spans(chunks: Column) -> Column:
        def extract_span(span: Column) -> Column:
            first, last = (
                (span[bound] / _TEXT_CHUNK_CHARS).cast("int")
                for bound in ("start", "end")
            )
            window = F.array_join(F.slice(chunks, first + 1, last - first + 1), "")
            return template.unescape(
                F.substring(
                    window,
                    span["start"] % _TEXT_CHUNK_CHARS + 1,
                    span["end"] - span["start"],
                )
            )

        return F.transform(loss_spans, extract_span)

    return F.transform(
        F.array(
            F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_TEXT_CHUNK_CHARS}}}+"), 0)
        ),
        extract_spans,
    )[0]


def _entry_bytes() -> Column:
    """Return the UTF-8 size of a turn's role and text, plus one terminator byte for each."""
    return F.octet_length("entry.role").cast("long") + F.octet_length("entry.text") + 2


def _assign_parts(
    entries: DataFrame, turns_per_row: int, bytes_per_row: int
) -> DataFrame:
    """Add ``part``, ``parts`` and ``long_bytes``. Only the turns of oversized conversations need to be ranked.

    A long turn occupies several slots. The role of a part's last turn is carried into the next part as ``open_role``,
    in an extra row with a null entry.
    """
    slots = F.least(
        F.ceil(_entry_bytes() * turns_per_row / bytes_per_row), F.lit(turns_per_row)
    )
    sizes = entries.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.sum(slots).alias("room")
    )
    oversized = staged(sizes.filter(F.col("room") > turns_per_row))
    defaults = {
        name: F.lit(value).cast("long")
        for name, value in {"part": 0, "parts": 1, "long_bytes": None}.items()
    }
    defaults["open_role"] = F.lit(None).cast("string")
    if oversized.isEmpty():
        return entries.withColumns(defaults)

    def get_part(offset: Column) -> Column:
        return F.floor((offset - F.col("first")) / turns_per_row)

    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    offset = F.col("place")
    ranked = with_offset(
        entries.join(oversized, join_condition, "left_semi"),
        ["conv_id", "entry"],
        slots,
        "place",
    )
    bounds = ranked.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.min(offset).alias("first"),
        F.max(offset).alias("last"),
        F.sum(_entry_bytes()).alias("long_bytes"),
    )
    with_bounds = ranked.join(
        staged(bounds.withColumn("parts", get_part(F.col("last")) + 1)), join_condition
    )
    split_entries = with_bounds.select(
        "conv_id", get_part(offset).alias("part"), "parts", "long_bytes", "entry"
    )
    carried_roles = with_bounds.filter(
        (offset < F.col("last")) & (get_part(offset + slots) > get_part(offset))
    ).select(
        "conv_id",
        get_part(offset + slots).alias("part"),
        "parts",
        "long_bytes",
        F.col("entry.role").alias("open_role"),
    )
    return union_all(
        [
            entries.join(oversized, join_condition, "left_anti").withColumns(defaults),
            split_entries,
            carried_roles,
        ]
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge sorted turns into messages, each with a ``role`` and the ``texts`` of its adjacent turns."""

    def append_turn(messages: Column, turn: Column) -> Column:
        def build_message(texts: Column) -> Column:
            return F.array(F.struct(turn["role"].alias("role"), texts.alias("texts")))

        last = F.try_element_at(messages, F.lit(-1))
        new_texts = F.array(turn["text"])
        merged = F.concat(
            F.slice(messages, 1, F.size(messages) - 1),
            build_message(F.concat(last["texts"], new_texts)),
        )
        return F.when(last["role"] == turn["role"], merged).otherwise(
            F.concat(messages, build_message(new_texts))
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _render_turns(
    messages: Column,
    open_role: Column,
    template: ChatTemplate,
    loss_roles: Sequence[str],
) -> Column:
    """Render each turn as its leading markup, escaped ``text``, and flags for starting a message and loss masking."""

    def render_message(message: Column, message_idx: Column) -> Column:
        is_continuation = (message_idx == 0) & message["role"].eqNullSafe(open_role)
        prefix = F.when(
            (message_idx == 0) & open_role.isNull(), template.begin
        ).otherwise(template.close)
        header = F.concat(
            prefix,
            F.lit(template.open),
            template.escape(message["role"]),
            F.lit(template.body),
        )

        def render_turn(text: Column, turn_idx: Column) -> Column:
            starts_message = (turn_idx == 0) & ~is_continuation
            return F.struct(
                F.when(starts_message, header).otherwise(template.also).alias("lead"),
                template.escape(text).alias("text"),
                starts_message.alias("opens"),
                message["role"].isin(*loss_roles).alias("learned"),
            )

        return F.transform(message["texts"], render_turn)

    return F.flatten(F.transform(messages, render_message))


def _compute_loss_spans(segments: Column) -> Column:
    def add_segment(acc: Column, segment: Column) -> Column:
        start = acc["length"] + F.length(segment["lead"])
        end = start + F.length(segment["text"])
        spans = F.concat(
            acc["spans"], F.array(F.struct(start.alias("start"), end.alias("end")))
        )
        return F.struct(
            end.alias("length"),
            F.when(segment["learned"], spans).otherwise(acc["spans"]).alias("spans"),
        )

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    return F.aggregate(
        segments,
        F.struct(F.lit(0).alias("length"), empty_spans.alias("spans")),
        add_segment,
    )["spans"]
