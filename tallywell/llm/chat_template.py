"""Canonical turns as training text with a loss mask, and back again, in SQL functions only."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    inline,
    isnotnull,
    lit,
    octet_length,
    replace,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from tallywell.functions.sql import quote
from tallywell.llm.frames import evaluate_once

ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``turn_start``, role, ``role_end``, text, ``turn_end`` and a line feed.

    Inside roles and texts a backslash is doubled, and a marker becomes a backslash and the marker's
    number. No content can therefore open or close a turn, and all of it can be restored.
    """

    turn_start: str = "### "
    turn_end: str = "</turn>"
    role_end: str = ": "
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if not all(re.fullmatch(r"[^\\0-2]+", marker) for marker in self._markers):
            raise ValueError(
                "Markers can't be empty or hold a backslash or one of the digits 0 to 2."
            )
        if any(
            end.startswith(end[at:])
            for end in (self.turn_end, self.role_end)
            for at in range(1, len(end))
        ):
            raise ValueError("A closing marker can't end the way it begins.")

    def render(self, turns: Column) -> Column:
        """The struct of the ``formatted`` text and the ``loss_spans`` for an array of role and text."""
        closing = self.turn_end + "\n"

        def written(turn: Column) -> Column:
            role = self._escape(turn["role"], self._markers)
            text = self._escape(turn["text"], self._markers[:2])
            head = concat(lit(self.turn_start), role, lit(self.role_end))
            is_trained = turn["role"].isin(*self.trained_roles)
            return struct(
                head.alias("head"), text.alias("text"), is_trained.alias("loss")
            )

        def assemble(parts: Column) -> Column:
            whole = transform(
                parts, lambda part: concat(part["head"], part["text"], lit(closing))
            )
            starts = aggregate(whole, array(lit(0)), _append_next_offset)
            spans = array_compact(zip_with(parts, starts, _loss_span))
            return struct(
                concat_ws("", whole).alias("formatted"), spans.alias("loss_spans")
            )

        return when(
            isnotnull(turns), evaluate_once(transform(turns, written), assemble)
        )

    def parse(self, formatted: Column) -> Column:
        """The turns of a formatted text."""

        def restore(turn: Column) -> Column:
            halves = split(
                substr(turn, lit(len(self.turn_start) + 1)),
                _quote_regex(self.role_end),
                2,
            )
            restored = transform(halves, lambda half: self._unescape(half))
            return evaluate_once(
                restored,
                lambda both: struct(both[0].alias("role"), both[1].alias("text")),
            )

        pieces = split(formatted, _quote_regex(self.turn_end + "\n"))
        return transform(F.filter(pieces, lambda turn: turn != ""), restore)

    def masked_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """The unescaped text under each span of the loss mask."""

        def cut(content: Column) -> Column:
            pieces = transform(
                loss_spans,
                lambda span: substr(content, span["start"] + 1, span["length"]),
            )
            return transform(pieces, lambda piece: self._unescape(piece.cast("string")))

        return evaluate_once(formatted.cast("binary"), cut)

    @property
    def _markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.turn_end, self.role_end

    def _escape(self, text: Column, markers: tuple[str, ...]) -> Column:
        text = replace(coalesce(text, lit("")), lit(ESCAPE), lit(2 * ESCAPE))
        for number, marker in enumerate(markers):
            text = replace(text, lit(marker), lit(f"{ESCAPE}{number}"))
        return text

    def _unescape(self, text: Column) -> Column:
        def restore(piece: Column) -> Column:
            for number, marker in enumerate(self._markers):
                piece = replace(piece, lit(f"{ESCAPE}{number}"), lit(marker))
            return piece

        return concat_ws(ESCAPE, transform(split(text, re.escape(2 * ESCAPE)), restore))


def format_chats(
    chats: DataFrame,
    turns_column: str = "turns",
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Replace a column of turns by the ``formatted`` text and its ``loss_spans``.

    A span is the ``start`` (from 0) and ``length`` of one trained turn's text, in UTF-8 bytes. Null roles
    and texts count as empty, no turns give an empty text, and a null array gives nulls. Every row is
    formatted on its own, repeated or not. Other columns stay, except those named like the results.
    """
    replaced = (turns_column.lower(), "formatted", "loss_spans")
    kept = [quote(name) for name in chats.columns if name.lower() not in replaced]
    return chats.select(*kept, inline(array(template.render(col(quote(turns_column))))))


def _append_next_offset(starts: Column, turn: Column) -> Column:
    return concat(starts, array(element_at(starts, -1) + octet_length(turn)))


def _loss_span(part: Column, start: Column) -> Column:
    begin = start + octet_length(part["head"])
    length = octet_length(part["text"])
    return when(part["loss"], struct(begin.alias("start"), length.alias("length")))


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"
