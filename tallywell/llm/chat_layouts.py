"""From chat records in many JSON layouts to canonical turns, in SQL functions only.

A record's fingerprint is the hash of its nested field paths, such as ``messages[].role``. Each declared
layout stands for the fingerprints of its required paths with any of its optional ones, so one lookup
picks a record's mapping. Paths that no layout mentions are metadata and don't count. A record that mixes
or lacks fields is not guessed at: it stays unmapped, and :func:`layout_report` shows what to declare.
"""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    flatten,
    isnotnull,
    lit,
    map_entries,
    nullif,
    sha2,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from tallywell.functions.sql import quote


@dataclass(frozen=True)
class Turn:
    """One turn of a fixed role. Its text is at ``path``, followed after a blank line by any at ``addition``.

    An ``optional`` turn is left out where its text is absent or null.
    """

    role: str
    path: str
    addition: str | None = None
    optional: bool = False

    def paths(self) -> dict[str, bool]:
        """The paths that are read, and whether each is required."""
        return {self.path: not self.optional} | (
            {self.addition: False} if self.addition else {}
        )

    def turns(self, record: Column) -> Column:
        text = _extract_text(record, self.path)
        added = (
            [nullif(_extract_text(record, self.addition), lit(""))]
            if self.addition
            else []
        )
        turns = array(_make_turn(lit(self.role), concat_ws("\n\n", text, *added)))
        return F.filter(turns, lambda _: isnotnull(text)) if self.optional else turns


@dataclass(frozen=True)
class TurnList:
    """An array of turns at ``path``, with the paths of role and text inside an element, and roles to rename."""

    path: str
    role_path: str
    text_path: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> dict[str, bool]:
        return {
            f"{self.path}[].{self.role_path}": True,
            f"{self.path}[].{self.text_path}": True,
        }

    def turns(self, record: Column) -> Column:
        def convert(element: Column) -> Column:
            role = _extract_text(element, self.role_path)
            renamed = [when(role == old, new) for old, new in self.roles.items()]
            return _make_turn(
                coalesce(*renamed, role), _extract_text(element, self.text_path)
            )

        return transform(
            try_variant_get(record, f"$.{self.path}", "array<variant>"), convert
        )


type Layouts = Mapping[str, Sequence[Turn | TurnList]]

_SYSTEM = Turn("system", "system", optional=True)
LAYOUTS: Layouts = {
    "messages": [_SYSTEM, TurnList("messages", "role", "content")],
    "conversations": [
        _SYSTEM,
        TurnList(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ],
    "dialogue": [TurnList("dialogue.turns", "author.role", "text")],
    "instruction": [
        _SYSTEM,
        Turn("user", "instruction", addition="input"),
        Turn("assistant", "output"),
    ],
    "prompt_completion": [
        _SYSTEM,
        Turn("user", "prompt"),
        Turn("assistant", "completion"),
    ],
    "prompt_response": [_SYSTEM, Turn("user", "prompt"), Turn("assistant", "response")],
    "question_answer": [
        _SYSTEM,
        Turn("user", "question", addition="context"),
        Turn("assistant", "answer"),
    ],
}


def normalize_turns(
    records: DataFrame, json_column: str = "record", layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Replace a column of JSON text by ``fingerprint``, ``layout`` and ``turns``, an array of role and text.

    A null role or text in a record becomes empty. A record that is null, malformed, without turns or of
    no declared layout keeps its row, with null layout and turns. Every row is mapped on its own, repeated
    or not, without a shuffle. Other columns stay, except those named like the results.
    """
    known = create_map(
        *(
            lit(text)
            for entry in _layout_by_fingerprint(layouts).items()
            for text in entry
        )
    )
    described = _with_fingerprint(records, json_column, layouts)
    chosen = described.withColumn("layout", try_element_at(known, "fingerprint"))
    mapped = [
        when(
            col("layout") == name,
            concat(*(part.turns(col("parsed")) for part in parts)),
        )
        for name, parts in layouts.items()
    ]
    replaced = (json_column.lower(), "fingerprint", "layout", "turns")
    kept = [
        col("row")[name].alias(name)
        for name in records.columns
        if name.lower() not in replaced
    ]
    return chosen.withColumn("turns", coalesce(*mapped)).select(
        *kept, "fingerprint", "layout", "turns"
    )


def layout_report(
    records: DataFrame, json_column: str = "record", layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Per set of field ``paths``, metadata included: its ``fingerprint`` and the number of ``records``."""
    described = _with_fingerprint(records, json_column, layouts)
    return described.groupBy("paths", "fingerprint").agg(F.count("*").alias("records"))


def _with_fingerprint(
    records: DataFrame, json_column: str, layouts: Layouts
) -> DataFrame:
    declared = sorted(
        {path for parts in layouts.values() for part in parts for path in part.paths()}
    )
    depth = max(path.count(".") + 1 for path in declared)
    parsed = records.select(
        struct("*").alias("row"), try_parse_json(quote(json_column)).alias("parsed")
    )
    listed = parsed.withColumn(
        "paths", array_sort(_extract_field_paths(col("parsed"), depth))
    )
    known_paths = array_intersect(lit(declared), "paths")
    return listed.withColumn("fingerprint", sha2(array_join(known_paths, "\n"), 256))


def _layout_by_fingerprint(layouts: Layouts) -> dict[str, str]:
    chosen = {}
    for name, parts in layouts.items():
        paths = {
            path: required for part in parts for path, required in part.paths().items()
        }
        optional = [path for path, required in paths.items() if not required]
        for absent in (
            subset
            for count in range(len(optional) + 1)
            for subset in combinations(optional, count)
        ):
            fingerprint = hashlib.sha256(
                "\n".join(sorted(paths.keys() - absent)).encode()
            ).hexdigest()
            if chosen.setdefault(fingerprint, name) != name:
                raise ValueError(
                    f"The layouts '{chosen[fingerprint]}' and '{name}' can have the same fields."
                )
    return chosen


def _extract_field_paths(value: Column, depth: int) -> Column:
    """The distinct paths of a JSON object's fields, down to ``depth`` names; ``[]`` stands for array elements."""

    def below(entry: Column) -> Column:
        name, inner = entry["key"], entry["value"]
        if depth == 1:
            return array(name)
        elements = coalesce(try_variant_get(inner, "$", "array<variant>"), array())
        in_elements = array_distinct(
            flatten(
                transform(
                    elements, lambda element: _extract_field_paths(element, depth - 1)
                )
            )
        )
        return concat(
            array(name),
            transform(
                _extract_field_paths(inner, depth - 1),
                lambda path: concat(name, lit("."), path),
            ),
            transform(in_elements, lambda path: concat(name, lit("[]."), path)),
        )

    entries = map_entries(try_variant_get(value, "$", "map<string, variant>"))
    return coalesce(flatten(transform(entries, below)), array())


def _extract_text(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "string")


def _make_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )
