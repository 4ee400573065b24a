"""Normalize chat records with different layouts to a common schema: a list of (role, text) turns.

A record's schema fingerprint is a hash of its nested field paths, such as ``messages[].role``. The fingerprint
selects a ``Layout``, which maps fields to turns. Supporting a new dataset only requires declaring a new layout.
"""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_hexdigest

from tillstone.functions import ColumnOrName
from tillstone.llm.tasks import apply_row_udf

_SCHEMA_CACHE_SIZE = 100_000


def _extract_values(node, path: str) -> list:
    """Return all values at a dotted path, in order. A ``[]`` suffix expands a list into its elements."""
    values = [node]
    for segment in path.split(".") if path else []:
        name = segment.removesuffix("[]")
        values = [
            value[name] for value in values if isinstance(value, dict) and name in value
        ]
        if name != segment:
            values = [
                element
                for value in values
                if isinstance(value, list)
                for element in value
            ]
    return values


def _extract_text(node, paths: Iterable[str]) -> str:
    """Join the non-empty strings and numbers at the paths with blank lines. Unpaired surrogates become ``?``."""
    parts = (
        str(value)
        for path in paths
        for value in _extract_values(node, path)
        if isinstance(value, str | int | float)
    )
    return "\n\n".join(filter(None, parts)).encode(errors="replace").decode()


@dataclass(frozen=True)
class TurnMapping:
    """Field mapping for one turn, using a fixed ``role`` or ``role_path``. Optional turns are skipped if empty."""

    text_paths: Sequence[str]
    role: str = ""
    role_path: str | None = None
    is_optional: bool = False


@dataclass(frozen=True)
class RepeatedTurnMapping:
    """Turn mappings applied to each value at ``path``, with their paths resolved relative to that value."""

    path: str
    turns: Sequence[TurnMapping]


@dataclass(frozen=True)
class Layout:
    """Schema mapping for records that contain all ``required`` paths. ``roles`` maps source to output role names."""

    name: str
    required: Sequence[str]
    turns: Sequence[TurnMapping | RepeatedTurnMapping]
    roles: Mapping[str, str] = field(default_factory=dict)

    def convert(self, record) -> Iterator[tuple[str, str]]:
        """Yield the record's (role, text) pairs. Null roles and texts become empty strings."""
        for mapping in self.turns:
            repeated = (
                mapping
                if isinstance(mapping, RepeatedTurnMapping)
                else RepeatedTurnMapping("", [mapping])
            )
            for node in _extract_values(record, repeated.path):
                for turn in repeated.turns:
                    role = (
                        _extract_text(node, [turn.role_path])
                        if turn.role_path
                        else turn.role
                    )
                    if (
                        text := _extract_text(node, turn.text_paths)
                    ) or not turn.is_optional:
                        yield self.roles.get(role, role), text


_SYSTEM_TURN = TurnMapping(["system", "system_prompt"], "system", is_optional=True)


def _make_prompt_response_layout(
    name: str, prompt_paths: Sequence[str], response_path: str
) -> Layout:
    return Layout(
        name,
        [prompt_paths[0], response_path],
        [
            _SYSTEM_TURN,
            TurnMapping(prompt_paths, "user"),
            TurnMapping([response_path], "assistant"),
        ],
    )


# Layouts used by public chat and instruction datasets. The first match takes precedence.
LAYOUTS = (
    Layout(
        "messages",
        ["messages[].role"],
        [
            _SYSTEM_TURN,
            RepeatedTurnMapping(
                "messages[]",
                [TurnMapping(["content", "content[].text"], role_path="role")],
            ),
        ],
    ),
    Layout(
        "speakers",
        ["conversations[].from"],
        [
            _SYSTEM_TURN,
            RepeatedTurnMapping(
                "conversations[]", [TurnMapping(["value"], role_path="from")]
            ),
        ],
        roles={"human": "user", "gpt": "assistant", "bot": "assistant"},
    ),
    Layout(
        "dialogue_pairs",
        ["dialogue[].user", "dialogue[].assistant"],
        [
            _SYSTEM_TURN,
            RepeatedTurnMapping(
                "dialogue[]",
                [
                    TurnMapping(["user"], "user"),
                    TurnMapping(["assistant"], "assistant"),
                ],
            ),
        ],
    ),
    _make_prompt_response_layout(
        "instruction_output", ["instruction", "input"], "output"
    ),
    _make_prompt_response_layout(
        "instruction_response", ["instruction", "context"], "response"
    ),
    _make_prompt_response_layout("prompt_completion", ["prompt"], "completion"),
    _make_prompt_response_layout("prompt_response", ["prompt"], "response"),
    _make_prompt_response_layout("question_answer", ["question", "context"], "answer"),
    Layout("single_turn", ["role", "text"], [TurnMapping(["text"], role_path="role")]),
)


def get_field_paths(node, prefix: str = "") -> set[str]:
    """Return the paths of all leaf fields in a parsed JSON value, including nulls."""
    if isinstance(node, dict):
        return {
            path
            for name, value in node.items()
            for path in get_field_paths(value, f"{prefix}.{name}")
        }
    if isinstance(node, list):
        return {
            path for element in node for path in get_field_paths(element, f"{prefix}[]")
        }
    return {prefix.removeprefix(".")}


def schema_fingerprint(paths: Iterable[str]) -> str:
    """Return a 16-character hex digest of the field paths, independent of field values and order."""
    return xxh64_hexdigest(json.dumps(sorted(paths)).encode())


class _Converter:
    def __init__(self, layouts: Sequence[Layout], pinned: Mapping[str, Layout]):
        self._layouts = layouts
        self._by_fingerprint = dict(pinned)

    def _layout(self, fingerprint: str, paths: set[str]) -> Layout | None:
        if fingerprint in self._by_fingerprint:
            return self._by_fingerprint[fingerprint]
        layout = next(
            (layout for layout in self._layouts if paths.issuperset(layout.required)),
            None,
        )
        if len(self._by_fingerprint) < _SCHEMA_CACHE_SIZE:
            self._by_fingerprint[fingerprint] = layout
        return layout

    def convert(
        self, raw_json: str | None
    ) -> tuple[str | None, str | None, list | None]:
        try:
            record = json.loads(raw_json or "")
            paths = get_field_paths(record)
        except (ValueError, RecursionError):
            return None, None, None
        fingerprint = schema_fingerprint(paths)
        layout = self._layout(fingerprint, paths)
        return (
            fingerprint,
            layout and layout.name,
            layout and list(layout.convert(record)),
        )


def to_json_record(*columns: ColumnOrName) -> Column:
    """Serialize columns to a JSON record, keeping null fields so that they remain part of its schema."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def normalize_record(
    record: ColumnOrName,
    layouts: Sequence[Layout] = LAYOUTS,
    pinned: Mapping[str, Layout] | None = None,
) -> Column:
    """Parse a JSON column into a struct of the schema ``fingerprint``, matching ``layout`` and normalized ``turns``.

    ``pinned`` overrides the layout for specific fingerprints. Unmatched records get only a fingerprint, so
    grouping by it shows which layouts are missing. All three fields are null for null input or invalid JSON.
    """
    schema = "struct<fingerprint: string, layout: string, turns: array<struct<role: string, text: string>>>"
    return apply_row_udf(_Converter(layouts, pinned or {}).convert, schema, record)
