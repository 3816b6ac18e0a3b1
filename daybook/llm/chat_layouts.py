"""Normalize chat records with different JSON layouts into canonical turns.

A record's *fingerprint* is a hash of its nested field paths. The matching layout is detected for
the first record with each fingerprint and cached for later ones. A layout is a declarative mapping
to the role and text fields, so a new source needs only a new entry, not new code.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from daybook.llm.columns import restore_input_columns, nest_input_columns

_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_CONVERTED_RECORD_TYPE = pa.struct(
    {"fingerprint": pa.string(), "layout": pa.string(), "turns": _TURNS_TYPE}
)


@dataclass(frozen=True)
class TurnMapping:
    """Field mapping for one turn or, if ``each`` is set, for one turn per array element.

    Paths use dot notation, with ``[]`` after an array, and are relative to the element if there is
    one. The values at the ``text`` paths are joined by blank lines. The role is read from
    ``role_at`` if set, and is ``role`` otherwise. An ``optional`` turn with no text is skipped.
    """

    text: tuple[str, ...]
    role: str = ""
    role_at: str = ""
    each: str = ""
    optional: bool = False

    def fits(self, paths: set[str]) -> bool:
        """Return whether ``paths`` includes the fields that this mapping requires."""

        def has_path(path: str) -> bool:
            return f"{self.each}.{path}".lstrip(".") in paths

        return (
            self.optional
            or any(map(has_path, self.text))
            and (not self.role_at or has_path(self.role_at))
        )

    def read(self, record: object) -> Iterator[tuple[str, str]]:
        """Yield ``(role, text)`` pairs. Nulls become empty; non-string scalars are JSON-encoded."""
        for element in _get_values_at_path(record, self.each):
            role = (
                "".join(_iter_texts_at_path(element, self.role_at))
                if self.role_at
                else self.role
            )
            text = "\n\n".join(
                text
                for path in self.text
                for text in _iter_texts_at_path(element, path)
            )
            if text or not self.optional:
                yield role, text


@dataclass(frozen=True)
class Layout:
    """A mapping from one record schema to turns. ``roles`` maps source roles to canonical ones."""

    name: str
    turns: tuple[TurnMapping, ...]
    roles: Mapping[str, str] = field(default_factory=dict)


_SYSTEM_TURN = TurnMapping(("system", "system_prompt"), "system", optional=True)
_CONTENT_PATHS = ("content", "content[].text")
_ROLE_ALIASES = {"human": "user", "gpt": "assistant"}


def _build_prompt_response_layout(
    name: str, prompt_paths: tuple[str, ...], response_paths: tuple[str, ...]
) -> Layout:
    return Layout(
        name,
        (
            _SYSTEM_TURN,
            TurnMapping(prompt_paths, "user"),
            TurnMapping(response_paths, "assistant"),
        ),
    )


# Common layouts of public chat and instruction datasets. The first matching layout is used.
LAYOUTS = (
    Layout(
        "messages",
        (_SYSTEM_TURN, TurnMapping(_CONTENT_PATHS, role_at="role", each="messages[]")),
    ),
    Layout(
        "speakers",
        (_SYSTEM_TURN, TurnMapping(("value",), role_at="from", each="conversations[]")),
        _ROLE_ALIASES,
    ),
    _build_prompt_response_layout(
        "instruction", ("instruction", "input", "context"), ("output", "response")
    ),
    _build_prompt_response_layout("prompt", ("prompt",), ("completion", "response")),
    _build_prompt_response_layout("question", ("question",), ("answer", "response")),
    Layout("message", (TurnMapping(("text", *_CONTENT_PATHS), role_at="role"),)),
    Layout(
        "authored_message", (TurnMapping(("content.parts[]",), role_at="author.role"),)
    ),
)


def canonical_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse the JSON ``record`` column and add ``fingerprint``, ``layout`` and ``turns``.

    Each turn is a ``(role, text)`` struct, and unmapped fields are ignored. An unmatched record has
    a null layout and no turns; count those by fingerprint to see which layouts are missing. A null,
    empty or malformed record has no paths, so it never matches. Rows are converted independently.
    """

    @F.arrow_udf(from_arrow_type(_CONVERTED_RECORD_TYPE))
    def convert_batch(texts: pa.Array) -> pa.Array:
        layout_cache: dict[str, Layout | None] = {}
        return pa.array(
            (_convert_record(text.as_py(), layouts, layout_cache) for text in texts),
            _CONVERTED_RECORD_TYPE,
        )

    converted = nest_input_columns(records, convert_batch("record").alias("converted"))
    return restore_input_columns(
        converted.select("row", "converted.*"), *_CONVERTED_RECORD_TYPE.names
    )


def _convert_record(
    raw_json: str | None,
    layouts: Sequence[Layout],
    layout_cache: dict[str, Layout | None],
) -> tuple[str, str | None, list[tuple[str, str]]]:
    try:
        record = json.loads(raw_json or "null")
        paths = set(_iter_paths(record))
    except (ValueError, RecursionError):
        record, paths = None, set()
    fingerprint = blake2b(json.dumps(sorted(paths)).encode(), digest_size=8).hexdigest()
    if fingerprint not in layout_cache:
        matches = (
            candidate
            for candidate in layouts
            if all(mapping.fits(paths) for mapping in candidate.turns)
        )
        layout_cache[fingerprint] = next(matches, None)
    if (layout := layout_cache[fingerprint]) is None:
        return fingerprint, None, []
    turns = (turn for mapping in layout.turns for turn in mapping.read(record))
    return (
        fingerprint,
        layout.name,
        [(layout.roles.get(role, role), text) for role, text in turns],
    )


def _iter_paths(value: object, path: str = "") -> Iterator[str]:
    if path:
        yield path
    if isinstance(value, dict):
        for name, child in value.items():
            yield from _iter_paths(child, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for element in value:
            yield from _iter_paths(element, f"{path}[]")


def _get_values_at_path(record: object, path: str) -> list:
    values = [record]
    for segment in filter(None, path.split(".")):
        values = [
            value.get(segment.removesuffix("[]"))
            for value in values
            if isinstance(value, dict)
        ]
        if segment.endswith("[]"):
            values = [
                element
                for value in values
                if isinstance(value, list)
                for element in value
            ]
    return values


def _iter_texts_at_path(record: object, path: str) -> Iterator[str]:
    """Yield non-empty scalars at a path as text. Lone surrogates, which JSON allows, become "?"."""
    for value in _get_values_at_path(record, path):
        if isinstance(value, int | float):
            yield json.dumps(value)
        elif value and isinstance(value, str):
            yield value.encode(errors="replace").decode()
