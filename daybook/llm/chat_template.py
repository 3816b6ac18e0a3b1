"""Render conversations as training text, with a loss mask over the assistant's messages.

A turn is ``<|im_start|>``, the role, a newline, the text, ``<|im_end|>`` and a newline. Roles are
percent-encoded. Text is escaped by inserting a backslash between the two characters of every
``<|``, including pairs already separated by backslashes. This prevents control token injection
and keeps the encoding reversible.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import batched, groupby
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from daybook.llm.chat_layouts import LAYOUTS, Layout, canonical_turns
from daybook.operators.joins import join_small
from daybook.sources.scratch import stage

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"

_ESCAPE_PATTERN = re.compile(r"<(?=\\*+\|)")
_UNESCAPE_PATTERN = re.compile(r"<\\(?=\\*+\|)")
_TURN_PATTERN = re.compile(
    f"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}", re.DOTALL
)

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_PART_FIELDS = {
    "part": pa.int64(),
    "is_whole": pa.bool_(),
    "text": pa.string(),
    "loss_spans": pa.list_(_SPAN_TYPE),
}
_DIGEST_FIELDS = {
    "n_turns": pa.int64(),
    "turns_sha256": pa.string(),
    "loss_chars": pa.int64(),
    "loss_sha256": pa.string(),
    "formatted_chars": pa.int64(),
}
_ROWS_PER_BATCH = 64


def escape(text: str) -> str:
    """Escape ``text`` so that it contains no control tokens."""
    return _ESCAPE_PATTERN.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _UNESCAPE_PATTERN.sub("<", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted text back into its ``(role, text)`` pairs."""
    return [
        (unquote(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def format_chats(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    section_turns: int = 10_000,
    part_chars: int = 1_000_000,
) -> DataFrame:
    """Format rows of ``conv_id``, ``position`` and a JSON ``record`` in any of the ``layouts``.

    Returns ``conv_id``, ``text`` and ``loss_spans``, the end-exclusive ``(start, end)`` code point
    offsets of each assistant message. A typical conversation is one row with ``is_whole`` set.
    A very large one is partitioned across tasks by ``section``, each covering ``section_turns``
    positions. A section starts a new ``part`` after the turn that reaches ``part_chars``.

    Records are ordered by position, then by role and text. Those with a null position come last,
    in a null section. Duplicate records are kept. Null roles and texts become empty strings. Rows
    with a null id form one conversation. Records without turns are skipped; use ``canonical_turns``
    to find them. Other columns are ignored, and empty input produces an empty result.
    """
    sectioned = records.select("conv_id", "position", "record").selectExpr(
        "*",
        f"position DIV {section_turns} AS section",
        "struct(conv_id) AS conversation",
    )
    outside_first_section = sectioned.where("section IS DISTINCT FROM 0")
    split_conversations = stage(
        outside_first_section.selectExpr("conversation", "true AS is_spread").distinct()
    )
    turns = (
        canonical_turns(
            join_small(sectioned, split_conversations, "conversation", "left"), layouts
        )
        .select("conv_id", "section", "position", "turns", "is_spread")
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "position", "turns")
    )
    return _map_consecutive_groups(
        turns,
        ["conv_id", "section"],
        lambda rows: _render_parts(rows, part_chars),
        _PART_FIELDS,
    )


def digest_chats(parts: DataFrame) -> DataFrame:
    """Compute a digest of each formatted conversation for validation against its source.

    A digest has the turn count, the SHA-256 over each turn's role, newline, text and newline, the
    code point count and SHA-256 of the unescaped text under the loss mask, and the formatted length.
    Single-row conversations need no shuffle. SHA-256 is sequential, so the parts of a split
    conversation are streamed through one task in order.
    """
    split_parts = parts.where("NOT is_whole").repartition("conv_id")
    sorted_parts = split_parts.sortWithinPartitions(
        "conv_id", F.asc_nulls_last("section"), "part"
    )
    return _map_consecutive_groups(
        parts.where("is_whole").union(sorted_parts),
        ["conv_id"],
        _compute_digest,
        _DIGEST_FIELDS,
    )


def _render_parts(records: Iterable[dict], part_chars: int) -> Iterator[tuple]:
    part_index = 0
    fragments = []
    spans = []
    length = 0
    is_split = False
    for is_split, turn in (
        (row["is_spread"], turn) for row in records for turn in row["turns"]
    ):
        if length >= part_chars:
            yield part_index, False, "".join(fragments), spans
            part_index = part_index + 1
            fragments = []
            spans = []
            length = 0
        header = f"{START}{quote(turn['role'])}\n"
        text = escape(turn["text"])
        start = length + len(header)
        if turn["role"] == TRAINED_ROLE:
            spans.append((start, start + len(text)))
        fragments += [header, text, END]
        length = start + len(text) + len(END)
    if fragments:
        yield part_index, part_index == 0 and not is_split, "".join(fragments), spans


def _compute_digest(parts: Iterable[dict]) -> Iterator[tuple]:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    yield n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


def _map_consecutive_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[Iterable[dict]], Iterable[tuple]],
    output_fields: dict[str, pa.DataType],
) -> DataFrame:
    """Stream each group of consecutive rows with the same ``keys`` through ``func``."""
    schema = pa.schema(
        {key: to_arrow_type(df.schema[key].dataType) for key in keys} | output_fields
    )

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (
            dict(zip(schema.names, (*key, *result)))
            for key, group in groupby(rows, lambda row: [row[name] for name in keys])
            for result in func(group)
        )
        for chunk in batched(results, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), schema)

    return df.mapInArrow(map_partition, from_arrow_schema(schema))
