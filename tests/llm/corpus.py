"""Synthetic documents and pure Python reference implementations shared across tests."""

import random
import re
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from daybook.llm.columns import WORD_PATTERN
from daybook.sources.scratch import create_small_df

VOCABULARY = [
    "".join(parts) for parts in product("bdgklmnprstv", "aeiou", "lmnrst", "aeiou")
]

# Edge case (doc_id, text) rows that every operator must handle.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-4, "one"),
    (-4, "one"),
    (-4, "another text under the same id"),
    (-5, "no break or\x1cseparator\x85splits 🎁 É\0"),
    (None, "a text without an id"),
    (None, None),
]

# Names of the operators' internal columns, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key words text_key salt origin epochs rest found cut passages chunk_nos n_lines line_nos"
    " host leads converted count item a.b"
).split()


def generate_text(
    rng: random.Random, n_words: int, words_per_line: int | None = None
) -> str:
    """Generate random words, on a single line unless ``words_per_line`` is given."""
    tokens = rng.choices(VOCABULARY, k=n_words)
    width = words_per_line or max(n_words, 1)
    return "\n".join(" ".join(tokens[i : i + width]) for i in range(0, n_words, width))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Randomly replace, insert or delete words, and return the text as a single line."""
    tokens = words_of(text)
    for _ in range(n_edits):
        pos = rng.randrange(len(tokens))
        n_deleted, n_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        tokens[pos : pos + n_deleted] = rng.choices(VOCABULARY, k=n_inserted)
    return " ".join(tokens)


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def get_ngrams(tokens: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id``, ``text`` and any extra columns."""
    schema = ", ".join(["doc_id long", "text string", *extra_columns])
    return create_small_df(spark, list(rows), schema).repartition(3)
