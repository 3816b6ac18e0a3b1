"""Deduplicate runs of lines using content-defined chunking.

A text is split into chunks at the local minima of a rolling hash over its line hashes. A boundary
depends only on the four surrounding lines, so a block of lines is split the same way wherever it
appears. Chunks have at least two lines, three on average, so single duplicate lines such as a
common heading are preserved. In a run of identical lines the hash has no minimum, so the run is
split every two lines, counted from its start.

Only hashes are shuffled to find candidate duplicates, which are then compared byte by byte.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.columns import (
    WORD_PATTERN,
    with_pushdown_barrier,
    let,
    null_to_empty,
    index_range,
    restore_input_columns,
    row_key,
    nest_input_columns,
)
from daybook.operators.joins import join_small
from daybook.sources.scratch import stage, stage_result


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Remove from ``text`` every chunk seen earlier in the corpus, and add ``n_removed_lines``.

    The first occurrence is kept, ordered by ``doc_id`` (nulls last) and position in the text. Ties
    between different texts with the same id are broken by a hash of the text. Rows with the same
    id and text count as one document and get the same result. Chunks with fewer than two lines
    containing a word are always kept, so null, empty and single-line texts of any length are
    unchanged. A text becomes empty if all its chunks are removed.
    """
    duplicates = stage_result(docs.sparkSession, lambda: _find_duplicate_chunks(docs))
    joined = join_small(
        nest_input_columns(docs, row_key().alias("key"), "text"),
        duplicates,
        "key",
        "left",
    )
    deduplicated_text = let(split_line_chunks(F.col("text")), _remove_listed_chunks)
    text = F.when(F.isnull("chunk_nos"), F.col("text")).otherwise(deduplicated_text)
    result = with_pushdown_barrier(
        text=text, n_removed_lines=F.coalesce("n_lines", F.lit(0))
    )
    return restore_input_columns(
        joined.select("row", result), "text", "n_removed_lines"
    )


def split_line_chunks(text: Column) -> Column:
    """Split a text into chunks that reproduce it when joined with newlines."""

    def split_at(lines: Column, starts: Column) -> Column:
        def build_chunk(start: Column, i: Column) -> Column:
            end = F.coalesce(F.get(starts, i + 1), F.size(lines))
            return F.array_join(F.slice(lines, start + 1, end - start), "\n")

        return F.transform(starts, build_chunk)

    return let(
        F.split(null_to_empty(text), "\n"),
        lambda lines: let(
            let(_rolling_hashes(lines), _find_chunk_starts),
            lambda starts: split_at(lines, starts),
        ),
    )


def _rolling_hashes(lines: Column) -> Column:
    """Compute a cyclic polynomial hash of each line and the preceding line."""

    def rotate_left(value: Column) -> Column:
        return F.shiftleft(value, 1).bitwiseOR(F.shiftrightunsigned(value, 63))

    def combine_adjacent(hashes: Column) -> Column:
        return F.transform(
            hashes, lambda x, i: x.bitwiseXOR(rotate_left(F.get(hashes, i - 1)))
        )

    return let(F.transform(lines, lambda line: F.xxhash64(line)), combine_adjacent)


def _find_chunk_starts(rolling: Column) -> Column:
    """Return chunk start indices: 0, strict local minima, and forced splits in equal-hash runs.

    A new chunk never starts at the second or last line.
    """

    def is_chunk_start(i: Column) -> Column:
        previous, current, following = (
            F.get(rolling, i + offset) for offset in (-1, 0, 1)
        )
        return (i == 0) | ((current < previous) & (current < following))

    def is_tied(i: Column) -> Column:
        previous, current, following = (
            F.get(rolling, i + offset) for offset in (-1, 0, 1)
        )
        return (current == previous) & (current == following)

    line_indices = index_range(F.size(rolling))
    forced_starts = let(F.filter(line_indices, is_tied), _take_alternate_positions)
    return F.sort_array(F.concat(F.filter(line_indices, is_chunk_start), forced_starts))


def _take_alternate_positions(places: Column) -> Column:
    """Return every other position in each run of consecutive positions, starting with the first."""

    def find_run_bounds(offset: int) -> Column:
        return F.filter(
            places, lambda pos, i: ~F.get(places, i + offset).eqNullSafe(pos + offset)
        )

    runs = F.zip_with(
        find_run_bounds(-1),
        find_run_bounds(1),
        lambda first, last: F.sequence(first, last, F.lit(2)),
    )
    return F.flatten(runs)


def _find_duplicate_chunks(docs: DataFrame) -> DataFrame:
    """Return the duplicate chunk indices and their total line count for each document key."""
    keyed_docs = docs.select(row_key().alias("key"), "text")
    candidates = stage(
        _fetch_chunk_content(keyed_docs, stage(_find_candidate_chunks(keyed_docs)))
    )
    location = F.struct("key", "chunk_no")
    first_occurrences = stage(
        candidates.groupBy("chunk").agg(F.min(location).alias("first_place"))
    )
    return (
        join_small(candidates, first_occurrences, "chunk")
        .where(location != F.col("first_place"))
        .select("key", "chunk_no", F.size(F.split("chunk", "\n")).alias("n_lines"))
        .distinct()
        .groupBy("key")
        .agg(_collect_chunk_numbers(), F.sum("n_lines").alias("n_lines"))
    )


def _find_candidate_chunks(keyed_docs: DataFrame) -> DataFrame:
    chunks = keyed_docs.select(
        "key", F.posexplode(split_line_chunks(F.col("text"))).alias("no", "chunk")
    )
    n_nonblank_lines = F.size(
        F.filter(F.split("chunk", "\n"), lambda line: line.rlike(WORD_PATTERN))
    )
    hashes = stage(
        chunks.where(n_nonblank_lines >= 2).select(
            "key",
            F.col("no").alias("chunk_no"),
            _chunk_hash(F.col("chunk")).alias("hash"),
        )
    )
    duplicate_hashes = stage(
        hashes.groupBy("hash").count().where("count > 1").select("hash")
    )
    return (
        join_small(hashes, duplicate_hashes, "hash", "semi")
        .groupBy("key")
        .agg(_collect_chunk_numbers())
    )


def _fetch_chunk_content(keyed_docs: DataFrame, candidates: DataFrame) -> DataFrame:
    def select_chunks(chunks: Column) -> Column:
        return F.transform(
            "chunk_nos",
            lambda i: F.struct(i.alias("chunk_no"), chunks[i].alias("chunk")),
        )

    return join_small(keyed_docs, candidates, "key").select(
        "key", F.inline(let(split_line_chunks(F.col("text")), select_chunks))
    )


def _remove_listed_chunks(chunks: Column) -> Column:
    retained_indices = F.array_except(index_range(F.size(chunks)), "chunk_nos")
    return F.array_join(F.transform(retained_indices, lambda i: chunks[i]), "\n")


def _chunk_hash(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def _collect_chunk_numbers() -> Column:
    return F.collect_set("chunk_no").alias("chunk_nos")
