"""Word shingle sets for each distinct text, ordered by ascending corpus frequency.

Shingles are counted over the whole corpus. Counts are pre-aggregated within each shard of texts, so
even the most frequent shingle shuffles only one record per shard. Only totals above 1 are sent back
to the shards. The other shingles cannot be in any intersection, so they only count toward set size.

A shingle is a 64-bit hash, and its counter key is its bucket plus 32 of those bits. Rare key
collisions inflate counts, which affects the ordering but not the results.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm import vectors
from daybook.llm.columns import WORD_PATTERN
from daybook.session import shuffle_partitions
from daybook.sources.scratch import stage

_COUNT_DTYPE = np.dtype([("low_bits", "u4"), ("count", "u4")])
_PASSTHROUGH_COLUMNS = ["set_id", "text_key", "first_id", "copies"]
_SHINGLE_SETS_SCHEMA = (
    "set_id long, text_key binary, first_id long, copies long,"
    " size long, shingles array<long>, anchor long, typicality double"
)


class _IncidenceMatrix(NamedTuple):
    """A sparse text-by-shingle matrix, stored as pairs of indexes into a batch and ``hashes``."""

    texts: np.ndarray
    shingles: np.ndarray
    hashes: np.ndarray


def text_key() -> Column:
    """Return a 128-bit digest of ``text``, the join key between documents and shingle sets."""
    return F.unhex(F.substring(F.sha2("text", 256), 1, 32)).alias("text_key")


def build_shingle_sets(
    docs: DataFrame, shingle_size: int, threshold_pct: int
) -> DataFrame:
    """Return one row per distinct text that contains at least one word.

    * ``set_id``, ``text_key``: identifiers for the set and its text.
    * ``first_id``, ``copies``: the text's minimum document id and row count.
    * ``size``: the number of distinct shingles.
    * ``shingles``: the shingles shared with another text, rarest first. Empty if they make up less
      than ``threshold_pct`` percent of the set, which then cannot be similar to any other.
    * ``anchor``: the minimum hash among the *typical* shingles, those close to the median
      frequency. This ignores both boilerplate and unique edits, so near duplicates tend to match.
    * ``typicality``: the fraction of typical shingles, which is highest for the least edited copy.
    """
    texts_df = stage(
        docs.where(F.col("text").rlike(WORD_PATTERN))
        .groupBy("text")
        .agg(
            F.min("doc_id").cast("long").alias("first_id"), F.count("*").alias("copies")
        )
        .select("*", text_key(), F.octet_length("text").alias("n_bytes"))
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    n_texts, n_bytes = texts_df.agg(
        F.count("*"), F.coalesce(F.sum("n_bytes"), F.lit(1))
    ).first()
    n_buckets = vectors.bucket_count(n_bytes, shuffle_partitions(docs.sparkSession))
    texts_per_shard = max(vectors.BATCH_BYTES * n_texts // n_bytes, 1)
    sharded_df = texts_df.withColumn("shard", F.expr(f"set_id DIV {texts_per_shard}"))

    def emit_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, size in zip(*vectors.find_runs(batch["shard"].to_numpy())):
                for sub_batch in vectors.rebatch([batch.slice(start, size)]):
                    yield _compute_partial_counts(sub_batch, shingle_size, n_buckets)

    def build_sets(shard: pa.Table, merged_counts: pa.Table) -> pa.Table:
        totals = _read_totals(merged_counts)
        batches = vectors.rebatch(shard.to_batches())
        return pa.concat_tables(
            _build_ordered_sets(batch, totals, shingle_size, threshold_pct, n_buckets)
            for batch in batches
        )

    counts_schema = "shard long, bucket long, tallies binary"
    merged_counts_df = (
        sharded_df.select("shard", "text")
        .mapInArrow(emit_partial_counts, counts_schema)
        .groupBy("bucket")
        .applyInArrow(_merge_partial_counts, counts_schema)
    )
    return (
        sharded_df.groupBy("shard")
        .cogroup(merged_counts_df.groupBy("shard"))
        .applyInArrow(build_sets, _SHINGLE_SETS_SCHEMA)
    )


def _build_incidence_matrix(texts: pa.Array, shingle_size: int) -> _IncidenceMatrix:
    """Shingle a batch. Texts shorter than ``shingle_size`` words are padded to one shingle."""
    tokens = vectors.split_words(pc.ascii_lower(texts))
    lengths = np.maximum(tokens.counts, shingle_size)
    starts = vectors.group_offsets(lengths)
    padded = np.zeros(lengths.sum(), np.uint64)
    padded[
        np.repeat(starts, tokens.counts) + vectors.positions_in_group(tokens.counts)
    ] = tokens.hashes()
    n_windows = lengths - shingle_size + 1
    window_starts = np.repeat(starts, n_windows) + vectors.positions_in_group(n_windows)
    shingle_ids, hashes = pd.factorize(
        vectors.window_hashes(padded, shingle_size)[window_starts]
    )
    return _IncidenceMatrix(
        *vectors.distinct_pairs(vectors.group_indices(n_windows), shingle_ids), hashes
    )


def _compute_partial_counts(
    batch: pa.RecordBatch, shingle_size: int, n_buckets: int
) -> pa.RecordBatch:
    matrix = _build_incidence_matrix(batch["text"], shingle_size)
    counts = np.rec.fromarrays(
        [matrix.hashes.astype(np.uint32), np.bincount(matrix.shingles)], _COUNT_DTYPE
    )
    buckets, payloads = vectors.pack_records(
        counts, vectors.assign_buckets(matrix.hashes, n_buckets)
    )
    shard = pa.repeat(batch["shard"][0], len(buckets))
    return pa.record_batch({"shard": shard, "bucket": buckets, "tallies": payloads})


def _merge_partial_counts(reports: pa.Table) -> pa.Table:
    """Sum one bucket's partial counts and return the totals for each shard's repeated shingles."""
    counts, sizes = vectors.unpack_records(reports["tallies"], _COUNT_DTYPE)
    shingle_ids, _ = pd.factorize(counts["low_bits"])
    totals = np.bincount(shingle_ids, counts["count"])[shingle_ids]
    counts["count"] = np.minimum(totals, np.iinfo(np.uint32).max)
    source_shards = np.repeat(reports["shard"].to_numpy(), sizes)
    shards, payloads = vectors.pack_records(
        counts.compress(totals > 1), source_shards[totals > 1]
    )
    bucket = pa.repeat(reports["bucket"][0], len(shards))
    return pa.table({"shard": shards, "bucket": bucket, "tallies": payloads})


def _read_totals(merged_counts: pa.Table) -> pd.Series:
    counts, sizes = vectors.unpack_records(merged_counts["tallies"], _COUNT_DTYPE)
    buckets = np.repeat(merged_counts["bucket"].to_numpy(), sizes)
    totals = pd.Series(
        counts["count"].astype(np.int64), _counter_keys(buckets, counts["low_bits"])
    )
    return totals[~totals.index.duplicated()]


def _counter_keys(buckets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return buckets.astype(np.int64) << 32 | hashes.astype(np.uint32)


def _build_ordered_sets(
    batch: pa.RecordBatch,
    totals: pd.Series,
    shingle_size: int,
    threshold_pct: int,
    n_buckets: int,
) -> pa.Table:
    matrix = _build_incidence_matrix(batch["text"], shingle_size)
    keys = _counter_keys(
        vectors.assign_buckets(matrix.hashes, n_buckets), matrix.hashes
    )
    counts = totals.reindex(keys, fill_value=1).to_numpy()[matrix.shingles]
    hashes = matrix.hashes.view(np.int64)[matrix.shingles]
    starts, sizes = vectors.find_runs(matrix.texts)
    n_shared = np.add.reduceat(counts > 1, starts)

    shingles = [hashes[:0]] * len(sizes)
    anchors = np.zeros(len(sizes), np.int64)
    typicality = np.zeros(len(sizes))
    for i in np.flatnonzero(100 * n_shared >= threshold_pct * sizes):
        indices = np.arange(starts[i], starts[i] + sizes[i])
        shared = indices[np.lexsort([hashes[indices], counts[indices]])][-n_shared[i] :]
        median = counts[shared[len(shared) // 2]]
        typical = shared[
            (2 * counts[shared] >= median) & (counts[shared] <= 2 * median)
        ]
        shingles[i] = hashes[shared]
        anchors[i], typicality[i] = hashes[typical].min(), len(typical) / len(indices)
    return pa.table(
        {
            **{name: batch[name] for name in _PASSTHROUGH_COLUMNS},
            "size": sizes,
            "shingles": pa.array(shingles, pa.list_(pa.int64())),
            "anchor": anchors,
            "typicality": typicality,
        }
    )
