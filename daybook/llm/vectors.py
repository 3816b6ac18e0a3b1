"""NumPy and Arrow helpers for vectorized processing of text batches within a task."""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Target amount of text per batch; a longer text gets its own batch.
BATCH_BYTES = 4 * 2**20

# Buckets are hash-partitioned, so several are needed per partition to avoid skew.
_BUCKETS_PER_PARTITION = 4

# 2^64 divided by the golden ratio, the usual multiplier for hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Words from several texts, stored as a flat array of indices into ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return pd.util.hash_array(words, categorize=False)[self.ids]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.not_equal(tokens.flatten(), "")
    text_ids = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    counts = np.bincount(text_ids, minlength=len(texts))
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), counts)


def padded_code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pad words with a space on each side and return the code points and their word indices."""
    joined = "".join(f" {word} " for word in words)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), group_indices(sizes)


def iter_batch_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Split a text column into consecutive slices of about ``max_bytes``."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    starts, sizes = find_runs(ends // max_bytes)
    return map(slice, starts.tolist(), (starts + sizes).tolist())


def rebatch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches to limit the size of the ``text`` column in each."""
    return (
        batch[rows] for batch in batches for rows in iter_batch_slices(batch["text"])
    )


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of contiguous groups."""
    return np.repeat(np.arange(len(counts)), counts)


def group_offsets(counts: np.ndarray) -> np.ndarray:
    """Return each group's start offset, given the sizes of contiguous groups."""
    return np.cumsum(counts) - counts


def positions_in_group(counts: np.ndarray) -> np.ndarray:
    """Return each element's position within its group, given the sizes of contiguous groups."""
    return np.arange(counts.sum()) - np.repeat(group_offsets(counts), counts)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and lengths of runs in which all columns are constant."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def distinct_pairs(
    groups: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct (group, value) pairs. Both must be indices below 2^31."""
    pairs = np.sort(groups.astype(np.int64) << 32 | values)
    pairs = pairs[find_runs(pairs)[0]]
    return pairs >> 32, pairs & 0xFFFFFFFF


def extend_hashes(hashes: np.ndarray | int, values: np.ndarray) -> np.ndarray:
    """Update each sequence hash with one more value. The empty sequence hashes to 0."""
    mixed = (np.uint64(hashes) + values) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` consecutive values."""
    n_windows = max(len(values) - width + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        hashes += values[offset : offset + n_windows]
        hashes *= _HASH_MULTIPLIER
    return hashes


def bucket_count(text_bytes: int, n_partitions: int) -> int:
    """Return a bucket count that keeps the average bucket within two batches of text."""
    buckets_by_size = math.ceil(text_bytes / (2 * BATCH_BYTES))
    return max(buckets_by_size, _BUCKETS_PER_PARTITION * n_partitions)


def assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Assign each hash to a bucket using its upper 32 bits."""
    return ((hashes >> np.uint64(32)) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )


def pack_records(records: np.ndarray, keys: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Pack records into one binary payload per key to reduce the number of shuffled rows.

    Payloads are byte-transposed: the first byte of every record, then the second, and so on. This
    lets shuffle compression remove the unused high bytes of small numbers.
    """
    order = np.argsort(keys, kind="stable")
    starts, sizes = find_runs(keys[order])
    raw = (
        np.asarray(records)
        .view(np.uint8)
        .reshape(-1, records.itemsize)
        .take(order, axis=0)
    )
    payloads = [
        raw[start:end].T.tobytes() for start, end in zip(starts, starts + sizes)
    ]
    return pa.array(keys[order[starts]], pa.int64()), pa.array(payloads, pa.binary())


def unpack_records(
    payloads: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``pack_records`` payloads into concatenated records and a count per payload."""
    byte_planes = [
        np.frombuffer(payload or b"", np.uint8).reshape(dtype.itemsize, -1)
        for payload in [None, *payloads.to_pylist()]
    ]
    records = np.ascontiguousarray(np.hstack(byte_planes).T).reshape(-1).view(dtype)
    return records, np.array([plane.shape[1] for plane in byte_planes[1:]], np.int64)
