"""Cross-document substring deduplication using de Bruijn graph compaction.

Every window of k words is an edge from its first k - 1 words to its last k - 1, so a document is a
walk through the graph.

1. Identical edges are shuffled to the same hash bucket. Each edge that also occurs in an earlier
   document is assigned its *source coordinates*: that document and the position in it.
2. Edges are labelled by source. Within a label each node has one outgoing edge, so duplicate edges
   form a nonbranching path until the label changes. Joining path ends to path starts compacts each
   path to one row. Branches with other labels do not split a path: a text with many edited copies
   branches at every node and would otherwise fragment into single edges.
3. The words at each path's source coordinates are fetched and compared with the document's words,
   so a hash collision can never cause a removal.

Each batch of documents is deduplicated locally before the shuffle, so a passage shared by a third
of the corpus is sent to its buckets once per batch rather than once per copy.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm import vectors
from daybook.llm.columns import (
    with_pushdown_barrier,
    restore_input_columns,
    nest_input_columns,
    words,
)
from daybook.operators.joins import join_small, lookup
from daybook.session import shuffle_partitions
from daybook.sources.scratch import stage, stage_result

_EDGE_DTYPE = np.dtype([("hash", "u8"), ("doc_id", "i8"), ("position", "i4")])

# Duplicate edges are shuffled as tiles: bitmaps over 64 positions of a document. All edges in a
# tile share the same source document and the same shift from their position to the source position.
_TILE_WIDTH = 64
_TILE_DTYPE = np.dtype(
    [(name, "i8") for name in ("doc_id", "source_id", "shift", "tile", "bits")]
)
_ALIGNMENT_KEYS = ["doc_id", "source_id", "shift"]

_WORD_WITH_SPACE_PATTERN = re.compile(rb"\S+\s*")


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove each word covered by a window that also occurs in a document with a lower ``doc_id``.

    Replaces ``text`` and adds ``n_removed`` and ``removed_spans``, the zero-based, end-exclusive
    ``(start, end)`` word positions. Words are removed with their trailing whitespace. Windows are
    matched against the original input, so a passage remains only in its first document, where all
    occurrences are kept. Rows with the same id are not deduplicated against each other. Rows with a
    null id are neither modified nor used as sources. Null, empty and short texts are unchanged;
    long texts are processed without truncation.
    """
    texts_df = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    candidates_df = stage_result(
        docs.sparkSession, lambda: _fetch_source_passages(texts_df, window)
    )
    joined_df = lookup(
        nest_input_columns(docs, "doc_id"), candidates_df, "doc_id", "left"
    )
    dedup_udf = F.udf(
        lambda text, passages: (
            _remove_verified_duplicates(text, passages, window) if text else None
        ),
        "text string, n_removed long, spans array<struct<start: int, end: int>>",
        useArrow=True,
    )
    affected_text = F.when(F.isnotnull("passages"), F.col("row.text"))
    return restore_input_columns(
        joined_df.select("row", dedup_udf(affected_text, "passages").alias("cut")),
        text=F.coalesce("cut.text", "row.text"),
        n_removed=F.coalesce("cut.n_removed", F.lit(0)),
        removed_spans=F.coalesce("cut.spans", F.array()),
    )


def find_repeated_paths(texts_df: DataFrame, window: int) -> DataFrame:
    """Return unverified compacted paths ``(doc_id, start, n_words, source_id, source_start)``."""
    tiles_df = stage(_find_repeated_edges(texts_df, window))
    bits = F.col("bits")
    starts_df = _explode_set_bits(
        tiles_df, bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1))), offset=0
    )
    ends_df = _explode_set_bits(
        tiles_df,
        bits.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(bits, 1))),
        offset=1,
    )
    # A node that ends one segment and starts the next is interior to a path, so drop it.
    boundaries_df = (
        starts_df.withColumn("opens", F.lit(True))
        .join(
            ends_df.withColumn("closes", F.lit(True)),
            [*_ALIGNMENT_KEYS, "node"],
            "full",
        )
        .where("opens IS NULL OR closes IS NULL")
    )
    end = F.lead("node").over(Window.partitionBy(*_ALIGNMENT_KEYS).orderBy("node"))
    return (
        boundaries_df.withColumn("end", end)
        .where("opens")
        .selectExpr(
            "doc_id",
            "int(node) AS start",
            f"int(end - node + {window - 1}) AS n_words",
            "source_id",
            "int(node + shift) AS source_start",
        )
    )


def _explode_set_bits(tiles_df: DataFrame, bits: Column, offset: int) -> DataFrame:
    """Return one row per set bit, with its document position plus ``offset`` as ``node``."""
    return (
        tiles_df.select("*", F.explode(F.lit(list(range(_TILE_WIDTH)))).alias("bit"))
        .where(F.bit_get(bits, "bit") == 1)
        .selectExpr(*_ALIGNMENT_KEYS, f"tile * {_TILE_WIDTH} + bit + {offset} AS node")
    )


def _find_repeated_edges(texts_df: DataFrame, window: int) -> DataFrame:
    text_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = vectors.bucket_count(
        text_bytes, shuffle_partitions(texts_df.sparkSession)
    )

    def partition_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ["bucket", "edges", "tiles"]
        for batch in vectors.rebatch(batches):
            edges, start_nodes = _build_edges(batch, window)
            tiles, is_first = _find_edge_sources(edges)
            # Keying on the node alone would skew: a common passage ends in one edge per document.
            bucket_ids = vectors.assign_buckets(
                (start_nodes ^ edges["hash"])[is_first], n_buckets
            )
            buckets, packets = vectors.pack_records(
                edges.compress(is_first), bucket_ids
            )
            yield pa.record_batch(
                [buckets, packets, pa.nulls(len(buckets), pa.binary())], columns
            )
            # Send locally resolved duplicates through the same shuffle to avoid a second scan.
            buckets, packets = vectors.pack_records(
                tiles, np.arange(len(tiles)) % n_buckets
            )
            yield pa.record_batch(
                [buckets, pa.nulls(len(buckets), pa.binary()), packets], columns
            )

    return (
        texts_df.mapInArrow(partition_edges, "bucket long, edges binary, tiles binary")
        .groupBy("bucket")
        .applyInArrow(
            _resolve_bucket_sources,
            ", ".join(f"{name} long" for name in _TILE_DTYPE.names),
        )
        .groupBy(*_ALIGNMENT_KEYS, "tile")
        .agg(F.bit_or("bits").alias("bits"))
    )


def _build_edges(batch: pa.RecordBatch, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges for a batch of documents and the hash of each edge's start node."""
    tokens = vectors.split_words(batch["text"])
    hashes = tokens.hashes()
    n_edges = np.maximum(tokens.counts - window + 1, 0)
    edges = np.empty(n_edges.sum(), _EDGE_DTYPE)
    edges["doc_id"] = np.repeat(batch["doc_id"].to_numpy(), n_edges)
    edges["position"] = vectors.positions_in_group(n_edges)
    window_starts = (
        np.repeat(vectors.group_offsets(tokens.counts), n_edges) + edges["position"]
    )
    start_nodes = vectors.window_hashes(hashes, window - 1)[window_starts]
    edges["hash"] = vectors.extend_hashes(
        start_nodes, hashes[window_starts + window - 1]
    )
    return edges, start_nodes


def _resolve_bucket_sources(packets: pa.Table) -> pa.Table:
    resolved_tiles, _ = vectors.unpack_records(packets["tiles"], _TILE_DTYPE)
    edges, _ = vectors.unpack_records(packets["edges"], _EDGE_DTYPE)
    tiles = np.concatenate([resolved_tiles, _find_edge_sources(edges)[0]])
    return pa.table({name: tiles[name] for name in _TILE_DTYPE.names})


def _find_edge_sources(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return tiles for input edges that also occur with a lower ``doc_id``, and a mask of the rest."""
    order = np.argsort(edges["hash"])
    _, sizes = vectors.find_runs(edges["hash"][order])
    order = order[np.repeat(sizes > 1, sizes)]
    order = order[
        np.lexsort([edges[name][order] for name in ("position", "doc_id", "hash")])
    ]
    repeated_edges = edges.take(order)

    starts, sizes = vectors.find_runs(repeated_edges["hash"])
    _, counts_per_doc = vectors.find_runs(
        repeated_edges["hash"], repeated_edges["doc_id"]
    )
    first_idx = np.repeat(starts, sizes)
    # Map an edge's n-th occurrence to its n-th occurrence in the source, so cycles compact too.
    source_idx = first_idx + np.minimum(
        vectors.positions_in_group(counts_per_doc),
        np.repeat(counts_per_doc, counts_per_doc)[first_idx] - 1,
    )
    is_duplicate = repeated_edges["doc_id"] > repeated_edges["doc_id"][first_idx]
    is_first = np.ones(len(edges), bool)
    is_first[order[is_duplicate]] = False
    return (
        _build_tiles(
            repeated_edges.compress(is_duplicate),
            repeated_edges.take(source_idx[is_duplicate]),
        ),
        is_first,
    )


def _build_tiles(edges: np.ndarray, sources: np.ndarray) -> np.ndarray:
    tile, bit = np.divmod(edges["position"].astype(np.int64), _TILE_WIDTH)
    keys = [
        edges["doc_id"],
        sources["doc_id"],
        sources["position"] - edges["position"],
        tile,
    ]
    order = np.lexsort(keys)
    starts, _ = vectors.find_runs(*(key[order] for key in keys))
    bits = np.bitwise_or.reduceat(1 << bit[order], starts)
    return np.rec.fromarrays([*(key[order[starts]] for key in keys), bits], _TILE_DTYPE)


def _fetch_source_passages(texts_df: DataFrame, window: int) -> DataFrame:
    """Collect the start position and source text of each candidate path, grouped by document."""
    paths_df = stage(find_repeated_paths(texts_df, window))
    # Deduplicate requests by source position, so a heavily copied text gets at most one per word.
    requests_df = stage(
        paths_df.groupBy("source_id", "source_start")
        .agg(F.max("n_words").alias("n_words"))
        .groupBy("source_id")
        .agg(F.collect_list(F.struct("source_start", "n_words")).alias("requests"))
    )
    source_passages_df = stage(
        join_small(
            texts_df.withColumnRenamed("doc_id", "source_id"), requests_df, "source_id"
        )
        .select("source_id", "requests", with_pushdown_barrier(words=words("text")))
        .select("source_id", "words", F.inline("requests"))
        .selectExpr(
            "source_id",
            "source_start",
            "concat_ws(' ', slice(words, source_start + 1, n_words)) AS quote",
        )
        .distinct()
    )
    passage = F.expr("struct(start, substring_index(quote, ' ', n_words) AS words)")
    joined_df = lookup(paths_df, source_passages_df, ["source_id", "source_start"])
    return joined_df.groupBy("doc_id").agg(F.collect_list(passage).alias("passages"))


def _remove_verified_duplicates(
    text: str, passages: list, window: int
) -> tuple[str, int, list[tuple[int, int]]] | None:
    """Remove spans of at least ``window`` words that exactly match their source passage."""
    doc_words = text.encode().split()
    is_removed = np.zeros(len(doc_words), bool)
    for passage in passages:
        start, source_words = passage["start"], passage["words"].encode().split()
        candidate_words = doc_words[start : start + len(source_words)]
        if candidate_words == source_words:
            matching_spans = [(0, len(candidate_words))]
        else:
            matching_spans = _mask_to_spans(
                np.array([a == b for a, b in zip(candidate_words, source_words)], bool)
            )
        for span_start, span_end in matching_spans:
            is_removed[start + span_start : start + span_end] |= (
                span_end - span_start >= window
            )
    if not is_removed.any():
        return None
    retained_words = compress(
        _WORD_WITH_SPACE_PATTERN.findall(text.encode()), (~is_removed).tolist()
    )
    return (
        b"".join(retained_words).decode(),
        int(is_removed.sum()),
        _mask_to_spans(is_removed),
    )


def _mask_to_spans(mask: np.ndarray) -> list[tuple[int, int]]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return list(zip(boundaries[::2], boundaries[1::2]))
