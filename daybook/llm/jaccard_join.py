"""An exact Jaccard self-join on word shingles that prunes work using relations between sets.

The two pruning techniques follow Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in
exact set similarity join" (2017).

*Answer-level skipping.* Sets with the same anchor are delta-encoded against one of them, the pivot.
Those similar to the pivot form its *star*, which is connected without pairwise comparisons. The
rest are hash-partitioned into *packs* of bounded size. A *family* is a star or one such pack. For
each candidate pair of families, the overlap of their pivots is computed once. If that links two
stars, no further comparison is needed; otherwise each member's overlaps are derived from its
pivot's by applying its deltas.

*Index-level skipping.* Each rare shingle has a posting list of the families that contain it in a
prefix, grouped into blocks by set size and sorted by position within a block. A probe stops
scanning a block at the first entry that fails the position filter.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm import vectors
from daybook.llm.columns import restore_input_columns, nest_input_columns
from daybook.llm.shingle_sets import build_shingle_sets, text_key
from daybook.operators.components import connected_components
from daybook.operators.joins import join_small, lookup
from daybook.sources.scratch import stage, stage_result

PACK_SETS = 256
DIFFERENCES_PER_PACK = 500_000
LIST_PIECE = 500

_MATRIX_COLUMNS = 4_096
_PAIRS_PER_BATCH = 100_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are linked if the Jaccard similarity of their shingles is at least ``percent``.

    A shingle is ``width`` consecutive words with A-Z lowercased, or all words of a shorter text.
    """

    width: int = 5
    percent: int = 75

    def links[T](self, overlap: T, size: T, other_size: T) -> T:
        """Return whether the Jaccard threshold is met. Accepts scalars, arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def group_similar(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    count_links: bool = False,
) -> DataFrame:
    """Cluster similar documents, adding ``n_shingles``, ``component_id`` and ``component_size``.

    Requires ``doc_id`` and ``text``. ``component_id`` is the smallest id in the connected
    component. Every row is a document: rows with equal texts are linked, while rows with equal ids
    need not be. Null ids are ignored, so ``component_id`` is null only if all ids in the component
    are. A text that is null, empty or has no words is never linked.

    ``count_links`` adds ``n_links``, the number of other rows each row is linked to. The pairs are
    not materialized, but near-duplicates must then be compared, which is quadratic in their number.
    """
    clusters = stage_result(
        docs.sparkSession, lambda: _cluster_texts(docs, similarity, count_links)
    )
    labelled = lookup(
        nest_input_columns(docs, text_key()), clusters, "text_key", "left"
    )
    return restore_input_columns(
        labelled,
        n_shingles=F.coalesce("size", F.lit(0)),
        component_id=F.coalesce("component_id", "row.doc_id"),
        component_size=F.coalesce("component_size", F.lit(1)),
        **({"n_links": F.coalesce("n_links", F.lit(0))} if count_links else {}),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each ``group_similar`` component.

    Ties on id, including duplicate rows, are broken by a hash. Texts with no words are all kept.
    """
    duplicate_clusters = stage_result(
        docs.sparkSession,
        lambda: _cluster_texts(docs, similarity, count_links=False)
        .where("component_size > 1")
        .select("text_key", "component_id", "leads"),
    )
    labelled = join_small(
        nest_input_columns(docs, text_key()), duplicate_clusters, "text_key", "left"
    )
    canonical = (
        labelled.where("leads AND row.doc_id <=> component_id")
        .groupBy("text_key")
        .agg(F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row"))
    )
    return restore_input_columns(
        labelled.where("leads IS NULL").select("row").union(canonical.select("row"))
    )


def _cluster_texts(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return each distinct text's size and component; ``leads`` flags the canonical text."""
    sets = stage_result(
        docs.sparkSession,
        lambda: build_shingle_sets(docs, similarity.width, similarity.percent),
    )
    candidates = sets.where("size(shingles) > 0")
    most_typical = F.max(F.struct("typicality", "set_id", "size", "shingles"))
    pivots = stage(candidates.groupBy("anchor").agg(most_typical.alias("pivot")))
    members = stage(
        _assign_families(candidates, pivots, similarity, form_stars=not count_links)
    )
    edges = stage(_build_similarity_edges(members, pivots, similarity))

    components = connected_components(edges.select("a", "b"))
    clustered = stage(
        join_small(members, components, "node", "left").selectExpr(
            "set_id",
            "text_key",
            "first_id",
            "copies",
            "coalesce(component, node) AS component",
        )
    )
    canonical = F.min(F.struct(F.isnull("first_id"), "first_id", "text_key"))
    component_stats = clustered.groupBy("component").agg(
        canonical.alias("leader"), F.sum("copies").alias("n_docs")
    )
    labels = join_small(
        clustered.select("set_id", "component"), stage(component_stats), "component"
    )
    degrees = edges.groupBy(F.col("a").alias("set_id")).agg(
        F.sum("n_links").alias("degree")
    )
    labelled = sets.join(labels, "set_id", "left")
    return (
        labelled.join(degrees, "set_id", "left") if count_links else labelled
    ).selectExpr(
        "text_key",
        "size",
        "coalesce(leader.first_id, first_id) AS component_id",
        "coalesce(n_docs, copies) AS component_size",
        "coalesce(leader.text_key = text_key, true) AS leads",
        *(["coalesce(degree, 0) + copies - 1 AS n_links"] if count_links else []),
    )


def _assign_families(
    sets: DataFrame, pivots: DataFrame, similarity: SimilarityConfig, form_stars: bool
) -> DataFrame:
    """Delta-encode each set against its pivot and assign its ``family`` and ``pack`` within it.

    A set's ``node`` in the similarity graph is its pivot if it is in a star, and otherwise itself.
    """
    overlap = F.size("shingles") - F.size("added")
    matches_pivot = similarity.links(
        overlap.cast("long"), F.col("size"), F.col("pivot.size")
    )
    min_overlap = f"(size * {similarity.percent} + 99) DIV 100"
    deltas = stage(
        lookup(sets, pivots, "anchor", spread_by="set_id")
        .withColumn("added", F.array_except("shingles", "pivot.shingles"))
        .withColumn(
            "in_star",
            (F.expr("set_id = pivot.set_id") | matches_pivot) & F.lit(form_stars),
        )
        .selectExpr(
            "* EXCEPT (shingles, pivot, typicality)",
            "array_except(pivot.shingles, shingles) AS dropped",
            "IF(in_star, pivot.set_id, set_id) AS node",
            "size(shingles) AS n_shared",
            f"slice(shingles, 1, size(shingles) - {min_overlap} + 1) AS prefix",
        )
    )
    pack_load = f"greatest(1D / {PACK_SETS}, (size(added) + size(dropped)) / {DIFFERENCES_PER_PACK})"
    oversized_groups = stage(
        deltas.groupBy("anchor", "in_star")
        .agg(F.expr(f"ceil(sum({pack_load})) AS n_packs"))
        .where("n_packs > 1")
    )
    return (
        join_small(deltas, oversized_groups, ["anchor", "in_star"], "left")
        .withColumn("pack", F.expr("pmod(xxhash64(set_id), coalesce(n_packs, 1))"))
        .withColumn(
            "family", F.expr("struct(anchor, IF(in_star, -1, pack) AS loose_pack)")
        )
    )


def _find_candidate_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Return the family pairs (``one``, ``other``) that pass the size and position filters.

    If a shingle is the first that two sets share, only it and those after it can overlap. Its
    position is therefore expressed as ``reach``: the maximum size of a set that could still match.
    """
    max_match_size = (
        f"bigint(n_shared - position) * {100 + percent} DIV {percent} - size"
    )
    postings = stage(
        members.selectExpr("*", "posexplode(prefix) AS (position, shingle)")
        .groupBy("shingle", "family")
        .agg(F.min("size").alias("size"), F.expr(f"max({max_match_size}) AS reach"))
    )
    posting_counts = stage(postings.groupBy("shingle").count().where("count > 1"))
    # Split long posting lists into shards and scan each pair of shards together.
    posting_lists = (
        join_small(postings, posting_counts, "shingle")
        .withColumn("n_pieces", F.ceil(F.col("count") / LIST_PIECE))
        .withColumn("own", F.expr("pmod(xxhash64(family), n_pieces)"))
        .withColumn("partner", F.expr("explode(sequence(0, n_pieces - 1))"))
        .groupBy("shingle", F.least("own", "partner"), F.greatest("own", "partner"))
        .agg(
            F.expr(
                "collect_list(array(size, reach, family.anchor, family.loose_pack)) AS list"
            )
        )
    )
    pairs = posting_lists.select("list").mapInArrow(
        _scan_posting_lists, "pair array<long>"
    )
    return pairs.selectExpr(
        "struct(pair[0] AS anchor, pair[1] AS loose_pack) AS one",
        "struct(pair[2] AS anchor, pair[3] AS loose_pack) AS other",
    ).distinct()


def _scan_posting_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    posting_lists = (entries.as_py() for batch in batches for entries in batch["list"])
    candidate_pairs = (
        pair for entries in posting_lists for pair in scan_posting_list(entries)
    )
    for pairs in batched(candidate_pairs, _PAIRS_PER_BATCH):
        yield pa.record_batch({"pair": pa.array(set(pairs), pa.list_(pa.int64()))})


def scan_posting_list(entries: Iterable[list[int]]) -> Iterator[tuple[int, ...]]:
    """Yield candidate family pairs from a posting list of ``[size, reach, *family]`` entries.

    Two entries are paired if neither's size exceeds the other's ``reach`` (maximum match size).
    Probes run in ascending size order, so a block tail skipped by one can be pruned permanently.
    """
    blocks: dict[int, list[tuple[int, list[int]]]] = {}
    for size, max_match_size, *family in sorted(
        entries, key=lambda entry: (entry[0], -entry[1])
    ):
        for set_size, block in list(blocks.items()):
            if set_size > max_match_size:
                break
            while block and block[-1][0] < size:
                block.pop()
            if not block:
                del blocks[set_size]
            yield from (
                (*min(family, other), *max(family, other)) for _, other in block
            )
        if max_match_size >= size:
            blocks.setdefault(size, []).append((max_match_size, family))


def _build_similarity_edges(
    members: DataFrame, pivots: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as the full similarity graph.

    ``n_links`` is the row's contribution to the degree of ``a``.
    """
    self_pairs = (
        members.where("NOT in_star")
        .selectExpr("family AS one", "family AS other")
        .distinct()
    )
    pairs = _find_candidate_pairs(members, similarity.percent).union(self_pairs)
    for side in ("one", "other"):
        side_pivots = pivots.toDF(f"{side}_anchor", f"{side}_pivot")
        pairs = pairs.join(side_pivots, F.expr(f"{side}.anchor = {side}_anchor"))
    overlap = F.size(
        F.array_intersect("one_pivot.shingles", "other_pivot.shingles")
    ).cast("long")
    pivots_match = similarity.links(
        overlap, F.col("one_pivot.size"), F.col("other_pivot.size")
    )
    both_stars = F.expr("one.loose_pack < 0 AND other.loose_pack < 0")
    pairs = stage(pairs.withColumn("settled", both_stars & pivots_match))

    member = F.struct("node", "size", "copies", "added", "dropped")
    packs = members.groupBy("family", "pack").agg(F.collect_list(member)).drop("pack")
    pairs_to_verify = pairs.where("NOT settled")
    for side in ("one", "other"):
        pairs_to_verify = pairs_to_verify.join(packs.toDF(side, f"{side}_sets"), side)

    def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left_pivot, left_sets, right_pivot, right_sets in zip(*batch.columns):
                left = _Pack.read(left_pivot, left_sets)
                right = _Pack.read(right_pivot, right_sets)
                adjacency = similarity.links(
                    left.overlaps(right), left.sizes[:, None], right.sizes
                )
                adjacency &= left.nodes[:, None] != right.nodes
                if adjacency.any():
                    yield from _iter_spanning_edges(adjacency, left, right)

    member_edges = (
        pairs_to_verify.select(
            "one_pivot.shingles", "one_sets", "other_pivot.shingles", "other_sets"
        )
        .toDF("pivot", "sets", "other_pivot", "other_sets")
        .mapInArrow(verify_pairs, "a long, b long, n_links long")
    )
    pivot_edges = pairs.where("settled").selectExpr(
        "one_pivot.set_id", "other_pivot.set_id", "0L"
    )
    return member_edges.union(pivot_edges)


class _Pack(NamedTuple):
    """Sets delta-encoded against a pivot: ``owners`` add (+1) or drop (-1) ``shingles``."""

    pivot: np.ndarray
    nodes: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    owners: np.ndarray
    shingles: np.ndarray
    signs: np.ndarray

    @classmethod
    def read(cls, pivot: pa.ListScalar, members: pa.ListScalar) -> "_Pack":
        *numeric_columns, added, dropped = members.values.flatten()
        set_indices = [
            vectors.group_indices(lists.value_lengths().to_numpy())
            for lists in (added, dropped)
        ]
        return cls(
            pivot.values.to_numpy(),
            *(column.to_numpy() for column in numeric_columns),
            np.concatenate(set_indices),
            np.concatenate([added.flatten().to_numpy(), dropped.flatten().to_numpy()]),
            np.repeat([1, -1], [len(indices) for indices in set_indices]),
        )

    def overlaps(self, other: "_Pack") -> np.ndarray:
        """Compute pairwise overlaps with ``other`` by applying the deltas to the pivot overlap."""
        pivot_overlap = np.isin(self.pivot, other.pivot, assume_unique=True).sum()
        overlaps = (
            pivot_overlap + self._gains(other.pivot)[:, None] + other._gains(self.pivot)
        )
        shared_deltas = np.intersect1d(self.shingles, other.shingles)
        for start in range(0, len(shared_deltas), _MATRIX_COLUMNS):
            columns = shared_deltas[start : start + _MATRIX_COLUMNS]
            overlaps += (self._matrix(columns) @ other._matrix(columns).T).astype(
                np.int64
            )
        return overlaps

    def _gains(self, target: np.ndarray) -> np.ndarray:
        deltas = self.signs * np.isin(self.shingles, target)
        return np.bincount(self.owners, deltas, len(self.nodes)).astype(np.int64)

    def _matrix(self, columns: np.ndarray) -> np.ndarray:
        column_indices = np.searchsorted(columns, self.shingles).clip(
            max=len(columns) - 1
        )
        in_columns = columns[column_indices] == self.shingles
        matrix = np.zeros((len(self.nodes), len(columns)), np.float32)
        matrix[self.owners[in_columns], column_indices[in_columns]] = self.signs[
            in_columns
        ]
        return matrix


def _iter_spanning_edges(
    adjacency: np.ndarray, left: _Pack, right: _Pack
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each linked set to the smallest node reachable within the two packs."""
    left_roots, right_roots = left.nodes, right.nodes
    while (adjacency & (left_roots[:, None] != right_roots)).any():
        right_roots = np.minimum(
            right_roots, np.where(adjacency, left_roots[:, None], right_roots).min(0)
        )
        left_roots = np.minimum(
            left_roots, np.where(adjacency, right_roots, left_roots[:, None]).min(1)
        )
    # Comparing a pack with itself finds each link from both sides, so avoid double counting.
    weights = (
        0 * left.copies if np.array_equal(left.nodes, right.nodes) else left.copies
    )
    sides = (
        (left.nodes, left_roots, adjacency @ right.copies, adjacency.any(axis=1)),
        (right.nodes, right_roots, weights @ adjacency, adjacency.any(axis=0)),
    )
    for nodes, roots, n_links, has_link in sides:
        yield pa.record_batch({"a": nodes, "b": roots, "n_links": n_links}).filter(
            has_link
        )
