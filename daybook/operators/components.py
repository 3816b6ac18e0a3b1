"""Connected components by iterative graph contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.joins import SMALL_TABLE_BYTES, fits_broadcast, join_small
from daybook.sources.scratch import materialize, stage, staging_scope


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one ``(node, component)`` row per node, given undirected edges ``(a, b)``.

    A component is labelled by one of its nodes. Nodes with only self-loops are excluded.

    Each iteration maps every node to the lowest-hashing node among itself and its neighbours. This
    removes a constant fraction of the nodes in expectation, so even a long chain takes O(log n)
    iterations, each on less data than the last. The neighbours of a high-degree node are only
    aggregated, never collected. Each iteration is written to storage, so losing an executor costs
    at most one iteration.
    """
    mappings = []
    with staging_scope(edges.sparkSession):
        remaining_edges = stage(_deduplicate_edges(edges))
        while not remaining_edges.isEmpty():
            mapping = materialize(
                _min_hash_neighbours(remaining_edges, seed=len(mappings))
            )
            remaining_edges = stage(
                _deduplicate_edges(
                    _relabel(_relabel(remaining_edges, "a", mapping), "b", mapping)
                )
            )
            mappings.append(mapping)
    return (
        _compose_labels(*mappings)
        if mappings
        else _min_hash_neighbours(edges.where("false"), seed=0)
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"IF(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS lower_end",
    )
    return endpoints.groupBy("node").agg(
        F.expr(f"min_by(lower_end, xxhash64({seed}, lower_end)) AS component")
    )


def _compose_labels(labels: DataFrame, *later_mappings: DataFrame) -> DataFrame:
    """Resolve each node's final label by applying the mappings from later iterations.

    Large mappings are composed in reverse order, so each is shuffled once, not once per iteration.
    """
    if later_mappings and not fits_broadcast(later_mappings[0], SMALL_TABLE_BYTES):
        later_mappings = (_compose_labels(*later_mappings),)
    for mapping in later_mappings:
        labels = _relabel(labels, "component", mapping)
    return labels


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    label_lookup = labels.selectExpr(f"node AS {column}", "component AS label")
    return join_small(df, label_lookup, column, "left").selectExpr(
        *(f"coalesce(label, {c}) AS {c}" if c == column else c for c in df.columns)
    )
