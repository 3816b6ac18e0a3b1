"""Extract the main text of web pages by diffing each page against those with the nearest URLs.

Pages on the same host with similar paths share a template. Each page's lines are aligned with those
of its reference pages by longest common subsequence (LCS), and the shared lines are removed.
Diffing cannot detect boilerplate that varies between pages, such as ads and comments.
``html_lines`` drops that when the markup labels it or places it outside the article's container.

Only URLs and line hashes are sorted, using range partitions that split a large host. The HTML is
not shuffled. Pages with identical lines are deduplicated per host before sorting. A page separated
from its references by a long run of near-duplicates finds them by searching a tree of progressively
smaller ranges of the host's pages.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from hashlib import blake2b
from heapq import merge
from itertools import islice
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.columns import restore_input_columns, row_key, nest_input_columns
from daybook.llm.html_lines import select_main_container_lines, extract_page_lines
from daybook.operators.joins import join_small
from daybook.operators.ordered import add_row_numbers
from daybook.sources.scratch import stage, stage_result

REFERENCE_PAGES = 3
ARTICLE_REFERENCE_PAGES = 6
NEIGHBOURS_EACH_SIDE = 4
PAGES_PER_BLOCK = 64
RANGE_FANOUT = 16

# A page that shares more than this fraction of another's text is a near-duplicate, not a reference.
# An article identified by markup has most of its template removed already, so its limit is lower.
MAX_SHARED_OF_PAGE = 0.9
MAX_SHARED_OF_ARTICLE = 0.5

_HOST_AND_PATH_PATTERN = r"^(?:[^:/?#]+:)?//(?:[^/?#@]*@)?([^/?#:]+)[^/?#]*([^#]*)"
_DELETIONS_SCHEMA = "host string, content long, line_nos array<int>"


class _NeighbourOutsideBlock(Exception):
    """Raised when the next neighbour that a page needs is outside its block."""


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the article ``text``, one line per block, to rows of ``page_id``, ``url`` and ``html``.

    A line is removed if most of the page's references share it. For an article identified by markup,
    more references are compared (at least three) and all must share it, so merely common lines stay.
    Near-duplicates are never used as references, so copies and duplicate rows keep their text.
    The search for references skips any number of near-duplicates. A host's pages with identical
    lines are treated as one page at their first URL and have the same lines removed. Ties on URL
    are broken by id.

    A page that is the only one on its host, or whose URL is null or has no host, is cleaned using
    markup only. Null or empty HTML gives empty text; malformed or very long HTML is parsed in full.
    """
    keyed_pages = nest_input_columns(
        pages, row_key("page_id", "url", "html").alias("key"), "url", "html"
    )
    template_lines = stage_result(
        pages.sparkSession, lambda: _find_template_lines(keyed_pages)
    )
    joined = join_small(keyed_pages.select("row", "key"), template_lines, "key", "left")
    main_text_udf = F.udf(_render_main_text, "string", useArrow=True)
    return restore_input_columns(joined, text=main_text_udf("row.html", "line_nos"))


def longest_common_subsequence(left: np.ndarray, right: np.ndarray) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence with ``right``.

    Hirschberg's algorithm keeps memory use linear in the number of lines.
    """
    common_values = set(left.tolist()) & set(right.tolist())
    indices = [i for i, value in enumerate(left.tolist()) if value in common_values]
    if len(indices) <= 1:
        return indices
    left, right = (
        left[indices],
        right[[value in common_values for value in right.tolist()]],
    )
    if np.array_equal(left, right):
        return indices
    mid = len(left) // 2
    suffix_lengths = _lcs_prefix_lengths(left[mid:][::-1], right[::-1])[::-1]
    split = (_lcs_prefix_lengths(left[:mid], right) + suffix_lengths).argmax()
    prefix_lcs = longest_common_subsequence(left[:mid], right[:split])
    suffix_lcs = longest_common_subsequence(left[mid:], right[split:])
    return [indices[i] for i in prefix_lcs] + [indices[mid + i] for i in suffix_lcs]


def _lcs_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for value in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right == value))
        )
    return row


def _find_template_lines(keyed_pages: DataFrame) -> DataFrame:
    """Return the line numbers to remove for each page that has template lines."""
    outline_udf = F.udf(
        _build_outline,
        "hashes array<long>, sizes array<int>, marked boolean",
        useArrow=True,
    )
    outlines = stage(
        keyed_pages.withColumn(
            "host", F.lower(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, 1))
        )
        .where("host <> ''")
        .select(
            "key",
            "host",
            F.regexp_extract("url", _HOST_AND_PATH_PATTERN, 2).alias("path"),
            outline_udf("html").alias("outline"),
        )
        .select("key", "host", "path", "outline.*")
        .withColumn("content", F.xxhash64("hashes", "marked"))
    )
    deduplicated = stage(
        outlines.where("size(hashes) > 0")
        .groupBy("host", "content")
        .agg(F.min(F.struct("path", "key", "hashes", "sizes", "marked")).alias("page"))
        .select("host", "content", "page.*")
    )
    # Blocks of consecutive pages overlap, so nearly every page shares a block with its references.
    ranked = add_row_numbers(
        deduplicated, ["host", "path", "key"], "rank", first=0
    ).drop("key")
    first_block, last_block = (
        f"(rank {sign} {NEIGHBOURS_EACH_SIDE}) DIV {PAGES_PER_BLOCK}" for sign in "-+"
    )
    deletions = stage(
        ranked.withColumn(
            "block", F.expr(f"explode(sequence({first_block}, {last_block}))")
        )
        .groupBy("block")
        .applyInArrow(_diff_block, _DELETIONS_SCHEMA)
    )
    unresolved_keys = deletions.where("line_nos IS NULL").drop("line_nos")
    if not unresolved_keys.isEmpty():
        unresolved_pages = stage(
            join_small(ranked, unresolved_keys, ["host", "content"], "semi")
        )
        deletions = stage(
            deletions.where("line_nos IS NOT NULL").union(
                _diff_across_blocks(unresolved_pages, ranked)
            )
        )
    page_keys = outlines.select("key", "host", "content")
    return (
        join_small(page_keys, deletions, ["host", "content"])
        .select("key", "line_nos")
        .distinct()
    )


def _diff_across_blocks(unresolved_pages: DataFrame, ranked: DataFrame) -> DataFrame:
    """Find the lines to remove from pages whose references may be anywhere on their host.

    For each page, the range tree is searched from the whole host down to single pages, expanding
    only the ranges that may contain its nearest references.
    """
    pages = stage(
        join_small(
            ranked, stage(unresolved_pages.select("host").distinct()), "host", "semi"
        )
    )
    levels = _build_range_levels(pages)

    def cogroup_with_children(frontier: DataFrame, level: int):
        parents = frontier.selectExpr("seeker", "host", "explode(nos) AS parent")
        children = join_small(parents, levels[level], ["host", "parent"])
        return unresolved_pages.groupBy("rank").cogroup(children.groupBy("seeker"))

    root_index = f"rank DIV {RANGE_FANOUT ** len(levels)}"
    root_ranges = f"sequence({root_index} - 1, {root_index} + 1) AS nos"
    frontier = stage(unresolved_pages.selectExpr("rank AS seeker", "host", root_ranges))
    for level in range(len(levels) - 1, 0, -1):
        select_ranges = partial(_select_ranges_to_expand, RANGE_FANOUT**level)
        frontier = stage(
            cogroup_with_children(frontier, level).applyInArrow(
                select_ranges, frontier.schema
            )
        )
    return cogroup_with_children(frontier, 0).applyInArrow(
        _diff_page, _DELETIONS_SCHEMA
    )


def _build_range_levels(pages: DataFrame) -> list[DataFrame]:
    """Build the tree levels bottom-up, from single pages to ranges of a host's consecutive pages.

    Each range has the ``hashes`` of its first page and a ``core`` of lines common to all its pages.
    """
    (max_pages_per_host,) = pages.groupBy("host").count().agg(F.max("count")).first()
    common_lines_udf = F.udf(_find_common_lines, "array<long>", useArrow=True)
    parent = F.expr(f"no DIV {RANGE_FANOUT} AS parent")
    leaves = pages.selectExpr(
        "host", "path", "rank", "rank AS no", "hashes", "hashes AS core"
    )
    levels = [leaves.select("*", parent)]
    while RANGE_FANOUT ** len(levels) < max_pages_per_host:
        ranges = (
            levels[-1]
            .groupBy("host", "parent")
            .agg(
                F.sort_array(F.collect_list(F.struct("no", "hashes", "core"))).alias(
                    "parts"
                )
            )
            .selectExpr(
                "host",
                "parent AS no",
                "parts[0].hashes AS hashes",
                "parts.core AS cores",
            )
            .select(
                "host", "no", "hashes", common_lines_udf("cores").alias("core"), parent
            )
        )
        levels.append(stage(ranges))
    return levels


def _find_common_lines(outlines: list[list[int]]) -> list[int]:
    arrays = (np.array(hashes, np.int64) for hashes in outlines)
    return reduce(
        lambda acc, x: acc[longest_common_subsequence(acc, x)], arrays
    ).tolist()


def _select_ranges_to_expand(
    length: int, seeker: pa.Table, parts: pa.Table
) -> pa.Table:
    """Select the page's own range, plus ranges on each side until enough contain a known reference.

    If a range's ``core`` alone is a near-duplicate of the page, so are all its pages; it is pruned.
    """
    (page,) = seeker.to_pylist()
    range_indices = [page["rank"] // length]
    for side in _split_neighbour_ranges(parts, range_indices[0]):
        n_confirmed = 0
        for page_range in side:
            if _align_with_reference(page, page_range["core"]) is not None:
                range_indices.append(page_range["no"])
                n_confirmed += (
                    _align_with_reference(page, page_range["hashes"]) is not None
                )
            if n_confirmed == NEIGHBOURS_EACH_SIDE:
                break
    return pa.table(
        {"seeker": [page["rank"]], "host": seeker["host"], "nos": [range_indices]}
    )


def _split_neighbour_ranges(
    parts: pa.Table, range_index: int
) -> tuple[list[dict], list[dict]]:
    """Return the ranges before and after ``range_index``, nearest first."""
    by_distance = sorted(
        parts.to_pylist(), key=lambda part: abs(part["no"] - range_index)
    )
    before = [part for part in by_distance if part["no"] < range_index]
    return before, [part for part in by_distance if part["no"] > range_index]


def _build_outline(html: str | None) -> tuple[list[int], list[int], bool]:
    lines = extract_page_lines(html)
    digests = (blake2b(line.text.encode(), digest_size=8).digest() for line in lines)
    hashes = [int.from_bytes(digest, signed=True) for digest in digests]
    return (
        hashes,
        [len(line.text) for line in lines],
        any(line.in_article for line in lines),
    )


def _diff_block(block: pa.Table) -> pa.Table:
    """Find the lines to remove from the block's own pages; null if a page needs another block."""
    pages = block.sort_by("rank").to_pylist()
    deletions = []
    is_full = (
        pages[-1]["rank"] + 1
        == (pages[0]["block"] + 1) * PAGES_PER_BLOCK + NEIGHBOURS_EACH_SIDE
    )

    def iter_host_neighbours(
        host: str, side: list[dict], may_have_more: bool
    ) -> Iterator[dict]:
        for neighbour in side:
            if neighbour["host"] != host:
                return
            yield neighbour
        if may_have_more:
            raise _NeighbourOutsideBlock

    for i, page in enumerate(pages):
        if page["rank"] // PAGES_PER_BLOCK == page["block"]:
            before = iter_host_neighbours(
                page["host"], pages[:i][::-1], pages[0]["rank"] > 0
            )
            after = iter_host_neighbours(page["host"], pages[i + 1 :], is_full)
            try:
                deletions.append((page, _find_shared_lines(page, before, after)))
            except _NeighbourOutsideBlock:
                deletions.append((page, None))
    return _build_deletions_table(block, deletions)


def _diff_page(seeker: pa.Table, others: pa.Table) -> pa.Table:
    (page,) = seeker.to_pylist()
    return _build_deletions_table(
        seeker,
        [
            (
                page,
                _find_shared_lines(
                    page, *_split_neighbour_ranges(others, page["rank"])
                ),
            )
        ],
    )


def _build_deletions_table(
    pages: pa.Table, deletions: list[tuple[dict, list[int] | None]]
) -> pa.Table:
    fields = [
        pages.field("host"),
        pages.field("content"),
        ("line_nos", pa.list_(pa.int32())),
    ]
    rows = [
        page | {"line_nos": line_nos} for page, line_nos in deletions if line_nos != []
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def _align_with_reference(page: dict, reference_hashes: list[int]) -> list[int] | None:
    """Return the line numbers shared with a candidate reference, or None for a near-duplicate."""
    sizes = page["sizes"]
    max_shared_chars = sum(sizes) * (
        MAX_SHARED_OF_ARTICLE if page["marked"] else MAX_SHARED_OF_PAGE
    )
    shared = longest_common_subsequence(
        np.array(page["hashes"], np.int64), np.array(reference_hashes, np.int64)
    )
    return (
        shared
        if sum(sizes[line_no] for line_no in shared) <= max_shared_chars
        else None
    )


def _iter_nearest_alignments(page: dict, *sides: Iterable[dict]) -> Iterator[list[int]]:
    """Yield the lines shared with each reference, by longest common path prefix, then rank distance."""

    def iter_alignments(
        side: Iterable[dict],
    ) -> Iterator[tuple[tuple[int, int], list[int]]]:
        for neighbour in side:
            if (shared := _align_with_reference(page, neighbour["hashes"])) is not None:
                prefix_length = len(commonprefix([page["path"], neighbour["path"]]))
                yield (-prefix_length, abs(neighbour["rank"] - page["rank"])), shared

    nearest = (islice(iter_alignments(side), NEIGHBOURS_EACH_SIDE) for side in sides)
    return (shared for _, shared in merge(*nearest, key=lambda entry: entry[0]))


def _find_shared_lines(
    page: dict, before: Iterable[dict], after: Iterable[dict]
) -> list[int]:
    nearest_alignments = _iter_nearest_alignments(page, before, after)
    if page["marked"]:
        return _intersect_alignments(
            islice(nearest_alignments, ARTICLE_REFERENCE_PAGES), len(page["sizes"])
        )
    alignments = list(islice(nearest_alignments, REFERENCE_PAGES))
    votes = Counter(line_no for shared in alignments for line_no in shared)
    return sorted(
        line_no for line_no, count in votes.items() if 2 * count > len(alignments)
    )


def _intersect_alignments(alignments: Iterable[list[int]], n_lines: int) -> list[int]:
    common, n_references = set(range(n_lines)), 0
    for n_references, shared in enumerate(alignments, start=1):
        if not (common := common.intersection(shared)):
            break
    return sorted(common) if n_references >= REFERENCE_PAGES else []


def _render_main_text(html: str | None, line_nos: list[int] | None) -> str:
    template_line_nos = set(line_nos or ())
    content_lines = [
        line
        for line_no, line in enumerate(extract_page_lines(html))
        if line_no not in template_line_nos
    ]
    return "\n".join(line.text for line in select_main_container_lines(content_lines))
