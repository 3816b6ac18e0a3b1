"""Detect benchmark contamination in documents using only built-in Spark functions.

Here a word is a lowercased run of letters and digits, so formatting and punctuation are ignored.

1. An item's highest-weighted shingles are chosen as anchors until the rest cannot reach the
   similarity threshold (prefix filtering). Every match therefore contains an anchor, however it
   was edited.
2. All document shingles are joined to the anchors by hash to find candidates.
3. Every passage around an anchor is verified against the item, shingle by shingle.

The result is equivalent to comparing every item with every passage of every document.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.columns import (
    let,
    null_to_empty,
    index_range,
    restore_input_columns,
    row_key,
    nest_input_columns,
)
from daybook.operators.joins import join_small
from daybook.sources.scratch import stage, stage_result

SHINGLE_WORDS = 3

# Weights are fixed-point multiples of this unit, so their sums are exact in any order.
_WEIGHT_UNIT = 2.0**-32

_UNSPACED_SCRIPT_PATTERN = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
_MAX_CHUNK_CHARS = 16


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a passage to a benchmark item.

    Similarity is the fraction of the item's shingle weight contained in a passage. A passage is as
    long as the item, plus an eighth at each end. Shingles are IDF-weighted across items, so
    boilerplate such as a common instruction is weak evidence.

    An item longer than ``quote_words`` words can also match partially: passages are then scored as
    if the item had only that many words, and no other item shared them.

    Items shorter than ``min_words`` words (at least 4) can occur by chance and are ignored unless
    they have ``min_letters`` letters and digits, with a Chinese character counting as two. Those
    items, and any of that length in a script without spaces, match as exact substrings of the
    normalized text.
    """

    min_similarity: float = 0.7
    min_words: int = 8
    quote_words: int = 70
    min_letters: int = 30


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``contaminated``, the matched ``item_ids``, and the highest ``similarity`` (0 if none).

    ``docs`` has ``doc_id`` and ``text``; ``benchmark`` has ``item_id`` and ``text``. A row's result
    depends only on its text, so null ids and duplicate rows need no special handling. Null and empty
    texts never match on either side, and an empty benchmark flags no documents. Items with the same
    text are all listed; an item with a null id flags the document but is not listed.
    """
    matches = stage_result(
        docs.sparkSession,
        lambda: find_contaminated_passages(docs, benchmark, config)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("similarity").alias("similarity"),
        ),
    )
    return restore_input_columns(
        join_small(
            nest_input_columns(docs, row_key().alias("key")), matches, "key", "left"
        ),
        contaminated=F.isnotnull("similarity"),
        item_ids=F.coalesce("item_ids", F.array()),
        similarity=F.coalesce("similarity", F.lit(0.0)),
    )


def add_long_line_items(benchmark: DataFrame, min_words: int = 13) -> DataFrame:
    """Add each line that is too long to occur by chance as an extra item with the same id."""
    lines = benchmark.select("item_id", F.explode(F.split("text", "\n")).alias("text"))
    long_lines = lines.where(F.size(_tokenize("text")) >= min_words)
    return benchmark.select("item_id", "text").union(long_lines)


def find_contaminated_passages(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return verified matches as the document ``key``, ``item_id`` and best ``similarity``."""
    keyed_docs = docs.select(row_key().alias("key"), "text")
    shingles = stage(_build_weighted_shingles(benchmark, config))
    candidates = stage(_find_candidates(keyed_docs, shingles, config.min_similarity))
    hits = join_small(
        _extract_candidate_shingles(keyed_docs, candidates),
        shingles,
        ["item", "span", "shingle"],
    )
    fuzzy_matches = _score_best_passages(hits).where(
        F.col("similarity") >= config.min_similarity
    )
    exact_items = stage(_select_exact_match_items(benchmark, config))
    return (
        fuzzy_matches
        if exact_items.isEmpty()
        else fuzzy_matches.union(_find_exact_matches(keyed_docs, exact_items))
    )


def _tokenize(text: str) -> Column:
    return F.regexp_extract_all(
        F.lower(null_to_empty(text)), F.lit(r"[a-z\p{L}\p{N}\p{M}]+"), 0
    )


def _build_shingles(tokens: Column) -> Column:
    return F.transform(
        index_range(F.size(tokens) - SHINGLE_WORDS + 1),
        lambda start: F.concat_ws(
            " ", *(tokens[start + offset] for offset in range(SHINGLE_WORDS))
        ),
    )


def _build_weighted_shingles(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each item's distinct shingles, with their IDF across items as ``weight``.

    ``span`` is the passage length in shingles; ``full`` is the weight needed for a similarity of 1.
    """
    items = stage(
        benchmark.select(
            row_key("item_id").alias("item"),
            "item_id",
            _tokenize("text").alias("words"),
        )
        .where(F.size("words") >= max(config.min_words, SHINGLE_WORDS + 1))
        .distinct()
    )
    # Rows with the same id, such as an item and its lines, count as one document for IDF.
    idf_key = F.when(F.isnull("item_id"), F.col("item.variant")).otherwise(
        F.xxhash64("item_id")
    )
    items = items.withColumn("holder", idf_key)
    n_items = F.lit(items.select("holder").distinct().count())
    shingles = items.select(
        "item",
        "item_id",
        "holder",
        F.size("words").alias("n_words"),
        F.explode(F.array_distinct(_build_shingles(F.col("words")))).alias("shingle"),
    )
    weight = _idf_weight(n_items / F.count_distinct("holder")).alias("weight")
    total_weight = F.sum("weight").over(Window.partitionBy("item"))

    def build_passage_spec(n_words: Column, full_weight: Column) -> Column:
        return F.struct(
            _passage_length(n_words).alias("span"), full_weight.alias("full")
        )

    quote_weight = (config.quote_words - SHINGLE_WORDS + 1) * _idf_weight(n_items)
    item_spec = build_passage_spec(F.col("n_words"), F.col("total"))
    quote_spec = build_passage_spec(
        F.lit(config.quote_words), F.least("total", quote_weight)
    )
    is_long = F.col("n_words") > config.quote_words
    passage_specs = F.when(is_long, F.array(item_spec, quote_spec)).otherwise(
        F.array(item_spec)
    )
    return (
        shingles.join(shingles.groupBy("shingle").agg(weight), "shingle")
        .withColumn("total", total_weight)
        .select("item", "item_id", "shingle", "weight", F.inline(passage_specs))
    )


def _passage_length(n_words: Column) -> Column:
    return n_words + 2 * (n_words / 8).cast("int") - SHINGLE_WORDS + 1


def _idf_weight(inverse_frequency: Column) -> Column:
    return (F.log1p(inverse_frequency) / _WEIGHT_UNIT).cast("long")


def _find_candidates(
    keyed_docs: DataFrame, shingles: DataFrame, min_similarity: float
) -> DataFrame:
    """Collect each document's anchor hits as ``places``: an item and a ``span``-sized ``block``."""
    # Break weight ties in favour of longer shingles as anchors, since they rarely occur by chance.
    weight_window = Window.partitionBy("item", "span").orderBy(
        "weight", F.length("shingle"), "shingle"
    )
    anchors = stage(
        shingles.withColumn(
            "share", F.sum("weight").over(weight_window) / F.col("full")
        )
        .where(F.col("share") >= min_similarity)
        .select("item", "span", F.xxhash64("shingle").alias("hash"))
    )
    probes = keyed_docs.select(
        "key",
        F.posexplode(let(_tokenize("text"), _build_shingles)).alias(
            "position", "shingle"
        ),
    ).select("key", "position", F.xxhash64("shingle").alias("hash"))
    location = F.expr("struct(item, span, int(position DIV span) AS block)")
    anchor_hits = join_small(probes, anchors, "hash")
    return anchor_hits.groupBy("key").agg(F.collect_set(location).alias("places"))


def _extract_candidate_shingles(
    keyed_docs: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Shingle each candidate block and its two neighbours, which together cover all its passages."""

    def extract_contexts(tokens: Column) -> Column:
        def slice_context(location: Column) -> Column:
            start = F.greatest(location.block - 1, F.lit(0)) * location.span
            context_tokens = F.slice(
                tokens, start + 1, 3 * location.span + SHINGLE_WORDS - 1
            )
            return F.struct(
                location.alias("place"),
                start.alias("first"),
                context_tokens.alias("words"),
            )

        return F.transform("places", slice_context)

    return (
        join_small(keyed_docs, candidates, "key")
        .select("key", F.inline(let(_tokenize("text"), extract_contexts)))
        .select(
            "*", F.posexplode(_build_shingles(F.col("words"))).alias("no", "shingle")
        )
        .selectExpr(
            "key", "place.item", "place.span", "first + no AS position", "shingle"
        )
    )


def _score_best_passages(hits: DataFrame) -> DataFrame:
    """Score each item's hits with a sliding window and keep the highest ``similarity``.

    A hit counts in every window that contains it but no earlier hit of the same shingle, so each
    shingle counts once per window.
    """
    group_keys = ["key", "item", "span"]
    prev_position = F.lag("position").over(
        Window.partitionBy(*group_keys, "shingle").orderBy("position")
    )
    weight_deltas = "stack(2, enters, weight, position + 1, -weight) AS (start, change)"
    return (
        hits.repartition(*group_keys)
        .withColumn(
            "enters", F.greatest(prev_position, F.col("position") - F.col("span")) + 1
        )
        .selectExpr(*group_keys, "item_id", "full", weight_deltas)
        .withColumn(
            "held",
            F.sum("change").over(Window.partitionBy(*group_keys).orderBy("start")),
        )
        .groupBy(*group_keys, "item_id")
        .agg(F.max(F.col("held") / F.col("full")).alias("similarity"))
        .selectExpr("key", "item_id", "least(similarity, 1D) AS similarity")
    )


def _normalize_text(text: str) -> Column:
    return F.array_join(_tokenize(text), "")


def _select_exact_match_items(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the normalized ``letters`` of items long enough to match but unsuited to shingling."""
    has_few_words = F.size(_tokenize("text")) < max(config.min_words, SHINGLE_WORDS + 1)
    return (
        benchmark.where(has_few_words | F.col("text").rlike(_UNSPACED_SCRIPT_PATTERN))
        .select("item_id", _normalize_text("text").alias("letters"))
        .where(
            F.length(F.regexp_replace("letters", r"\p{IsHan}", ".."))
            >= config.min_letters
        )
        .where("letters <> ''")
        .distinct()
    )


def _find_exact_matches(keyed_docs: DataFrame, items: DataFrame) -> DataFrame:
    """Find documents whose normalized text contains an item's ``letters`` as a substring.

    Documents are split into chunks short enough that every match covers a full one near its start.
    """
    (min_length,) = items.agg(F.min(F.length("letters"))).first()
    chunk_size = min((min_length + 1) // 2, _MAX_CHUNK_CHARS)
    leading_chunks = f"transform(sequence(1, {chunk_size}), at -> substring(letters, at, {chunk_size}))"
    item_chunks = stage(
        items.selectExpr("struct(*) AS item", f"explode({leading_chunks}) AS piece")
    )
    doc_chunks = F.regexp_extract_all(
        _normalize_text("text"), F.lit(f".{{{chunk_size}}}"), 0
    )
    probes = keyed_docs.select("key", F.explode(doc_chunks).alias("piece"))
    candidates = stage(
        join_small(probes, item_chunks, "piece")
        .groupBy("key")
        .agg(F.collect_set("item").alias("items"))
    )

    def filter_contained_items(normalized_text: Column) -> Column:
        return F.filter("items", lambda item: normalized_text.contains(item.letters))

    return (
        join_small(keyed_docs, candidates, "key")
        .select(
            "key",
            F.explode(let(_normalize_text("text"), filter_contained_items)).alias(
                "item"
            ),
        )
        .selectExpr("key", "item.item_id", "1D AS similarity")
    )
