"""Mix sources to target weights with word-level precision, using only built-in Spark functions.

Each source's documents are ordered by a hash, which is pseudorandom but deterministic. A word
budget consists of full passes over the source (epochs) plus a prefix of that order, which ends
inside a document. Prefix sums over sorted range partitions find that cutoff. They use only keys
and sizes and produce one row per source, so the texts themselves are never sorted.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    with_pushdown_barrier,
    restore_input_columns,
    nest_input_columns,
    words,
)
from daybook.operators.joins import join_small
from daybook.operators.ordered import add_row_numbers
from daybook.sources.scratch import create_small_df, stage, stage_result

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]


def fixed_weights(weights_by_source: Mapping[str | None, float]) -> WeightFunction:
    """Return a function that assigns each source its given weight, or 0 if it is not listed."""

    def add_weights(sources: DataFrame) -> DataFrame:
        rows = [(source, float(weight)) for source, weight in weights_by_source.items()]
        weights = create_small_df(
            sources.sparkSession, rows, "named string, weight double"
        )
        weighted_sources = sources.join(weights, F.expr("source <=> named"), "left")
        return weighted_sources.drop("named").fillna(0.0, "weight")

    return add_weights


def cycled_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a function that repeats ``cycle`` over the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        with_null_flag = sources.withColumn("unnamed", F.isnull("source"))
        ranked = add_row_numbers(with_null_flag, ["unnamed", "source"], "rank", first=0)
        weight = F.lit([float(value) for value in cycle])[F.col("rank") % len(cycle)]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``share`` times the corpus word count, divided by source ``weights``.

    No source is read more than ``max_epochs`` times. Any shortfall is redistributed to the other
    sources by weight; if they cannot cover it, the mix is smaller. ``seed`` sets document order.
    """

    weights: WeightFunction
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def allocate_words(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` (the words allocated to the mix).

    Requires ``doc_id``, ``source`` and ``text``. A source's ``taken`` sums to its rounded
    ``target``. Null is treated as a regular source, and a null or empty text has size 0. Duplicate
    rows all count and are adjacent in the order. If the cutoff falls among them, the remaining
    budget is split evenly and rounded down, undershooting by less than one word per row.
    """
    sized_docs = nest_input_columns(
        docs,
        _null_safe_source_key(),
        with_pushdown_barrier(
            key=F.xxhash64(F.lit(config.seed), "doc_id", "text"),
            size=F.size(words("text")).cast("long"),
        ),
    )
    cutoffs = stage_result(
        docs.sparkSession, lambda: _find_cutoffs(stage(sized_docs.drop("row")), config)
    )
    partial_epoch_words = F.expr(
        "CASE WHEN key < cut_key THEN size"
        " WHEN key = cut_key THEN CAST(size AS DECIMAL(19)) * cut_taken DIV cut_size ELSE 0 END"
    )
    allocated = F.col("epochs") * F.col("size") + partial_epoch_words
    return restore_input_columns(
        join_small(sized_docs, cutoffs, "origin"),
        "size",
        "source_size",
        "target",
        taken=allocated,
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus: one row per use of a document, with its ``epoch`` and ``n_words``.

    In the row where a source's budget runs out, ``text`` is truncated after the last allocated
    word. Documents that ``allocate_words`` gives no allocation, including those with no words, are
    dropped.
    """
    allocated = allocate_words(
        nest_input_columns(docs, "doc_id", "source", "text"), config
    )
    doc_epochs = allocated.where("taken > 0").selectExpr(
        "*", "explode(sequence(0, CAST((taken - 1) DIV size AS INT))) AS epoch"
    )
    n_words = F.expr("least(size, taken - epoch * size)")
    words_with_whitespace = F.regexp_extract_all(
        "text", F.lit(f"\\G{WHITESPACE_PATTERN}*{WORD_PATTERN}"), 0
    )
    truncated_text = F.concat_ws(
        "", F.slice(words_with_whitespace, 1, n_words.cast("int"))
    )
    text = F.when(n_words < F.col("size"), truncated_text).otherwise(F.col("text"))
    return restore_input_columns(doc_epochs, "epoch", n_words=n_words, text=text)


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct("source").alias("origin")


def _find_cutoffs(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's budget, its last epoch's cutoff key, and the words allocated there."""
    ranges = stage(
        doc_sizes.groupBy("origin", "key")
        .agg(F.sum("size").alias("size"))
        .repartitionByRange("origin", "key")
        .sortWithinPartitions("origin", "key")
        .withColumn("range_no", F.spark_partition_id())
    )
    range_totals = stage(
        ranges.groupBy("origin", "range_no").agg(F.sum("size").alias("size"))
    )
    sources = range_totals.groupBy("origin.source").agg(
        F.sum("size").alias("source_size")
    )
    budgets = _compute_budgets(stage(config.weights(sources)), config)
    cutoff_ranges = _find_remainder_cutoff(
        range_totals.join(budgets, "origin"), "range_no"
    )
    remainders = stage(cutoff_ranges.select("origin", "range_no", "rest"))
    cutoff_keys = _find_remainder_cutoff(
        join_small(ranges, remainders, ["origin", "range_no"]), "key"
    )
    cutoffs = cutoff_keys.selectExpr(
        "origin", "key AS cut_key", "size AS cut_size", "rest AS cut_taken"
    )
    return budgets.join(cutoffs, "origin", "left")


def _find_remainder_cutoff(df: DataFrame, order_by: str) -> DataFrame:
    """Return the row of each source at which the cumulative ``size`` reaches ``rest``.

    ``rest`` is updated to the budget remaining at the start of that row.
    """
    window = (
        Window.partitionBy("origin")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_size = F.sum("size").over(window) - F.col("size")
    return df.withColumn("rest", F.col("rest") - preceding_size).where(
        "rest > 0 AND rest <= size"
    )


def _compute_budgets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target, split into full ``epochs`` and remaining words (``rest``)."""
    capacity = config.max_epochs * F.col("source_size")
    target = F.least(
        capacity,
        F.col("weight") * _solve_words_per_weight(sources, capacity, config.share),
    )
    budget = "CAST(round(target) AS BIGINT)"
    return sources.select(
        _null_safe_source_key(), "source_size", target.alias("target")
    ).selectExpr(
        "*",
        f"{budget} DIV greatest(source_size, 1) AS epochs",
        f"{budget} % greatest(source_size, 1) AS rest",
    )


def _solve_words_per_weight(
    sources: DataFrame, capacity: Column, share: float
) -> float:
    """Increase the words per unit weight until spare capacity covers the exhausted sources."""
    rate = 0.0
    while True:
        is_exhausted = capacity < F.col("weight") * rate
        remaining_words = share * F.sum("source_size") - F.sum(
            F.when(is_exhausted, capacity).otherwise(0)
        )
        remaining_weight = F.sum(F.when(~is_exhausted, F.col("weight")))
        next_rate = sources.agg(
            F.try_divide(remaining_words, remaining_weight)
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            return rate
        rate = next_rate
