"""Build a training mix from raw documents: filter, deduplicate, decontaminate, mix.

Each stage takes the session, the previous stage's output and the table directory. All stages except
the last preserve their input columns. Nulls, ties and duplicate rows are handled as documented by
each stage's operator, extra columns pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.columns import WORD_PATTERN, restore_input_columns, nest_input_columns
from daybook.llm.decontamination import flag_contamination, add_long_line_items
from daybook.llm.jaccard_join import drop_near_duplicates
from daybook.llm.line_dedup import remove_repeated_chunks
from daybook.llm.mixing import mix_sources
from daybook.llm.plans import DEFAULT_MIX_CONFIG, read_corpus_table
from daybook.llm.quality import judge_quality
from daybook.sources.scratch import stage_result


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return restore_input_columns(
        judge_quality(nest_input_columns(docs, "text")).where("kept")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences, and drop documents left with no words as a result."""
    cleaned = remove_repeated_chunks(nest_input_columns(docs, "doc_id", "text"))
    remaining = cleaned.where(
        (F.col("n_removed_lines") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    return _recompute_n_chars(restore_input_columns(remaining, "text"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping the first of each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``.

    Line deduplication has already removed the repeated lines of items quoted in several documents,
    so any long line of an item also counts as a match.
    """
    benchmark = add_long_line_items(read_corpus_table(spark, sf_dir, "benchmark"))
    flagged = flag_contamination(nest_input_columns(docs, "doc_id", "text"), benchmark)
    return restore_input_columns(flagged.where("NOT contaminated"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: one row per use of a document, with ``epoch`` and ``n_words``."""
    return _recompute_n_chars(mix_sources(docs, DEFAULT_MIX_CONFIG))


STAGES = [
    ("quality_rules", keep_prose),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to the shared scratch directory, read back by the next
    stage, and deleted once that stage has finished.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return read_corpus_table(spark, sf_dir)
        _, stage_fn = STAGES[n_stages - 1]
        return stage_result(
            spark, lambda: stage_fn(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, from ``text``."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("long"))
