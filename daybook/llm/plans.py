"""Predefined pipelines that run the corpus operators on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.columns import with_pushdown_barrier, words
from daybook.llm.decontamination import flag_contamination, add_long_line_items
from daybook.llm.html_extraction import extract_main_text
from daybook.llm.jaccard_join import group_similar
from daybook.llm.language import identify_languages, train_language_model
from daybook.llm.line_dedup import remove_repeated_chunks
from daybook.llm.mixing import MixConfig, allocate_words, cycled_weights
from daybook.llm.quality import BASE_RULES, judge_quality
from daybook.llm.substring_dedup import remove_repeated_passages
from daybook.llm.toxicity import score_toxicity
from daybook.llm.toxicity_training import train_toxicity
from daybook.sources.files import table_path

DEFAULT_MIX_CONFIG = MixConfig(cycled_weights([1, 2, 3]), share=1.0, max_epochs=3)
TOXICITY_THRESHOLD = 0.7


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark``, ``labels`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, table))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the chunks of lines that appear earlier in the corpus."""
    return remove_repeated_chunks(_read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation, with source weights cycling through 1, 2, 3."""
    allocated_df = allocate_words(
        _read_documents(spark, data_dir, "source"), DEFAULT_MIX_CONFIG
    )
    return allocated_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its character count."""
    extracted_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return per-document word counts and a hash of the retained words."""
    deduped_df = remove_repeated_passages(_read_documents(spark, data_dir), window=13)
    return deduped_df.select(
        "doc_id", "n_removed", with_pushdown_barrier(kept=words("text"))
    ).selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(concat_ws(' ', kept), 256) AS kept_sha256",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the two thirds outside the holdout set."""
    model = train_language_model(
        _read_documents(spark, data_dir, "lang").where(~_is_held_out())
    )
    return identify_languages(_read_documents(spark, data_dir), model).select(
        "doc_id",
        _is_held_out(),
        "lang_pred",
        "score",
        F.size("lang_spans").alias("n_spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items or their long lines, with count and similarity."""
    benchmark_df = add_long_line_items(read_corpus_table(spark, data_dir, "benchmark"))
    return flag_contamination(
        _read_documents(spark, data_dir), benchmark_df
    ).selectExpr("doc_id", "contaminated", "size(item_ids) AS n_items", "similarity")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the prose rules."""
    signals = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated_df = judge_quality(_read_documents(spark, data_dir), report=signals)
    base_failed = F.greatest(*(rule.fails(evaluated_df) for rule in BASE_RULES))
    return evaluated_df.select(
        "doc_id", *signals, base_failed.alias("base_failed"), "kept"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on the labels outside the holdout set."""
    docs = _read_documents(spark, data_dir)
    model = train_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").where(~_is_held_out())
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", _is_held_out(), "score", predicted
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its group of exact and near duplicates."""
    return group_similar(_read_documents(spark, data_dir)).drop("text")


def _read_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return read_corpus_table(spark, data_dir).select("doc_id", "text", *more)


def _is_held_out() -> Column:
    """Flag the third of the ids held out from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")
