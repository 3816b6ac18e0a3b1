"""Pipeline tests on a synthetic corpus with low-quality, duplicate and contaminated documents."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from daybook.sources.scratch import create_small_df
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    words_of,
)
from tests.support import collect_multiset, list_staging_dirs

RNG = random.Random(0)
ITEM = generate_text(RNG, 45, 15)
FOOTER = generate_text(RNG, 120, 4)
CLEAN_DOCS = [
    *enumerate(generate_text(RNG, size, 10) for size in [200] * 20 + [30_000])
]
DOCS_WITH_FOOTER = [
    (doc_id, f"{generate_text(RNG, 300, 10)}\n{FOOTER}") for doc_id in (30, 31)
]
LOW_QUALITY_DOCS = [
    (40, "buy now " * 100),
    (41, generate_text(RNG, 100).replace(" ", " | ")),
]
DUPLICATE_DOCS = [
    (50, CLEAN_DOCS[0][1]),
    (51, apply_random_edits(RNG, CLEAN_DOCS[1][1], 2)),
]
CONTAMINATED_DOCS = [
    (60, f"{generate_text(RNG, 100)} {ITEM}"),
    (61, f"{ITEM.splitlines()[1]} {generate_text(RNG, 100)}"),
]
ALL_DOCS = [
    *CLEAN_DOCS,
    *DOCS_WITH_FOOTER,
    *LOW_QUALITY_DOCS,
    *DUPLICATE_DOCS,
    *CONTAMINATED_DOCS,
    CLEAN_DOCS[2],
    *EDGE_CASE_ROWS,
]

# The ids that each stage drops when run in isolation on all documents.
DROPPED_IDS_BY_STAGE = {
    "quality_rules": [doc_id for doc_id, _ in LOW_QUALITY_DOCS + EDGE_CASE_ROWS],
    "line_dedup": [50],
    "near_duplicates": [50, 51, 2, -4],
    "decontamination": [60, 61],
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(*row, None, ["web", None][i % 2]) for i, row in enumerate(ALL_DOCS)]
    column_names = [*CONFLICTING_COLUMN_NAMES, "kept", "contaminated", "taken", "size"]
    extra_columns = dict.fromkeys(column_names, F.lit("mine"))
    df = create_documents_df(spark, rows, "lang string", "source string")
    return df.withColumns({"n_chars": F.length("text").cast("long"), **extra_columns})


@pytest.fixture(scope="module")
def data_dir(spark, docs, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark_df = create_small_df(
        spark, [(1, ITEM), (None, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(corpus_dir / "benchmark.parquet"))
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    return str(corpus_dir)


@pytest.mark.parametrize("name", DROPPED_IDS_BY_STAGE)
def test_stage_drops_only_expected_rows_and_preserves_columns(
    spark, docs, data_dir, name
):
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    assert result_df.dtypes == docs.dtypes
    valid_df = result_df.where(
        "n_chars <=> length(text) AND concat(kept, key, row) = 'mineminemine'"
    )
    expected = Counter(doc_id for doc_id, _ in ALL_DOCS) - Counter(
        DROPPED_IDS_BY_STAGE[name]
    )
    assert collect_multiset(valid_df, "doc_id") == {
        (doc_id,): count for doc_id, count in expected.items()
    }


def test_mix_contains_only_documents_that_pass_all_stages(spark, data_dir):
    existing_dirs = list_staging_dirs(spark)
    mixed_rows = corpus_pipeline.run(spark, data_dir).collect()
    assert len(list_staging_dirs(spark) - existing_dirs) == 1

    originals = dict(CLEAN_DOCS + DOCS_WITH_FOOTER)
    assert (
        len(mixed_rows) > len(originals) / 2
        and {row.doc_id for row in mixed_rows} <= originals.keys()
    )
    for row in mixed_rows:
        assert (row.n_words, row.n_chars) == (len(words_of(row.text)), len(row.text))
        assert row.size == row.taken == "mine"
        assert (
            FOOTER not in row.text
            if row.doc_id == 31
            else row.text in originals[row.doc_id]
        )
