"""Contract test: every operator preserves edge case rows and columns with conflicting names."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.llm.chat_layouts import canonical_turns
from daybook.llm.decontamination import flag_contamination
from daybook.llm.html_extraction import extract_main_text
from daybook.llm.jaccard_join import group_similar
from daybook.llm.language import identify_languages, train_language_model
from daybook.llm.line_dedup import remove_repeated_chunks
from daybook.llm.mixing import allocate_words
from daybook.llm.plans import DEFAULT_MIX_CONFIG
from daybook.llm.quality import judge_quality
from daybook.llm.string_kernel import Landmarks
from daybook.llm.substring_dedup import remove_repeated_passages
from daybook.llm.toxicity import ToxicityModel, score_toxicity
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
)
from tests.support import collect_multiset

# Operators under test, keyed by one of their output columns.
OPERATORS = {
    "n_removed_lines": remove_repeated_chunks,
    "taken": lambda df: allocate_words(df, DEFAULT_MIX_CONFIG),
    "text": extract_main_text,
    "n_removed": remove_repeated_passages,
    "lang_pred": lambda df: identify_languages(df, train_language_model(df)),
    "turns": canonical_turns,
    "contaminated": lambda df: flag_contamination(df, df),
    "kept": judge_quality,
    "score": lambda df: score_toxicity(
        df, ToxicityModel(Landmarks(["one"]), np.ones(1))
    ),
    "component_id": group_similar,
}


@pytest.mark.parametrize("added", OPERATORS)
def test_operator_preserves_rows_and_passthrough_columns(spark, added):
    input_rows = [
        *EDGE_CASE_ROWS,
        *enumerate([generate_text(random.Random(0), 60, 4)] * 2),
    ]
    input_columns = dict.fromkeys(["source", "lang", "html", "record"], F.col("text"))
    input_columns |= dict.fromkeys(["page_id", "item_id"], F.col("doc_id"))
    input_columns["url"] = F.concat(F.lit("http://site.example/"), "doc_id")
    extra_columns = dict.fromkeys(
        {*CONFLICTING_COLUMN_NAMES, added} - {"text"}, F.lit("mine")
    )
    docs_df = create_documents_df(spark, input_rows).withColumns(
        input_columns | extra_columns
    )

    result_df = OPERATORS[added](docs_df)
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
    is_preserved = F.concat(
        *(f"`{name}`" for name in CONFLICTING_COLUMN_NAMES)
    ) == "mine" * len(CONFLICTING_COLUMN_NAMES)
    is_overwritten = ~F.col(added).cast("string").eqNullSafe("mine")
    assert collect_multiset(
        result_df.select("doc_id", is_preserved, is_overwritten)
    ) == Counter((doc_id, True, True) for doc_id, _ in input_rows)
