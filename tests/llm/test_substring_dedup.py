"""Tests for substring deduplication against a brute-force sliding-window search."""

import random
from collections import Counter

import numpy as np

from daybook.llm import vectors
from daybook.llm.substring_dedup import remove_repeated_passages, find_repeated_paths
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    get_ngrams,
    words_of,
)
from tests.support import collect_rows


def find_removed_positions_brute_force(docs, window_size):
    """Return the positions of the words to remove from each row."""
    min_doc_id_by_passage = {}
    for doc_id, text in sorted(row for row in docs if None not in row):
        for passage in get_ngrams(words_of(text), window_size):
            min_doc_id_by_passage.setdefault(passage, doc_id)
    return [
        {
            start + offset
            for start, passage in enumerate(get_ngrams(words_of(text), window_size))
            if doc_id is not None and min_doc_id_by_passage[passage] < doc_id
            for offset in range(window_size)
        }
        for doc_id, text in docs
    ]


def assert_equals_brute_force(spark, docs, window_size):
    expected = Counter(
        (
            doc_id,
            len(removed_positions),
            *(
                word
                for i, word in enumerate(words_of(text))
                if i not in removed_positions
            ),
        )
        for (doc_id, text), removed_positions in zip(
            docs, find_removed_positions_brute_force(docs, window_size)
        )
    )
    actual_rows = remove_repeated_passages(
        create_documents_df(spark, docs), window_size
    ).collect()
    assert (
        Counter((row.doc_id, row.n_removed, *words_of(row.text)) for row in actual_rows)
        == expected
    )
    assert all(
        row.n_removed == sum(end - start for start, end in row.removed_spans)
        for row in actual_rows
    )


def test_duplicates_edits_and_shared_passages_match_brute_force(spark):
    rng = random.Random(0)
    passages = [generate_text(rng, size, 9) for size in (12, 13, 14, 64, 76, 77, 300)]
    texts = [
        "\t".join(
            rng.choice([generate_text(rng, 5), rng.choice(passages)]) for _ in range(4)
        )
        for _ in range(60)
    ]
    long_text = generate_text(rng, 50_000)
    texts += [apply_random_edits(rng, passages[-1], 4) for _ in range(30)] + [
        passages[-2]
    ] * 50
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 20),
        "la " * 500,
        "la " * 900,
        "la " * 20,
    ]
    rng.shuffle(texts)
    duplicate_id_rows = [
        (-9, passages[-1]),
        (-9, passages[-1]),
        (-9, f"but {passages[-1]}"),
    ]
    high_or_null_id_rows = [
        (900, f"{passages[3]} more"),
        (900, f"less {passages[4]}"),
        (None, passages[-1]),
    ]
    assert_equals_brute_force(
        spark,
        [*enumerate(texts), *duplicate_id_rows, *high_or_null_id_rows, *EDGE_CASE_ROWS],
        13,
    )


def test_graph_with_branches_and_cycles_matches_brute_force(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 150))) for _ in range(40)]
    assert_equals_brute_force(
        spark, [(i // 2, text) for i, text in enumerate(texts)], 6
    )


def test_long_repeated_passage_compacts_to_one_path(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 1000)
    docs_df = create_documents_df(
        spark, [(1, f"a b c {passage} d"), (2, f"e f g h i {passage} j")]
    )
    assert collect_rows(find_repeated_paths(docs_df, 13)) == [(2, 5, 1000, 1, 3)]
    assert sorted(collect_rows(remove_repeated_passages(docs_df), "n_removed", "text"))[
        1
    ] == (
        1000,
        "e f g h i j",
    )


def test_hash_collisions_do_not_remove_text(spark, monkeypatch):
    monkeypatch.setattr(
        vectors.TokenizedTexts,
        "hashes",
        lambda self: np.zeros(len(self.ids), np.uint64),
    )
    rng = random.Random(3)
    docs_df = create_documents_df(
        spark, enumerate(generate_text(rng, 100) for _ in range(5))
    )
    assert not find_repeated_paths(docs_df, 13).isEmpty()
    assert set(collect_rows(remove_repeated_passages(docs_df), "n_removed")) == {(0,)}
