"""Tests for the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from daybook.llm import jaccard_join
from daybook.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    group_similar,
    scan_posting_list,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    get_ngrams,
    words_of,
)
from tests.support import collect_multiset


def get_shingles(text, width):
    tokens = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return set(get_ngrams(tokens, min(width, len(tokens)))) if tokens else set()


def compute_components_brute_force(docs, config):
    """Return each row's id, shingle count, component id, component size and link count."""
    shingle_sets = [get_shingles(text, config.width) for _, text in docs]
    components = [{i} for i in range(len(docs))]
    n_links = Counter()
    for left, right in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and config.links(
            overlap, len(shingle_sets[left]), len(shingle_sets[right])
        ):
            n_links.update([left, right])
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    member_ids = [
        [docs[i][0] for i in component if docs[i][0] is not None]
        for component in components
    ]
    return [
        (
            doc_id,
            len(shingle_sets[i]),
            min(member_ids[i], default=None),
            len(components[i]),
            n_links[i],
        )
        for i, (doc_id, _) in enumerate(docs)
    ]


def assert_equals_brute_force(
    spark, docs, config=SimilarityConfig(), count_links=False
):
    grouped_df = group_similar(
        create_documents_df(spark, docs), config, count_links=count_links
    )
    expected = (
        row if count_links else row[:-1]
        for row in compute_components_brute_force(docs, config)
    )
    assert collect_multiset(grouped_df.drop("text")) == Counter(expected)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    originals = [generate_text(rng, size) for size in (8, 30, 60, 100, 100, 200)]
    texts = [
        apply_random_edits(rng, text, rng.randint(0, 5))
        for text in originals
        for _ in range(25)
    ]
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 4))
    texts += [
        f"{originals[3]} {generate_text(rng, rng.randint(5, 40))}" for _ in range(30)
    ]
    long_text = generate_text(rng, 30_000)
    texts += [long_text, apply_random_edits(rng, long_text, 100), *[originals[2]] * 60]
    texts += ["Two Words", "two\twords", "two words more", "É", "é"]
    texts += ["a b c d e f g", "a b c d e f g h"]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, originals[2]), (3, originals[5])]


@pytest.fixture
def tiny_limits(monkeypatch):
    """Lower the size limits so small groups exercise the code paths for very large ones."""
    monkeypatch.setattr(jaccard_join, "PACK_SETS", 4)
    monkeypatch.setattr(jaccard_join, "LIST_PIECE", 3)


def test_components_match_brute_force(spark, corpus):
    assert_equals_brute_force(spark, corpus)


def test_splitting_groups_and_posting_lists_preserves_all_links(
    spark, corpus, tiny_limits
):
    assert_equals_brute_force(spark, corpus, count_links=True)


def test_dense_overlaps_with_custom_threshold_match_brute_force(spark, tiny_limits):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcde", k=rng.randint(1, 25))) for _ in range(150)]
    assert_equals_brute_force(
        spark, list(enumerate(texts)), SimilarityConfig(width=2, percent=65)
    )


def test_posting_list_pruning_preserves_all_candidate_pairs():
    rng = random.Random(2)
    entries = [
        [rng.randint(1, 12), rng.randint(1, 15), group_id] for group_id in range(120)
    ]
    expected_pairs = [
        (left[2], right[2])
        for left, right in combinations(entries, 2)
        if max(left[0], right[0]) <= min(left, right, key=lambda entry: entry[:2])[1]
        and min(left[0], right[0]) <= max(left, right, key=lambda entry: entry[:2])[1]
    ]
    assert sorted(scan_posting_list(entries)) == expected_pairs


def test_keeps_one_row_per_near_duplicate_group(spark):
    rng = random.Random(3)
    text = generate_text(rng, 200)
    other_text = generate_text(rng, 200)
    expected = [
        (1, apply_random_edits(rng, text, 1)),
        (5, other_text),
        (6, None),
        (7, ""),
        (7, ""),
        (None, "alone"),
    ]
    duplicates = [
        expected[0],
        (2, text),
        (3, text.upper()),
        (None, other_text),
        (None, "alone"),
    ]
    assert collect_multiset(
        drop_near_duplicates(create_documents_df(spark, expected + duplicates))
    ) == Counter(expected)
