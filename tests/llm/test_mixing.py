"""Tests for per-source word budgets and word allocation when mixing sources."""

import random
from collections import Counter

import pytest

from daybook.llm.mixing import (
    MixConfig,
    allocate_words,
    cycled_weights,
    fixed_weights,
    mix_sources,
)
from daybook.session import setting
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    words_of,
)
from tests.support import collect_multiset, collect_rows

RECIPE = MixConfig(cycled_weights([1, 2, 3]))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = ["Web"] * 300 + ["books"] * 40 + ["tiny"] * 2 + ["￮"] * 30 + ["🎁"] * 50
    rows = [
        (doc_id, generate_text(rng, rng.randint(0, 80), 7), source)
        for doc_id, source in enumerate(sources + [None] * 12)
    ]
    edge_cases = [(doc_id, text, "Web") for doc_id, text in EDGE_CASE_ROWS]
    return create_documents_df(
        spark, [*rows, *edge_cases, (900, "", "wordless")], "source string"
    )


@pytest.fixture(scope="module")
def allotted(spark, docs):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        return allocate_words(docs, RECIPE).collect()


def sum_by_source(rows, column):
    totals = Counter()
    for row in rows:
        totals[row.source] += row[column]
    return totals


def test_targets_are_proportional_to_weights_and_capped_at_three_epochs(allotted):
    assert all(row.size == len(words_of(row.text)) for row in allotted)
    sizes = sum_by_source(allotted, "size")
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + rank % 3 for rank, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        rate = (sizes.total() - sum(capped.values())) / sum(weights.values())
        sources_over_cap = [
            source for source in weights if weights[source] * rate > 3 * sizes[source]
        ]
        if not sources_over_cap:
            break
        capped |= {source: 3 * sizes[source] for source in sources_over_cap}
        weights = {
            source: weights[source] for source in weights.keys() - sources_over_cap
        }

    targets = capped | {source: weight * rate for source, weight in weights.items()}
    assert {row.source: row.target for row in allotted} == pytest.approx(targets)
    assert {row.source: row.source_size for row in allotted} == sizes
    assert {"tiny", "wordless", None} <= capped.keys()


def test_each_budget_is_met_exactly_with_full_epochs_and_at_most_one_truncation(
    allotted,
):
    budgets = {row.source: int(row.target + 0.5) for row in allotted}
    assert dict(sum_by_source(allotted, "taken")) == budgets
    non_empty_rows = [row for row in allotted if row.size]
    for row in non_empty_rows:
        epochs = budgets[row.source] // row.source_size
        assert epochs <= row.taken / row.size <= min(epochs + 1, 3)
    assert (
        max(
            Counter(
                row.source for row in non_empty_rows if row.taken % row.size
            ).values()
        )
        == 1
    )


def test_allocation_depends_on_seed_but_not_partitioning(docs, allotted):
    baseline = Counter((row.doc_id, row.taken) for row in allotted)
    assert (
        collect_multiset(allocate_words(docs.repartition(7), RECIPE), "doc_id", "taken")
        == baseline
    )
    assert (
        collect_multiset(
            allocate_words(docs, MixConfig(RECIPE.weights, seed=1)), "doc_id", "taken"
        )
        != baseline
    )


def test_mix_contains_exactly_the_allocated_words(docs, allotted):
    expected = Counter(
        (row.doc_id, epoch, tuple(words_of(row.text)[: row.taken - offset]))
        for row in allotted
        for epoch, offset in enumerate(range(0, row.taken, row.size or 1))
    )
    mixed_rows = collect_rows(
        mix_sources(docs, RECIPE), "doc_id", "epoch", "text", "n_words"
    )
    assert (
        Counter((*key, tuple(words_of(text))) for *key, text, _ in mixed_rows)
        == expected
    )
    assert all(len(words_of(text)) == n_words for *_, text, n_words in mixed_rows)


def test_truncates_long_text_and_duplicate_rows_to_meet_budget(spark):
    long_text = generate_text(random.Random(1), 99_598, 10)
    rows = [
        (1, long_text, "long"),
        (3, "not wanted", "other"),
        *[(2, "a b c d", None)] * 100,
    ]
    config = MixConfig(fixed_weights({"long": 249, None: 1}), share=0.5)
    mixed_df = mix_sources(create_documents_df(spark, rows, "source string"), config)
    assert collect_multiset(mixed_df, "text") == {
        (long_text[: 5 * 49_800 - 1],): 1,
        ("a b",): 100,
    }
