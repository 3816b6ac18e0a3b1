"""Tests for quality signals against a Python reference, rule ordering and short-circuiting."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from daybook.llm.quality import (
    PROSE_RULES,
    Rule,
    RuleProfile,
    judge_quality,
    profile_rules,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    get_ngrams,
    words_of,
)
from tests.support import collect_multiset, collect_rows

SIGNAL_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_expected_signals(text):
    tokens = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = get_ngrams(tokens, 3)
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(3)}),
    )


def test_signals_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "c#", "🎁", " ", " ", " ", "\n", "\n", "\r", "\t", " ", "<|"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 200))) for _ in range(300)]
    docs = [
        *enumerate([*texts, generate_text(rng, 60_000, 9), "la " * 60_000]),
        *EDGE_CASE_ROWS,
    ]
    result_df = judge_quality(create_documents_df(spark, docs), report=SIGNAL_COLUMNS)
    assert collect_multiset(result_df, "doc_id", *SIGNAL_COLUMNS) == Counter(
        (doc_id, *compute_expected_signals(text)) for doc_id, text in docs
    )


def test_each_rule_rejects_its_target_case_and_clean_prose_passes(spark):
    rng = random.Random(1)
    clean_text = generate_text(rng, 200, 10)
    # Each text is deliberately corrupted to fail exactly one rule.
    cases = {
        None: clean_text,
        "too_short": generate_text(rng, 49),
        "repeated_phrases": " ".join([generate_text(rng, 10)] * 8),
        "symbols": clean_text.replace(" ", "# "),
        "short_words": " ".join(word[:1] + word[2] for word in words_of(clean_text)),
        "long_words": " ".join(word * 4 for word in words_of(clean_text)),
        "repeated_lines": generate_text(rng, 200) + "\nmore" * 9,
        "capitals": clean_text.upper(),
        "few_letters": " ".join(str(rng.randrange(10**5)) for _ in range(100)),
    }
    result_df = judge_quality(
        create_documents_df(spark, enumerate(cases.values()))
    ).orderBy("doc_id")
    assert collect_rows(result_df, "rejected_by", "kept") == [
        (rule, rule is None) for rule in cases
    ]
    assert set(cases) - {None} == {rule.name for rule in PROSE_RULES}


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [
        Rule(name, lambda doc: F.lit(False))
        for name in ("idle", "dear", "twin", "cheap")
    ]
    profile = RuleProfile(
        {"idle": 5, "dear": 100, "twin": 2, "cheap": 1},
        {
            frozenset({"cheap", "twin", "dear"}): 10,
            frozenset({"dear"}): 30,
            frozenset(): 60,
        },
    )
    assert [rule.name for rule in profile.order(rules)] == [
        "cheap",
        "dear",
        "twin",
        "idle",
    ]


def test_profiling_measures_cost_and_selectivity(spark):
    rng = random.Random(2)
    docs_df = create_documents_df(
        spark, enumerate(generate_text(rng, size) for size in [20_000] * 6 + [10] * 4)
    )
    profile = profile_rules(docs_df, PROSE_RULES)
    assert profile.outcomes == {frozenset(): 6, frozenset({"too_short"}): 4}
    assert profile.nanoseconds["repeated_phrases"] > profile.nanoseconds["too_short"]


def test_rejection_short_circuits_later_rules(spark, monkeypatch):
    raising_rule = Rule("explosive", lambda doc: F.lit(1) / doc["n_words"] > 1)
    rules = [raising_rule, PROSE_RULES[0]]
    docs_df = create_documents_df(
        spark, [(1, None), (2, generate_text(random.Random(3), 60))]
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        profile_rules(docs_df, rules)

    profile = RuleProfile(
        {"explosive": 1, "too_short": 1}, {frozenset({"too_short"}): 1}
    )
    monkeypatch.setattr("daybook.llm.quality.profile_rules", lambda *_, **__: profile)
    assert collect_multiset(judge_quality(docs_df, rules), "doc_id", "kept") == Counter(
        [(1, False), (2, True)]
    )
