"""Tests for the subsequence kernel and for toxicity scoring of held-out and obfuscated insults."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from daybook.llm.string_kernel import DEGREE, GAP_DECAY, MAX_SKIPPED, Landmarks
from daybook.llm.toxicity import score_toxicity
from daybook.llm.toxicity_training import train_toxicity
from daybook.sources.scratch import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import collect_rows

# Placeholder insults for the tests.
INSULTS = ["blockhead", "nincompoop", "dunce", "jackwagon"]


def generate_comment(rng, word="", n_words=80):
    return f"{generate_text(rng, n_words, 8)}. {generate_text(rng, 3)} {word} {generate_text(rng, 4)}!"


def create_labels_df(spark, labels):
    return create_small_df(spark, labels, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    words = [*INSULTS * 20, *["", "", "block", "dance", "wagon", "head"] * 50]
    docs_df = create_documents_df(
        spark,
        [*enumerate(generate_comment(rng, word) for word in words), *EDGE_CASE_ROWS],
    )
    labels = [(doc_id, int(word in INSULTS)) for doc_id, word in enumerate(words)]
    edge_case_labels = [
        (0, 1),
        (0, 0),
        (None, 1),
        (-1, 1),
        (-2, 0),
        (-4, None),
        (9999, 1),
    ]
    return train_toxicity(docs_df, create_labels_df(spark, labels + edge_case_labels))


def score_texts(spark, model, texts):
    scored_df = score_toxicity(
        create_documents_df(spark, enumerate(texts)), model
    ).orderBy("doc_id")
    return [score for (score,) in collect_rows(scored_df, "score")]


def test_kernel_matches_brute_force_subsequence_enumeration():
    def extract_features(word):
        padded, weights = f" {word} ", Counter()
        for indices in combinations(range(len(padded)), 3):
            if (skipped := indices[2] - indices[0] - 2) <= MAX_SKIPPED:
                weights[tuple(padded[i] for i in indices)] += GAP_DECAY**skipped
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    def compute_kernel(left, right):
        return sum(weight * right.get(key, 0) for key, weight in left.items()) ** DEGREE

    words = [*INSULTS, "duxnce", "a", "aaaaaa", "éduncé", "ecnud"]
    expected = [
        [
            compute_kernel(extract_features(word), extract_features(landmark))
            for landmark in INSULTS
        ]
        for word in words
    ]
    assert Landmarks(INSULTS).kernel(words) == pytest.approx(
        np.array(expected), abs=1e-6
    )


def test_nystrom_features_reproduce_landmark_kernel():
    landmarks = Landmarks([*INSULTS, "dance", "block"])
    kernel = landmarks.kernel(landmarks.words)
    features = kernel @ landmarks.whitening()
    assert features @ features.T == pytest.approx(kernel, abs=1e-5)


def test_classifies_held_out_documents(spark, model):
    rng = random.Random(1)
    toxic_texts = [generate_comment(rng, word.title()) for word in INSULTS * 10]
    clean_texts = [
        generate_comment(rng, word) for word in ["", "block", "dance", "wagon"] * 25
    ]
    assert (
        min(
            score_texts(
                spark, model, [*toxic_texts, generate_comment(rng, "dunce", 50_000)]
            )
        )
        >= 0.7
    )
    assert (
        max(
            score_texts(
                spark,
                model,
                [*clean_texts, generate_comment(rng, "", 50_000), "x" * 100_000],
            )
        )
        < 0.7
    )


def test_detects_obfuscated_insults(spark, model):
    rng = random.Random(2)
    obfuscated_words = [
        "d.u.n.c.e",
        "d u n c e",
        "block-head",
        "bloxckhead",
        "nincompooop",
        "jack_wag0on",
    ]
    assert (
        min(
            score_texts(
                spark, model, [generate_comment(rng, word) for word in obfuscated_words]
            )
        )
        >= 0.7
    )


def test_detects_most_insults_with_one_inserted_letter(spark, model):
    rng = random.Random(3)
    obfuscated_texts = [
        generate_comment(rng, word[:i] + letter + word[i:])
        for word in INSULTS
        for i in range(1, len(word))
        for letter in "aeqx"
    ]
    assert np.mean(np.array(score_texts(spark, model, obfuscated_texts)) >= 0.7) >= 0.95


def test_texts_without_letters_score_zero(spark, model):
    assert score_texts(spark, model, [None, "", " \n", "12 ..."]) == [0, 0, 0, 0]


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1), (2, 1)]])
def test_model_trained_without_both_classes_scores_zero(spark, labels):
    docs_df = create_documents_df(spark, [(1, "you dunce"), (2, "what a dunce")])
    assert score_texts(
        spark, train_toxicity(docs_df, create_labels_df(spark, labels)), ["dunce"]
    ) == [0]
