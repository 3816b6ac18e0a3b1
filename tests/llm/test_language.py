"""Tests for language identification on synthetic languages, and Viterbi against brute force."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from daybook.llm.language import identify_languages, train_language_model, viterbi
from tests.llm.corpus import create_documents_df

# Syllables of the synthetic test languages.
SYLLABLES = {
    "hard": "kra tor skel dun ber ta en".split(),
    "soft": "li a mo sé ou ta en".split(),
    "cyrillic": "ко ра ми ст ов ен".split(),
    "greek": "κα λο μι ος την".split(),
}


def generate_language_text(rng, language, n_words):
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 3)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_syllables))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labelled_rows = [
        (1, generate_language_text(rng, language, 60), language)
        for language in [*SYLLABLES] * 15
    ]
    edge_cases = [
        (2, None, "hard"),
        (3, "li mo", None),
        (None, "12 34", "digits"),
        (4, "", "silence"),
    ]
    return train_language_model(
        create_documents_df(spark, labelled_rows + edge_cases, "lang string")
    )


def predict_languages(spark, model, texts):
    return (
        identify_languages(create_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )


def test_identifies_language_of_held_out_texts(spark, model):
    rng = random.Random(1)
    labels = [*SYLLABLES] * 50
    predictions = predict_languages(
        spark,
        model,
        [generate_language_text(rng, label, rng.randint(4, 40)) for label in labels],
    )
    assert sum(
        row.lang_pred == label for row, label in zip(predictions, labels)
    ) >= 0.99 * len(labels)
    assert all(0 < row.score <= 1 for row in predictions)
    assert model.languages == sorted(SYLLABLES)


def test_splits_mixed_text_into_spans_but_ignores_single_foreign_word(spark, model):
    rng = random.Random(2)
    segments = [("hard", 30), ("cyrillic", 20), ("soft", 50_000)]
    foreign_word_text = f"{generate_language_text(rng, 'soft', 20)} skeldun {generate_language_text(rng, 'soft', 20)}"
    mixed_row, foreign_word_row = predict_languages(
        spark,
        model,
        [
            " ".join(generate_language_text(rng, *segment) for segment in segments),
            foreign_word_text,
        ],
    )
    assert mixed_row.lang_spans == [
        (0, 30, "hard"),
        (30, 50, "cyrillic"),
        (50, 50_050, "soft"),
    ]
    assert mixed_row.lang_pred == "soft" and mixed_row.score < foreign_word_row.score
    assert foreign_word_row.lang_spans == [(0, 41, "soft")]


def test_falls_back_to_script_for_unseen_characters(spark, model):
    cyrillic, greek, unknown = predict_languages(spark, model, ["щъюж", "ψξζ", "漢字"])
    assert (cyrillic.lang_pred, greek.lang_pred) == ("cyrillic", "greek")
    assert unknown.lang_pred in SYLLABLES and unknown.score < 0.5


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = predict_languages(spark, model, [None, "", " \n", "12 + 3 🎁", "́"])
    assert {(row.lang_pred, row.score, len(row.lang_spans)) for row in predictions} == {
        ("und", 0, 0)
    }


def test_model_trained_without_labels_predicts_undetermined(spark):
    empty_model = train_language_model(create_documents_df(spark, [], "lang string"))
    assert [row.lang_pred for row in predict_languages(spark, empty_model, ["li"])] == [
        "und"
    ]


def test_viterbi_finds_optimal_path():
    lengths = np.array([4, 0, 6, 1, 6, 3])
    penalty = 0.8
    scores = np.random.default_rng(0).normal(size=(3, lengths.sum()))
    split_indices = np.cumsum(lengths)[:-1]

    def score_path(path, emissions):
        n_switches = sum(previous != current for previous, current in pairwise(path))
        return (
            sum(emissions[state, i] for i, state in enumerate(path))
            - penalty * n_switches
        )

    paths = np.split(viterbi(scores, lengths, penalty), split_indices)
    for path, emissions in zip(paths, np.hsplit(scores, split_indices)):
        best_score = max(
            score_path(candidate, emissions)
            for candidate in product(range(3), repeat=len(path))
        )
        assert score_path(path, emissions) == pytest.approx(best_score)
