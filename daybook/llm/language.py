"""Language identification, including span-level labels for mixed-language text.

Each word's candidates are restricted to the languages known to use its scripts, then scored by
character n-grams. The Viterbi algorithm labels all words of a text to maximise the total score
minus a penalty for each language switch, so that an isolated word does not start a new span.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm import vectors
from daybook.llm.columns import restore_input_columns, nest_input_columns

UNDETERMINED = "und"

# Maps the first code point of each Unicode range to the script assigned to that range.
SCRIPT_RANGES = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0900: "Devanagari",
    0x0980: "Other Indic",
    0x0E00: "Thai and Lao",
    0x0F00: "Other",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Ethiopic",
    0x13A0: "Other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "Other",
    0x3040: "Kana",
    0x3100: "Han",
    0xA000: "Other",
    0xAC00: "Hangul",
    0xD800: "Other",
    0x20000: "Han",
}
_SCRIPTS, _SCRIPT_OF_RANGE = np.unique(
    list(SCRIPT_RANGES.values()), return_inverse=True
)

MAX_NGRAM = 4
NGRAM_BUCKETS = 2**17
MIN_SCRIPT_SHARE = 0.01
SMOOTHING = 0.01

# Scores are log odds relative to the word's best language. This caps the cost from n-grams alone.
MAX_WORD_COST = 6.0
WRONG_SCRIPT_COST = 100.0

# Batch memory usage scales with text size times the number of languages.
_BATCH_BYTES_TIMES_LANGUAGES = 24 * 2**20


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log probabilities of the n-gram buckets, and the scripts each language uses."""

    languages: list[str]
    log_probabilities: np.ndarray
    writes_script: np.ndarray


class _WordFeatures(NamedTuple):
    """The n-gram and per-letter script features of a vocabulary, each with its word index."""

    has_letter: np.ndarray
    ngrams: np.ndarray
    ngram_words: np.ndarray
    scripts: np.ndarray
    script_words: np.ndarray


def train_language_model(docs: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Train a model from the n-gram and script counts of rows with non-null ``lang`` and ``text``.

    The model takes half a megabyte per language, regardless of corpus size. Raises ``ValueError``
    if there are more than ``max_languages`` labels. Labels whose texts have no letters are skipped.
    """
    labelled = docs.select("lang", "text").dropna()
    label_rows = docs.select("lang").dropna().distinct().take(max_languages + 1)
    if len(label_rows) > max_languages:
        raise ValueError(f"more than {max_languages} distinct values of lang")
    labels = sorted(row.lang for row in label_rows)
    totals = (
        labelled.mapInArrow(
            lambda batches: _count_features(batches, labels), "cell long, count double"
        )
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(labels), NGRAM_BUCKETS + len(_SCRIPTS)), np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    nonempty_indices = np.flatnonzero(counts.any(axis=1))
    ngram_freqs, script_freqs = (
        feature_counts / feature_counts.sum(axis=1, keepdims=True)
        for feature_counts in np.hsplit(counts[nonempty_indices], [NGRAM_BUCKETS])
    )
    smoothed = (1 - SMOOTHING) * ngram_freqs + SMOOTHING / NGRAM_BUCKETS
    languages = [labels[i] for i in nonempty_indices]
    return LanguageModel(languages, np.log(smoothed), script_freqs >= MIN_SCRIPT_SHARE)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans``, based only on each row's full ``text``.

    Spans are ``(start, end, lang)`` with zero-based, end-exclusive word offsets. ``lang_pred`` is
    the language whose spans contain the most letters, with ties broken by code point order.
    ``score`` is that share of the letters times the model's confidence in those spans' language.
    Texts that are null or have no letters get ``und``, score 0 and no spans, as do all texts if
    the model has no languages. Duplicate rows get the same result.
    """
    batch_bytes = _BATCH_BYTES_TIMES_LANGUAGES // max(len(model.languages), 4)
    schema = "lang string, score double, spans array<struct<start: long, end: long, lang: string>>"

    @F.arrow_udf(schema)
    def identify(texts: pa.Array) -> pa.Array:
        batch_slices = vectors.iter_batch_slices(texts, batch_bytes)
        return pa.concat_arrays(
            [
                _predict_languages(texts[rows], model, switch_penalty)
                for rows in batch_slices
            ]
        )

    prediction = (
        identify("text") if model.languages else F.lit(None).cast(f"struct<{schema}>")
    )
    return restore_input_columns(
        nest_input_columns(docs, prediction.alias("found")),
        lang_pred=F.coalesce("found.lang", F.lit(UNDETERMINED)),
        score=F.coalesce("found.score", F.lit(0.0)),
        lang_spans=F.coalesce("found.spans", F.array()),
    )


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Return the best state path for concatenated sequences of the given ``lengths``.

    ``scores`` has a row per state and a column per step. All sequences are decoded together,
    longest first, so that each step is a few vectorized operations on a shrinking slice.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_order = vectors.group_offsets(lengths)[longest_first][
        vectors.positions_in_group(n_active)
    ]
    step_order += vectors.group_indices(n_active)
    steps = list(zip(vectors.group_offsets(n_active).tolist(), n_active.tolist()))

    # Forward pass: each column becomes the best path score per state, relative to the overall best.
    path_scores = scores.take(step_order, axis=1)
    previous = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, count in steps:
        current = path_scores[:, start : start + count]
        current += np.maximum(previous[:, :count], -penalty)
        current -= current.max(axis=0)
        previous = current

    states = path_scores.argmax(axis=0)
    columns = np.arange(len(states))
    next_states = states[:0]
    for start, count in reversed(steps):
        continuing = slice(start, start + len(next_states))
        keeps_state = path_scores[next_states, columns[continuing]] >= -penalty
        np.copyto(states[continuing], next_states, where=keeps_state)
        next_states = states[start : start + count]
    ordered_states = np.empty_like(states)
    ordered_states[step_order] = states
    return ordered_states


def _extract_word_features(vocabulary: pa.Array) -> _WordFeatures:
    has_letter = pc.match_substring_regex(vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    letters = pc.replace_substring_regex(pc.utf8_lower(vocabulary), r"[^\pL\pM]+", "")
    code_points, word_ids = vectors.padded_code_points(letters.to_pylist())
    code_points = code_points[has_letter[word_ids]]
    word_ids = word_ids[has_letter[word_ids]].astype(np.int32)

    hashes = np.zeros(len(code_points), np.uint64)
    ngrams = []
    ngram_words = []
    for offset in range(MAX_NGRAM):
        hashes = vectors.extend_hashes(
            hashes[: len(code_points[offset:])], code_points[offset:]
        )
        inside_word = word_ids[: len(hashes)] == word_ids[offset:]
        ngrams.append(vectors.assign_buckets(hashes[inside_word], NGRAM_BUCKETS))
        ngram_words.append(word_ids[offset:][inside_word])

    is_letter = code_points != ord(" ")
    range_indices = (
        np.searchsorted(list(SCRIPT_RANGES), code_points[is_letter], side="right") - 1
    )
    return _WordFeatures(
        has_letter,
        np.concatenate(ngrams),
        np.concatenate(ngram_words),
        _SCRIPT_OF_RANGE[range_indices],
        word_ids[is_letter],
    )


def _count_features(
    batches: Iterable[pa.RecordBatch], languages: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's n-gram and script counts as a sparse language-by-feature matrix."""
    counts = np.zeros((len(languages), NGRAM_BUCKETS + len(_SCRIPTS)))
    for batch in vectors.rebatch(batches):
        for language in batch["lang"].unique():
            tokens = vectors.split_words(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            features = _extract_word_features(tokens.vocabulary)
            word_counts = np.bincount(tokens.ids).astype(float)
            ngrams, scripts = np.split(
                counts[languages.index(language.as_py())], [NGRAM_BUCKETS]
            )
            ngrams += np.bincount(
                features.ngrams, word_counts[features.ngram_words], len(ngrams)
            )
            scripts += np.bincount(
                features.scripts, word_counts[features.script_words], len(scripts)
            )
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts.flat[cells]})


def _score_words(features: _WordFeatures, model: LanguageModel) -> np.ndarray:
    """Return a language-by-word score matrix. Words without letters score 0 for every language."""

    def sum_per_word(
        table: np.ndarray, feature_ids: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        n_words = len(features.has_letter)
        return np.array(
            [np.bincount(word_ids, row[feature_ids], n_words) for row in table],
            np.float32,
        )

    script_mismatches = sum_per_word(
        ~model.writes_script, features.scripts, features.script_words
    )
    is_candidate = script_mismatches == script_mismatches.min(axis=0)
    # Each letter appears in n-grams of every length, so divide to avoid overcounting its evidence.
    scores = (
        sum_per_word(model.log_probabilities, features.ngrams, features.ngram_words)
        / MAX_NGRAM
    )
    scores -= scores.max(axis=0, where=is_candidate, initial=-np.inf)
    return np.where(
        is_candidate, np.maximum(scores, -MAX_WORD_COST), -WRONG_SCRIPT_COST
    )


def _predict_languages(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> pa.StructArray:
    """Return the language, score and spans of each text, or null for a text without letters."""
    tokens = vectors.split_words(texts)
    features = _extract_word_features(tokens.vocabulary)
    scores = _score_words(features, model).take(tokens.ids, axis=1)
    states = viterbi(scores, tokens.counts, switch_penalty)

    text_indices = vectors.group_indices(tokens.counts)
    shape = (len(model.languages), len(texts))
    letters_per_word = np.bincount(
        features.script_words, minlength=len(tokens.vocabulary)
    )
    cells = np.ravel_multi_index((states, text_indices), shape)
    letter_counts = np.bincount(
        cells, letters_per_word[tokens.ids], np.prod(shape)
    ).reshape(shape)
    top_langs = letter_counts.argmax(axis=0)
    in_top_lang = states == top_langs[text_indices]
    log_odds = np.array(
        [np.bincount(text_indices, row * in_top_lang, len(texts)) for row in scores]
    )
    odds = np.exp(log_odds - log_odds.max(axis=0))
    confidence = odds[top_langs, np.arange(len(texts))] / odds.sum(axis=0)
    share = letter_counts.max(axis=0) / np.maximum(letter_counts.sum(axis=0), 1)

    labels = pa.array(model.languages)
    return pa.StructArray.from_arrays(
        [
            labels.take(top_langs),
            share * confidence,
            _build_language_spans(states, tokens.counts, labels),
        ],
        ["lang", "score", "spans"],
        mask=pa.array(share == 0),
    )


def _build_language_spans(
    states: np.ndarray, lengths: np.ndarray, labels: pa.Array
) -> pa.ListArray:
    starts, sizes = vectors.find_runs(vectors.group_indices(lengths), states)
    word_offsets = vectors.positions_in_group(lengths)[starts]
    spans = pa.StructArray.from_arrays(
        [word_offsets, word_offsets + sizes, labels.take(states[starts])],
        ["start", "end", "lang"],
    )
    offsets = np.searchsorted(starts, np.cumsum([0, *lengths]))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)
