"""Toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

The kernel of two sentences is the sum of the subsequence kernel over their distinct words. With
Nyström landmarks, a sentence's SVM margin decomposes into a sum of word weights, so a task computes
each distinct word's weight only once. A document's score combines its highest sentence score, its
number of toxic sentences and its length, since long texts contain ambiguous words by chance.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm import vectors
from daybook.llm.columns import null_to_empty, restore_input_columns, nest_input_columns
from daybook.llm.string_kernel import Landmarks, sigmoid

# Sentences and words that exceed these limits are split.
SENTENCE_WORDS = 16
MAX_WORD_CHARS = 40

_WORD_CACHE_SIZE = 500_000


class SentenceBatch(NamedTuple):
    """Sentences from a batch of texts, each stored as a set of indices into ``vocabulary``."""

    vocabulary: list[str]
    word_ids: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    texts: np.ndarray

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the word values within each sentence."""
        return np.add.reduceat(word_values[self.word_ids], self.starts)

    def words(self, sentence_idx: int) -> list[str]:
        """Return the words of one sentence in alphabetical order."""
        ids = self.word_ids[self.starts[sentence_idx] :][: self.sizes[sentence_idx]]
        return sorted(self.vocabulary[word_id] for word_id in ids)


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence-level SVM with document-level logistic calibration.

    A sentence's margin is ``bias`` plus its words' kernel values times ``coefficients``. A text's
    log odds are ``offset`` plus its features (see ``signs``) times ``slopes``.
    """

    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float = 0.0
    slopes: tuple[float, float, float] = (1.0, 0.0, 0.0)
    offset: float = 0.0

    def word_weights(self, words: list[str]) -> np.ndarray:
        """Return each word's contribution to the sentence margin."""
        return self.landmarks.weigh(words, self.coefficients)

    def signs(
        self, sentences: SentenceBatch, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and calibration features of texts with at least one sentence.

        The features are the maximum sentence score, log1p of the summed scores and the log of the
        sentence count. ``weights`` has one entry per vocabulary word. A sentence's score rises
        linearly from 0 to 1 as its margin goes from -0.5 to 0.5.
        """
        scores = np.clip(sentences.sums(weights) + self.bias + 0.5, 0, 1)
        starts, sizes = vectors.find_runs(sentences.texts)
        maxima = np.maximum.reduceat(scores, starts)
        totals = np.add.reduceat(scores, starts)
        return sentences.texts[starts], np.column_stack(
            [maxima, np.log1p(totals), np.log(sizes)]
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, based on all its sentences.

    Texts that are null, empty or have no letters score 0. The score depends only on the text, so
    identical texts get the same score.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weight_fn = _cache_word_weights(model.word_weights)
        for texts in batches:
            for rows in vectors.iter_batch_slices(texts):
                sentences = split_sentences(texts[rows])
                scores = np.zeros(len(texts[rows]))
                text_ids, features = model.signs(
                    sentences, weight_fn(sentences.vocabulary)
                )
                scores[text_ids] = sigmoid(features @ model.slopes + model.offset)
                yield pa.array(scores)

    return restore_input_columns(
        nest_input_columns(docs, score(collapse_spaced_letters("text")).alias("score")),
        "score",
    )


def collapse_spaced_letters(column: str) -> Column:
    """Remove the spaces between single characters, so that "w o r d" becomes "word"."""
    return F.regexp_replace(
        null_to_empty(column), r" (?=\S(?!\p{L}))(?<=(?<!\S)\S )", ""
    )


def split_sentences(texts: pa.Array) -> SentenceBatch:
    """Split texts at newlines and after . ! or ?, and normalize words to lowercase letters."""
    texts = pc.replace_substring_regex(texts, rf"\S{{{MAX_WORD_CHARS}}}", r"\0 ")
    tokens = vectors.split_words(pc.replace_substring(texts, "\n", " . "))
    is_end = pc.match_substring_regex(tokens.vocabulary, r"[.!?]$").to_numpy(
        zero_copy_only=False
    )
    letters = pc.replace_substring_regex(
        pc.utf8_lower(tokens.vocabulary), r"[^\pL\pM]+", ""
    )
    encoded = pc.if_else(pc.equal(letters, ""), None, letters).dictionary_encode()

    word_ids = encoded.indices.fill_null(-1).to_numpy()[tokens.ids]
    is_word = word_ids >= 0
    text_ids = vectors.group_indices(tokens.counts)[is_word]
    _, lengths = vectors.find_runs(
        text_ids, vectors.group_offsets(is_end[tokens.ids])[is_word]
    )
    is_start = vectors.positions_in_group(lengths) % SENTENCE_WORDS == 0
    sentence_ids, word_ids = vectors.distinct_pairs(
        np.cumsum(is_start), word_ids[is_word]
    )
    vocabulary = encoded.dictionary.to_pylist()
    return SentenceBatch(
        vocabulary, word_ids, *vectors.find_runs(sentence_ids), text_ids[is_start]
    )


def _cache_word_weights(
    weight_fn: Callable[[list[str]], np.ndarray],
) -> Callable[[list[str]], np.ndarray]:
    cache: dict[str, float] = {}

    def get_weights(words: list[str]) -> np.ndarray:
        if len(cache) > _WORD_CACHE_SIZE:
            cache.clear()
        uncached = [word for word in words if word not in cache]
        cache.update(zip(uncached, weight_fn(uncached).tolist()))
        return np.array([cache[word] for word in words])

    return get_weights
