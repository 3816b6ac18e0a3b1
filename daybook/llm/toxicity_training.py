"""Train the sentence-level toxicity model from document-level labels.

All sentences in a clean document are clean, but only some in a toxic document are toxic. Training
therefore starts by selecting *cue words*, whose stems are significantly more frequent in toxic
documents. Sentences from toxic documents that contain a cue word are labelled toxic. Clean
sentences come from a few passes of hard negative mining, each adding those that the current model
scores highest. Finally, calibration on the document labels determines how sentence scores combine
into a document score. A single-sentence text is treated as just that sentence.
"""

import math
import random
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import batched, cycle, islice
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from daybook.llm import vectors
from daybook.llm.string_kernel import Landmarks, fit_sigmoid, fit_svm
from daybook.llm.toxicity import ToxicityModel, collapse_spaced_letters, split_sentences
from daybook.operators.joins import join_small
from daybook.sources.scratch import stage, staging_scope

Sentence = tuple[str, ...]

# A stem is a prefix of one of these lengths, or the whole word. A cue word's stem must be at least
# MIN_LIFT times as frequent in toxic text as in clean text.
STEM_LENGTHS = (4, 5, 6, 7, 8)
MIN_LIFT = 10

_NUM_MINHASHES = 3
_COMMON_WORDS = 20_000
_AUGMENTATIONS_PER_CUE = 16
_DOCUMENTS_PER_TASK = 1_500
_SENTENCES_PER_BATCH = 4_000


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits and hyperparameters for training.

    Up to ``documents_per_class`` documents are sampled from each class by a hash of their ids.
    Their texts stay on the executors. The SVM is fitted on the driver, and the same limit caps the
    toxic sentences collected and the clean sentences added per pass. Up to half of the
    ``landmarks`` are cue words, and the rest are similar clean words.
    """

    documents_per_class: int = 4_000
    landmarks: int = 384
    passes: int = 3
    cost: float = 10.0


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Null ids and labels are ignored, and conflicting labels resolve to toxic. Identical texts are
    deduplicated, and if an id has several texts, the first in sort order is used. If no word
    separates the classes, as with no labels or only one class, the model scores everything 0.
    """
    with staging_scope(docs.sparkSession):
        sample = _sample_per_class(docs, labels, config.documents_per_class)
        doc_freqs = _compute_document_frequencies(sample)
        cues = _select_cue_words(doc_freqs, config.landmarks // 2)
        if not cues:
            return ToxicityModel(Landmarks(["none"]), np.zeros(1), offset=-np.inf)
        common_words = (
            doc_freqs.where("n_clean > 0")
            .orderBy(F.desc("n_clean"), "word")
            .take(_COMMON_WORDS)
        )
        hard_negatives = _find_hard_negatives(
            cues, common_words, config.landmarks - len(cues)
        )
        return _calibrate(
            _fit_model(sample, cues, Landmarks(cues + hard_negatives), config), sample
        )


def _sample_per_class(
    docs: DataFrame, labels: DataFrame, docs_per_class: int
) -> DataFrame:
    doc_labels = (
        labels.select("doc_id", F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    toxic, clean = (
        doc_labels.where(condition)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(docs_per_class)
        for condition in ("toxic", "NOT toxic")
    )
    return stage(
        join_small(docs.select("doc_id", "text"), stage(toxic.union(clean)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .groupBy(collapse_spaced_letters("text").alias("text"))
        .agg(F.max("toxic").alias("toxic"))
        .repartition(math.ceil(2 * docs_per_class / _DOCUMENTS_PER_TASK))
    )


def _compute_document_frequencies(sample: DataFrame) -> DataFrame:
    """Count the toxic and clean documents that contain each word.

    Near-duplicates, detected by a shared MinHash band, count once. Otherwise every rare word in a
    heavily duplicated toxic document would qualify as a cue word.
    """
    schema = "toxic boolean, words array<string>, marks array<long>"
    word_sets = sample.mapInArrow(_extract_word_sets, schema)
    for band in range(_NUM_MINHASHES):
        grouped = word_sets.groupBy("toxic", F.col("marks")[band])
        word_sets = grouped.agg(
            F.expr("min(struct(marks, toxic, words)) AS one")
        ).select("one.*")
    return stage(
        word_sets.select("toxic", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            F.count_if("toxic").alias("n_toxic"),
            F.expr("count_if(NOT toxic) AS n_clean"),
        )
    )


def _extract_word_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in vectors.rebatch(batches):
        sentences = split_sentences(batch["text"])
        text_ids, word_ids = vectors.distinct_pairs(
            np.repeat(sentences.texts, sentences.sizes), sentences.word_ids
        )
        starts, sizes = vectors.find_runs(text_ids)
        words = vectors.TokenizedTexts(
            pa.array(sentences.vocabulary, pa.string()), word_ids, sizes
        )
        hashes, offsets = words.hashes(), pa.array([*starts, len(word_ids)], pa.int32())
        # Each band combines four MinHashes, since same-language texts can share one by chance.
        seeds = np.arange(4 * _NUM_MINHASHES).reshape(_NUM_MINHASHES, -1)
        band_hashes = [
            sum(
                np.minimum.reduceat(vectors.extend_hashes(seed, hashes), starts)
                for seed in band_seeds
            )
            for band_seeds in seeds
        ]
        signatures = list(np.column_stack(band_hashes).view(np.int64))
        yield pa.record_batch(
            {
                "toxic": batch["toxic"].take(text_ids[starts]),
                "words": pa.ListArray.from_arrays(
                    offsets, words.vocabulary.take(word_ids)
                ),
                "marks": pa.array(signatures, pa.list_(pa.int64())),
            }
        )


def _select_cue_words(doc_freqs: DataFrame, limit: int) -> list[str]:
    """Return the most frequent words whose stem passes a likelihood ratio test for toxicity.

    To correct for multiple comparisons, the threshold is the highest score expected by chance for
    this many stems. It is capped at half the highest observed score to allow for small label sets.
    """
    total_toxic, total_clean = doc_freqs.agg(F.sum("n_toxic"), F.sum("n_clean")).first()
    if not total_toxic or not total_clean:
        return []
    prefixes = (F.substring("word", 1, length) for length in STEM_LENGTHS)
    word_stems = F.array_distinct(F.array(F.concat("word", F.lit(" ")), *prefixes))
    stemmed = doc_freqs.withColumn("stem", F.explode(word_stems))
    log_likelihood_ratio = " + ".join(
        f"{column} * ln(greatest({column}, 1) / (n_toxic + n_clean) / {prior}D)"
        for column, total in (("n_toxic", total_toxic), ("n_clean", total_clean))
        for prior in [total / (total_toxic + total_clean)]
    )
    meets_min_lift = (
        F.col("n_toxic") / total_toxic >= MIN_LIFT * F.col("n_clean") / total_clean
    )
    stems = stage(
        stemmed.groupBy("stem")
        .agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean"))
        .select(
            "stem",
            F.when(meets_min_lift, F.expr(log_likelihood_ratio)).alias("surprise"),
        )
    )
    (threshold,) = stems.selectExpr("least(ln(count(*)), max(surprise) / 2)").first()
    cues = join_small(
        stemmed, stage(stems.where(F.col("surprise") >= threshold)), "stem", "semi"
    )
    ranked = (
        cues.where("n_toxic > 0")
        .drop("stem")
        .distinct()
        .orderBy(F.desc("n_toxic"), "word")
    )
    return [row.word for row in ranked.take(limit)]


def _find_hard_negatives(
    cues: list[str], common_words: list[Row], limit: int
) -> list[str]:
    """Return the clean words most easily mistaken for cues, ranked by similarity and frequency."""
    candidates = [row for row in common_words if row.word not in cues]
    similarity = Landmarks(cues).kernel([row.word for row in candidates]).max(axis=1)
    scores = similarity * np.log1p([row.n_clean for row in candidates])
    return [candidates[i].word for i in np.argsort(-scores, kind="stable")[:limit]]


def _fit_model(
    sample: DataFrame, cues: list[str], landmarks: Landmarks, config: TrainingConfig
) -> ToxicityModel:
    def weight_fn(words: list[str]) -> np.ndarray:
        return np.fromiter(map(set(cues).__contains__, words), float, len(words))

    candidates = _select_top_scoring_sentences(
        sample.where("toxic"), weight_fn, config.documents_per_class
    )
    toxic = sorted(
        sentence for sentence in candidates if not set(cues).isdisjoint(sentence)
    )
    toxic += _augment_with_typos(toxic, cues)
    clean: set[Sentence] = set()
    whitening = landmarks.whitening().astype(np.float32)
    for _ in range(config.passes):
        clean |= _select_top_scoring_sentences(
            sample.where("NOT toxic"), weight_fn, config.documents_per_class
        )
        features = (
            _compute_sentence_kernels([*toxic, *sorted(clean)], landmarks) @ whitening
        )
        weights, bias = fit_svm(
            features, np.arange(len(features)) < len(toxic), config.cost
        )
        model = ToxicityModel(landmarks, whitening @ weights, bias)
        weight_fn = model.word_weights
    return model


def _select_top_scoring_sentences(
    sample: DataFrame, weight_fn: Callable[[list[str]], np.ndarray], limit: int
) -> set[Sentence]:
    """Collect each document's top-scoring sentences, splitting ``limit`` evenly among documents."""
    limit_per_doc = limit // sample.count()

    def select_sentences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in vectors.rebatch(batches):
            sentences = split_sentences(batch["text"])
            order = np.lexsort(
                [-sentences.sums(weight_fn(sentences.vocabulary)), sentences.texts]
            )
            top_indices = order[
                vectors.positions_in_group(vectors.find_runs(sentences.texts)[1])
                < limit_per_doc
            ]
            words = pa.array(map(sentences.words, top_indices), pa.list_(pa.string()))
            yield pa.record_batch({"words": words})

    return {
        tuple(row.words)
        for row in sample.mapInArrow(select_sentences, "words array<string>").collect()
    }


def _calibrate(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in vectors.rebatch(batches):
            sentences = split_sentences(batch["text"])
            text_ids, features = model.signs(
                sentences, model.word_weights(sentences.vocabulary)
            )
            feature_array = pa.array(list(features), pa.list_(pa.float64()))
            yield pa.record_batch(
                {"signs": feature_array, "toxic": batch["toxic"].take(text_ids)}
            )

    feature_rows = sample.mapInArrow(
        extract_features, "signs array<double>, toxic boolean"
    ).collect()
    slopes, offset = fit_sigmoid(*map(np.array, zip(*sorted(feature_rows))))
    return replace(model, slopes=tuple(slopes), offset=offset)


def _augment_with_typos(sentences: list[Sentence], cues: list[str]) -> list[Sentence]:
    """Copy toxic sentences with a random letter inserted into a cue, for robustness to typos."""
    rng, augmented = random.Random(0), []
    for cue in cues:
        matches = (sentence for sentence in sentences if cue in sentence)
        for pos, sentence in zip(
            cycle(range(1, len(cue))), islice(matches, _AUGMENTATIONS_PER_CUE)
        ):
            misspelled = cue[:pos] + rng.choice(ascii_lowercase) + cue[pos:]
            augmented.append(
                tuple(misspelled if word == cue else word for word in sentence)
            )
    return augmented


def _compute_sentence_kernels(
    sentences: list[Sentence], landmarks: Landmarks
) -> np.ndarray:
    """Compute the kernel matrix between sentences and landmarks."""
    rows = []
    for batch in batched(sentences, _SENTENCES_PER_BATCH):
        words = pa.array(
            [word for sentence in batch for word in sentence]
        ).dictionary_encode()
        kernel = landmarks.kernel(words.dictionary.to_pylist())
        ends = np.cumsum([len(sentence) for sentence in batch])
        rows += [
            kernel[ids].sum(axis=0)
            for ids in np.split(words.indices.to_numpy(), ends[:-1])
        ]
    return np.array(rows)
