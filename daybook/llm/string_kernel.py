"""A gap-weighted subsequence kernel between words, and linear models over its Nystroem features.

The kernel follows Lodhi et al., "Text classification using string kernels" (2002). Two words are
similar if they share three-character subsequences, including word boundaries. A subsequence's
weight decays with each skipped character, so an insertion weakens a match without breaking it.
"""

import math
from collections.abc import Callable
from itertools import batched, combinations

import numpy as np

from daybook.llm import vectors

GAP_DECAY = 0.7
MAX_SKIPPED = 3

# The normalised kernel is raised to this power so that weak similarities do not accumulate.
DEGREE = 3

_SLOPE_REGULARIZATION = 0.05
_CODE_BITS = 32
_WORDS_PER_BATCH = 512


class Landmarks:
    """Landmark words for the Nystroem approximation, with an inverted index by subsequence."""

    def __init__(self, words: list[str]) -> None:
        self.words = words
        word_ids, codes, weights = _extract_subsequence_features(words)
        order = np.argsort(codes, kind="stable")
        starts, sizes = vectors.find_runs(codes[order])
        self._codes = codes[order][starts]
        self._starts, self._sizes = starts, sizes
        self._owners = word_ids[order]
        self._weights = weights[order]

    def kernel(self, words: list[str]) -> np.ndarray:
        """Compute the word-by-landmark kernel matrix, with values from 0 to 1."""
        blocks = [
            self._kernel(list(batch)) for batch in batched(words, _WORDS_PER_BATCH)
        ]
        return (
            np.vstack(blocks, dtype=np.float32)
            if blocks
            else np.zeros((0, len(self.words)))
        )

    def weigh(self, words: list[str], coefficients: np.ndarray) -> np.ndarray:
        """Compute ``kernel(words) @ coefficients`` without materialising the full kernel matrix."""
        blocks = (
            self._kernel(list(batch)) for batch in batched(words, _WORDS_PER_BATCH)
        )
        return np.concatenate(
            [np.zeros(0), *(block @ coefficients for block in blocks)]
        )

    def whitening(self) -> np.ndarray:
        """Compute the whitening matrix that maps kernel values to Nystroem features."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(self.words).astype(float)
        )
        is_stable = eigenvalues > 1e-4
        return eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])

    def _kernel(self, words: list[str]) -> np.ndarray:
        word_ids, codes, weights = _extract_subsequence_features(words)
        code_idx = np.searchsorted(self._codes, codes).clip(max=len(self._codes) - 1)
        n_matches = np.where(self._codes[code_idx] == codes, self._sizes[code_idx], 0)
        matches = np.repeat(
            self._starts[code_idx] - vectors.group_offsets(n_matches), n_matches
        )
        matches += np.arange(len(matches))
        flat_idx = (
            np.repeat(word_ids * len(self.words), n_matches) + self._owners[matches]
        )
        products = np.repeat(weights, n_matches) * self._weights[matches]
        cosines = np.bincount(flat_idx, products, len(words) * len(self.words))
        return math.prod([cosines] * DEGREE).reshape(len(words), -1)


def _extract_subsequence_features(
    words: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised sparse vectors as arrays of word index, subsequence hash and weight."""
    code_points, word_ids = vectors.padded_code_points(words)
    char_hashes = vectors.extend_hashes(0, code_points)
    entries = []
    for middle, last in combinations(range(1, MAX_SKIPPED + 3), 2):
        positions = np.flatnonzero(word_ids[:-last] == word_ids[last:])
        hashes = vectors.extend_hashes(
            char_hashes[positions], code_points[positions + middle]
        )
        codes = vectors.extend_hashes(
            hashes, code_points[positions + last]
        ) >> np.uint64(64 - _CODE_BITS)
        features = word_ids[positions] << _CODE_BITS | codes.astype(np.int64)
        entries.append(features * (MAX_SKIPPED + 1) + last - 2)
    features, n_skipped = np.divmod(np.sort(np.concatenate(entries)), MAX_SKIPPED + 1)
    starts, _ = vectors.find_runs(features)
    weights = np.add.reduceat(
        (GAP_DECAY ** np.arange(MAX_SKIPPED + 1))[n_skipped], starts
    )
    word_ids = features[starts] >> _CODE_BITS
    codes = features[starts] & (2**_CODE_BITS - 1)
    return (
        word_ids,
        codes,
        weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
    )


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit an SVM with squared hinge loss using Newton's method and return its weights and bias."""
    design_matrix = np.column_stack([features, np.ones(len(features), features.dtype)])
    labels = np.where(is_positive, 1.0, -1.0)

    def slack(weights: np.ndarray) -> np.ndarray:
        return np.maximum(
            1 - labels * (design_matrix @ weights.astype(design_matrix.dtype)), 0
        )

    def loss(weights: np.ndarray) -> float:
        return weights @ weights + cost * (slack(weights) ** 2).sum()

    def newton_step(weights: np.ndarray) -> np.ndarray:
        is_support = slack(weights) > 0
        support = design_matrix[is_support]
        hessian = np.eye(len(weights)) / cost + support.T @ support
        return (
            np.linalg.solve(
                hessian, labels[is_support].astype(design_matrix.dtype) @ support
            )
            - weights
        )

    *weights, bias = _minimise(loss, newton_step, np.zeros(design_matrix.shape[1]))
    return np.array(weights), float(bias)


def fit_sigmoid(
    features: np.ndarray, is_positive: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the slopes and intercept that map a few features to log odds, using Platt scaling.

    A small L2 penalty keeps the slopes of low-variance features near 0.
    """
    means = features.mean(axis=0)
    design_matrix = np.column_stack([features - means, np.ones(len(features))])
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def loss(weights: np.ndarray) -> float:
        log_loss = np.logaddexp(0, design_matrix @ weights) - targets * (
            design_matrix @ weights
        )
        return log_loss.sum() + _SLOPE_REGULARIZATION * weights @ weights / 2

    def newton_step(weights: np.ndarray) -> np.ndarray:
        probs = sigmoid(design_matrix @ weights)
        hessian = (design_matrix.T * probs * (1 - probs)) @ design_matrix
        hessian += _SLOPE_REGULARIZATION * np.eye(len(weights))
        return np.linalg.solve(
            hessian, (targets - probs) @ design_matrix - _SLOPE_REGULARIZATION * weights
        )

    *slopes, intercept = _minimise(loss, newton_step, np.zeros(design_matrix.shape[1]))
    return np.array(slopes), float(intercept - means @ slopes)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _minimise(loss: Callable, newton_step: Callable, weights: np.ndarray) -> np.ndarray:
    """Run Newton's method with backtracking line search until the loss stops improving."""
    while True:
        step, loss_threshold = newton_step(weights), loss(weights) * (1 - 1e-5)
        trials = (weights + step / 2**n_halvings for n_halvings in range(20))
        next_weights = next(
            (trial for trial in trials if loss(trial) < loss_threshold), None
        )
        if next_weights is None:
            return weights
        weights = next_weights
