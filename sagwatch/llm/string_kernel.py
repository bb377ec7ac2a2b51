"""A word-level support vector machine with a gap-weighted subsequence kernel and Nyström approximation."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sagwatch.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    to_padded_code_points,
)

# Subsequences have three characters and may skip up to MAX_SKIPPED. Each skip multiplies the weight by DECAY.
MAX_SKIPPED = 2
DECAY = 0.7

# The normalised kernel is raised to this power to separate near-identical spellings from loosely similar ones.
DEGREE = 3

_SKIPS = [
    (gap1, gap2)
    for gap1 in range(MAX_SKIPPED + 1)
    for gap2 in range(MAX_SKIPPED + 1 - gap1)
]
_WORDS_PER_BATCH = 512
_MAX_ITERATIONS = 50


class LandmarkKernel:
    """The string kernel of Lodhi et al. (2002), evaluated between input words and a fixed set of landmarks.

    Similarity is based on shared subsequences, so it is robust to inserted or deleted letters. The boundary
    markers at each end of a word count as characters.
    """

    def __init__(self, words: pa.Array):
        self.words = words
        self._subsequences, word_idx, subsequence_idx, weights = _unit_vectors(words)
        order = np.argsort(subsequence_idx, kind="stable")
        self._offsets = sizes_to_offsets(
            np.bincount(subsequence_idx, minlength=len(self._subsequences) + 1)
        )
        self._landmark = word_idx[order]
        self._weight = weights[order]

    def kernel(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the kernel matrix in bounded row batches, using an inverted index of landmark subsequences."""
        for start in range(0, len(words), _WORDS_PER_BATCH):
            batch = words[start : start + _WORDS_PER_BATCH]
            subsequences, word_idx, subsequence_idx, weights = _unit_vectors(batch)
            lookup_idx = (
                pc.index_in(subsequences, self._subsequences)
                .fill_null(len(self._subsequences))
                .to_numpy()
            )
            posting_counts = np.diff(self._offsets)[lookup_idx][subsequence_idx]
            postings = concat_ranges(
                self._offsets[lookup_idx][subsequence_idx], posting_counts
            )
            flat_idx = (
                np.repeat(word_idx * len(self.words), posting_counts)
                + self._landmark[postings]
            )
            products = np.repeat(weights, posting_counts) * self._weight[postings]
            cosines = np.bincount(flat_idx, products, len(batch) * len(self.words))
            # Repeated multiplication is much faster than np.power.
            yield reduce(
                np.multiply,
                [cosines.reshape(len(batch), -1).astype(np.float32)] * DEGREE,
            )


@dataclass(frozen=True)
class WordMachine:
    """A word-level SVM whose decision function is a weighted sum of kernel values against the landmarks."""

    landmarks: LandmarkKernel
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, landmarks: pa.Array, words: pa.Array, signs: np.ndarray, costs: np.ndarray
    ) -> "WordMachine":
        """Minimise the squared hinge loss on Nyström features (Williams and Seeger, 2001) using Newton's method.

        The bias is fixed at the negative margin, so a word dissimilar to every landmark is classified as clean.
        """
        basis, bias = LandmarkKernel(landmarks), -1.0
        eigvals, eigvecs = np.linalg.eigh(
            np.vstack(list(basis.kernel(landmarks))).astype(float)
        )
        whitening = (
            eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])
        ).astype(np.float32)
        features = np.vstack([rows @ whitening for rows in basis.kernel(words)])
        active_set = np.ones(len(words), bool)
        for _ in range(_MAX_ITERATIONS):
            weighted_features = features[active_set].T * costs[active_set].astype(
                np.float32
            )
            hessian = weighted_features @ features[active_set] + np.eye(
                features.shape[1]
            )
            weights = np.linalg.solve(
                hessian, weighted_features @ (signs[active_set] - bias)
            ).astype(np.float32)
            prev_active_set = active_set
            active_set = signs * (features @ weights + bias) < 1
            if (prev_active_set == active_set).all():
                break
        return cls(basis, whitening @ weights, bias)

    def margins(self, words: pa.Array) -> np.ndarray:
        """Return each word's decision value, positive for toxic words. The margin boundaries are at 1 and -1."""
        batch_scores = [
            np.einsum("wl,l->w", rows, self.weights)
            for rows in self.landmarks.kernel(words)
        ]
        return np.concatenate([np.empty(0, np.float32), *batch_scores]) + np.float32(
            self.bias
        )


def _unit_vectors(
    words: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct subsequences and L2-normalised feature vectors in COO form: word, subsequence, weight."""
    code_points, offsets = to_padded_code_points(words)
    code_points = code_points.astype(np.int64)
    char_to_word = np.repeat(np.arange(len(words)), np.diff(offsets))
    remaining_chars = offsets[1:][char_to_word] - np.arange(len(code_points))
    keys, source_words, skip_counts = [], [], []
    for gap1, gap2 in _SKIPS:
        starts = np.flatnonzero(remaining_chars > gap1 + gap2 + 2)
        keys.append(
            code_points[starts] << 42
            | code_points[gap1 + 1 :][starts] << 21
            | code_points[gap1 + gap2 + 2 :][starts]
        )
        source_words.append(char_to_word[starts])
        skip_counts.append(np.full(len(starts), gap1 + gap2))
    encoded = pa.array(np.concatenate(keys)).dictionary_encode()
    # A single sort on the packed key groups all occurrences of each (word, subsequence) pair.
    packed = np.sort(
        (np.concatenate(source_words) << 32 | encoded.indices.to_numpy()) << 4
        | np.concatenate(skip_counts)
    )
    group_starts = run_starts(packed >> 4)
    weights = np.add.reduceat(
        (DECAY ** np.arange(MAX_SKIPPED + 1))[packed & 15], group_starts
    )
    word_idx = packed[group_starts] >> 36
    subsequence_idx = packed[group_starts] >> 4 & 0xFFFFFFFF
    return (
        encoded.dictionary,
        word_idx,
        subsequence_idx,
        weights / np.sqrt(np.bincount(word_idx, weights**2))[word_idx],
    )
