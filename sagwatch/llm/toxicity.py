"""Toxicity scoring with a subsequence string-kernel support vector machine (SVM).

A sentence's toxicity is that of its most toxic word, so the SVM uses multiple-instance learning with sentences as
bags of words (Andrews, Tsochantaridis and Hofmann, 2002): every word in a clean sentence is negative, and one word
in a toxic sentence, the witness, is positive. A text's score is a logistic function of its highest margins and
its length, so an insult counts regardless of its position in a long text.
"""

import pickle
import random
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sagwatch.llm.batches import (
    WordCache,
    Words,
    release_memory,
    segment_sums,
    make_text_udf,
)
from sagwatch.llm.corpus import sanitized_text
from sagwatch.llm.logistic import fit_logistic, sigmoid
from sagwatch.llm.string_kernel import WordMachine
from sagwatch.session import make_package_importable
from sagwatch.sources.scratch import staged

# Longer runs without whitespace are split into several words to bound the kernel's memory use.
MAX_WORD_LENGTH = 64

# Number of top word margins per text used as scoring features.
TOP_MARGINS = 3

# Prior weights for the top margins, log length and intercept. Under the prior, only the highest margin counts.
_PRIOR_SCORE_WEIGHTS = np.array([4.0, *[0.0] * (TOP_MARGINS - 1), 0.0, 0.0])

# Hard negative mining: the number of training rounds, and the maximum number of clean words added per round.
_REFITS = 4
_MAX_HARD_NEGATIVES = 1500

# Sample weight of an augmented spelling relative to an observed toxic word.
_AUGMENTED_COST = 0.1

# A word can appear in this many toxic texts and no clean ones purely by chance.
_CHANCE_THRESHOLD = 5

_SENTENCE_END = r"[.!?]\s+|\n"
_SPACE_BETWEEN_LETTERS = r" (?=\pL(?!\pL))(?<=(?<!\pL)\pL )"


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM (``machine``, None if no toxic text was seen) and the weights that map margins to a score."""

    machine: WordMachine | None
    score_weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        words = _words(texts)
        if self.machine is None:
            return pa.array(np.zeros(len(texts)))
        scores = sigmoid(
            _build_score_features(words, self._memo(words.distinct).to_numpy())
            @ self.score_weights
        )
        return pa.array(np.where(np.diff(words.offsets) > 0, scores, 0.0))

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._margins)

    def _margins(self, words: pa.Array) -> pa.Array:
        return pa.array(self.machine.margins(words))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_texts: int = 8_000,
    sample_bytes: int = 12 * 2**20,
    n_landmarks: int = 512,
    cost: float = 4.0,
) -> ToxicityModel:
    """Train on the sentences or longer texts in ``docs`` labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Each class is sampled by hash, up to ``sample_texts`` distinct texts and ``sample_bytes`` in total. Null labels
    are ignored, and conflicting labels resolve to toxic. The kernel is approximated with up to ``n_landmarks``
    words, and ``cost`` trades training error against margin width. With no toxic texts, all scores are 0.
    """
    texts_df = docs.select("doc_id", F.xxhash64("text").alias("hash"), "text").filter(
        F.length("text") > 0
    )
    valid_labels_df = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    sizes_df = texts_df.select(
        "doc_id", "hash", F.octet_length("text").alias("bytes")
    ).filter(F.col("bytes") <= sample_bytes)
    labelled_df = staged(
        sizes_df.join(valid_labels_df, "doc_id")
        .groupBy("hash", "bytes")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_rows = []
    for label in (0, 1):
        rows = (
            labelled_df.filter(F.col("toxic") == label)
            .orderBy("hash")
            .limit(sample_texts)
            .collect()
        )
        cumulative_bytes = accumulate(row.bytes for row in rows)
        sampled_rows += [
            {"hash": row.hash, "toxic": label}
            for row, total in zip(rows, cumulative_bytes)
            if total <= sample_bytes
        ]
    sample_keys = pa.Table.from_pylist(
        sampled_rows, pa.schema({"hash": pa.int64(), "toxic": pa.int32()})
    )
    sample_df = texts_df.join(
        F.broadcast(docs.sparkSession.createDataFrame(sample_keys)), "hash"
    ).dropDuplicates(["hash"])

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered_batches := list(batches):
            rows = pa.concat_batches(buffered_batches)
            buffered_batches.clear()
            model = fit_sample(
                rows["text"], rows["toxic"].to_numpy() == 1, n_landmarks, cost
            )
            release_memory()
            yield pa.record_batch([[pickle.dumps(model)]], ["model"])

    # Train on the bounded sample in a single task, so only the small model is collected to the driver.
    make_package_importable(docs.sparkSession)
    training_df = (
        sample_df.select("hash", "toxic", _collapse_spaced_letters().alias("text"))
        .repartition(1)
        .sortWithinPartitions("hash")
    )
    model_rows = training_df.mapInArrow(fit_partition, "model binary").collect()
    return (
        pickle.loads(model_rows[0].model)
        if model_rows
        else ToxicityModel(None, _PRIOR_SCORE_WEIGHTS)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 based only on the full ``text``; 0.5 or higher is toxic. No shuffle is needed.

    Case and non-letter characters within words are ignored, and consecutive single letters are joined into one
    word, so insults obfuscated with dots or spaces are still detected. Null text or text without letters scores 0.
    """
    return docs.withColumn(
        "score",
        make_text_udf(docs.sparkSession, model.scores, "double")(
            _collapse_spaced_letters()
        ),
    )


def fit_sample(
    texts: pa.Array, is_toxic: np.ndarray, n_landmarks: int, cost: float
) -> ToxicityModel:
    """Fit the model to labelled texts in memory."""
    sentences, sentence_offsets = _split_sentences(texts)
    release_memory()
    doc_words = sentences._replace(offsets=sentences.offsets[sentence_offsets])
    toxic_counts, clean_counts = (
        _document_frequencies(doc_words, text_mask)
        for text_mask in (is_toxic, ~is_toxic)
    )
    if not toxic_counts.any():
        return ToxicityModel(None, _PRIOR_SCORE_WEIGHTS)

    # Attribute each toxic text's label to the sentences containing the most discriminative words.
    word_scores = toxic_counts / (
        1 + 4 * clean_counts * is_toxic.sum() / max((~is_toxic).sum(), 1)
    )
    keywords = np.unique(
        doc_words.codes[_argmax_per_text(doc_words, word_scores, is_toxic)]
    )
    keywords = np.union1d(
        keywords,
        np.flatnonzero(
            word_scores > max(np.median(word_scores[keywords]), _CHANCE_THRESHOLD)
        ),
    )
    has_keyword = (
        segment_sums(np.isin(doc_words.codes, keywords), sentences.offsets) > 0
    )
    is_toxic_sentence = has_keyword & np.repeat(is_toxic, np.diff(sentence_offsets))
    witness_codes = doc_words.codes[
        _argmax_per_text(sentences, word_scores, is_toxic_sentence)
    ]

    classifier = _fit_word_classifier(
        doc_words.distinct, witness_codes, clean_counts, n_landmarks, cost
    )
    features = _build_score_features(doc_words, classifier.margins(doc_words.distinct))
    return ToxicityModel(
        classifier,
        fit_logistic(
            features, is_toxic, np.ones(len(is_toxic)), _PRIOR_SCORE_WEIGHTS, pull=2.0
        ),
    )


def _fit_word_classifier(
    vocabulary: pa.Array,
    witness_codes: np.ndarray,
    clean_counts: np.ndarray,
    n_landmarks: int,
    cost: float,
) -> WordMachine:
    """Train the SVM on witness words and their augmented spellings, mining hard negatives from the clean words."""
    positives, positive_counts = np.unique(witness_codes, return_counts=True)
    top_positives = positives[_top_k_indices(positive_counts, n_landmarks // 2)]
    candidates = np.flatnonzero(clean_counts)
    augmented = _augment_with_insertions(vocabulary.take(witness_codes).to_pylist())
    augmented = augmented.filter(pc.invert(pc.is_in(augmented, vocabulary)))
    hard_negatives = candidates[
        _top_k_indices(clean_counts[candidates], _MAX_HARD_NEGATIVES)
    ]
    for _ in range(_REFITS):
        classifier = WordMachine.fit(
            vocabulary.take(
                np.unique(np.concatenate([top_positives, hard_negatives])[:n_landmarks])
            ),
            pa.concat_arrays(
                [
                    augmented,
                    vocabulary.take(np.concatenate([positives, hard_negatives])),
                ]
            ),
            signs=np.repeat(
                [1.0, -1.0], [len(augmented) + len(positives), len(hard_negatives)]
            ),
            costs=cost
            * np.concatenate(
                [
                    np.full(len(augmented), _AUGMENTED_COST),
                    np.sqrt(positive_counts),
                    np.sqrt(clean_counts[hard_negatives]),
                ]
            ),
        )
        margins = classifier.margins(vocabulary.take(candidates))
        candidates = candidates[
            _top_k_indices(margins, max(len(candidates) // 4, 4 * _MAX_HARD_NEGATIVES))
        ]
        hard_negatives = np.concatenate(
            [
                candidates[:_MAX_HARD_NEGATIVES],
                np.setdiff1d(hard_negatives, candidates[:_MAX_HARD_NEGATIVES]),
            ]
        )
    return classifier


def _augment_with_insertions(words: list[str]) -> pa.Array:
    """Sample words and duplicate or insert one letter in each. A fixed seed keeps the result deterministic."""
    rng, augmented = random.Random(0), set()
    for word in rng.choices(words, k=_MAX_HARD_NEGATIVES):
        position = rng.randint(1, max(len(word) - 1, 1))
        augmented.add(
            word[:position]
            + rng.choice([word[position - 1], rng.choice(string.ascii_lowercase)])
            + word[position:]
        )
    return pa.array(sorted(augmented))


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    return np.argsort(-values, kind="stable")[:k]


def _collapse_spaced_letters() -> Column:
    return F.regexp_replace(sanitized_text(), _SPACE_BETWEEN_LETTERS, "")


def _words(texts: pa.Array) -> Words:
    words = Words.of(texts)
    if pc.any(pc.greater(pc.binary_length(words.distinct), MAX_WORD_LENGTH)).as_py():
        words = Words.of(
            pc.replace_substring_regex(
                texts, rf"([^\t-\r ]{{{MAX_WORD_LENGTH}}})", r"\1 "
            )
        )
    return words.letters_only()


def _split_sentences(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the words of each sentence and the offset of each text's first sentence."""
    sentences = pc.split_pattern_regex(texts.cast(pa.string()), _SENTENCE_END)
    return _words(sentences.flatten()), sentences.offsets.to_numpy()


def _document_frequencies(words: Words, text_mask: np.ndarray) -> np.ndarray:
    counts = np.zeros(len(words.distinct), np.int64)
    for start, end in zip(words.offsets[:-1][text_mask], words.offsets[1:][text_mask]):
        counts[np.unique(words.codes[start:end])] += 1
    return counts


def _argmax_per_text(
    words: Words, word_scores: np.ndarray, text_mask: np.ndarray
) -> np.ndarray:
    """Return the position of the highest-scoring word in each non-empty text selected by ``text_mask``."""
    spans = zip(words.offsets[:-1][text_mask], words.offsets[1:][text_mask])
    return np.array(
        [
            start + word_scores[words.codes[start:end]].argmax()
            for start, end in spans
            if start < end
        ],
        np.int64,
    )


def _build_score_features(words: Words, margins: np.ndarray) -> np.ndarray:
    """Build per-text features: the top margin, the next margins' excess over -0.7, log length, and an intercept."""
    positions = np.flatnonzero((margins > -0.7)[words.codes])
    text_idx = np.searchsorted(words.offsets, positions, "right") - 1
    clipped_margins = margins[words.codes[positions]].clip(max=1)
    clipped_margins = clipped_margins[np.lexsort([-clipped_margins, text_idx])]
    rank = np.arange(len(text_idx)) - np.searchsorted(text_idx, text_idx)
    top_margins = np.full((len(words.offsets) - 1, TOP_MARGINS), -0.7)
    top_margins[text_idx[rank < TOP_MARGINS], rank[rank < TOP_MARGINS]] = (
        clipped_margins[rank < TOP_MARGINS]
    )
    top_margins[:, 1:] += 0.7
    return np.column_stack(
        [top_margins, np.log1p(np.diff(words.offsets) / 100), np.ones(len(top_margins))]
    )
