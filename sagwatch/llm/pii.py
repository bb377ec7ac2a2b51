"""Weakly supervised PII detection and redaction in native Spark, with no labelled examples.

Regex, gazetteer and context labelers vote on candidate spans. Expectation-maximisation estimates each labeler's
reliability from their agreement across the corpus (Dawid and Skene, 1979; Ratner et al., 2016), and the
resulting probabilistic labels train the span classifier. Both steps need only the count of each pattern of votes
and traits, and the number of patterns is independent of corpus size.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sagwatch.llm.corpus import bind
from sagwatch.llm.logistic import fit_logistic, sigmoid
from sagwatch.llm.pii_labelers import (
    KINDS,
    LABELERS,
    TRAITS,
    candidates_sql,
    prefix_scan_sql,
)

# Each labeler has a prior of 85% accuracy over 20 pseudo-votes, and its estimate is clipped to stay above chance.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.85, 20
_RELIABILITY_RANGE = (0.55, 0.99)
_MAX_ITERATIONS = 500
_TEXT = "coalesce(text, '')"


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic model of a candidate's votes, traits and kind, with the labelers' estimated ``reliabilities``."""

    reliabilities: dict[str, float]
    weights: dict[str, float]
    intercept: float

    def log_odds(self, candidate: str) -> str:
        """Return SQL for the log-odds that a candidate is PII."""
        terms = [
            f"{self.weights[name]!r}D * {candidate}.{field}[{index}]"
            for field, names in (("votes", LABELERS), ("traits", TRAITS))
            for index, name in enumerate(names)
        ]
        kind_cases = " ".join(
            f"WHEN '{kind}' THEN {self.weights[kind]!r}D" for kind in KINDS
        )
        return " + ".join(
            [f"{self.intercept!r}D", f"CASE {candidate}.kind {kind_cases} END", *terms]
        )


def fit_span_classifier(docs: DataFrame, prior: float = 0.3) -> SpanClassifier:
    """Fit a classifier on all candidates in ``docs``. ``prior`` is the probability that one with no votes is PII.

    If the corpus has no candidates, the classifier weights all labelers equally.
    """
    candidates = docs.selectExpr(f"inline_outer({candidates_sql(_TEXT)})").dropna(
        subset="kind"
    )
    patterns = sorted(candidates.groupBy("kind", "votes", "traits").count().collect())
    feature_names = [*LABELERS, *TRAITS, *KINDS]
    rows = [
        [*votes, *traits, *(kind == category for category in KINDS), 1]
        for kind, votes, traits, _ in patterns
    ]
    features = np.array(rows, float).reshape(-1, len(feature_names) + 1)
    counts = np.array([pattern["count"] for pattern in patterns], float)

    reliabilities = estimate_reliabilities(features[:, : len(LABELERS)], counts, prior)
    label_model_weights = np.concatenate(
        [
            _log_odds(reliabilities),
            np.zeros(len(TRAITS) + len(KINDS)),
            [_log_odds(prior)],
        ]
    )
    soft_labels = sigmoid(features @ label_model_weights)
    # Augment the patterns by masking one labeler at a time, so the trait and kind weights learn to compensate for it.
    augmented = [
        features,
        *(
            features * (np.arange(features.shape[1]) != masked_index)
            for masked_index in range(len(LABELERS))
        ),
    ]
    sample_weights = (
        np.concatenate([counts, np.tile(counts / len(LABELERS), len(LABELERS))]) / 2
    )
    weights = fit_logistic(
        np.vstack(augmented),
        np.tile(soft_labels, len(augmented)),
        sample_weights,
        label_model_weights,
        pull=5.0,
    ).tolist()
    return SpanClassifier(
        dict(zip(LABELERS, reliabilities.tolist())),
        dict(zip(feature_names, weights)),
        weights[-1],
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, prior: float
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, from the vote patterns and their counts."""
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_MAX_ITERATIONS):
        posterior = sigmoid(_log_odds(prior) + votes @ _log_odds(reliabilities))
        expected_correct = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        estimate = (expected_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = estimate.clip(*_RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < 1e-9:
            break
    return reliabilities


def detect_pii(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add ``spans`` and ``redacted``, the text with each span replaced by ``[KIND]``. Requires no shuffle.

    A span has ``start`` and exclusive ``end`` offsets in code points, a ``kind``, the classifier's ``score``
    and a ``base`` flag. Base spans are e-mail addresses, IPv4 addresses, card numbers that pass the Luhn check
    and international phone numbers. They are always included and may overlap. Any other span is included if the
    classifier accepts it and no other span contains it. Spans are sorted by start. A null or empty text has no
    spans and is copied to ``redacted`` unchanged.
    """
    scored = f"""transform({candidates_sql(_TEXT)}, c -> struct(
        c.start, c.end, c.kind, c.base, 1 / (1 + exp(-({classifier.log_odds("c")}))) AS score))"""
    span_comparator = "coalesce(nullif(a.start - b.start, 0), nullif(b.end - a.end, 0), int(b.base) - int(a.base))"
    accepted = f"array_sort(filter({scored}, c -> c.base OR c.score >= 0.5), (a, b) -> {span_comparator})"
    outermost = _bind_running_max_end(
        "sorted", "filter(sorted, (c, i) -> c.base OR c.end > reach[i])"
    )
    return docs.withColumn(
        "spans", F.expr(bind(accepted, "sorted", outermost))
    ).withColumn("redacted", _redact_text())


def _bind_running_max_end(spans: str, body: str) -> str:
    """Bind ``reach`` in ``body``, where ``reach[i]`` is the maximum end offset of the spans before index ``i``."""
    running_max_end = bind(
        f"concat(array(0), {spans}.end)",
        "ends",
        prefix_scan_sql("ends", "greatest({}, {})"),
    )
    return bind(running_max_end, "reach", body)


def _redact_text() -> Column:
    """Build the redacted text, merging overlapping spans into one placeholder.

    Uses array slices because, unlike substrings, their cost depends only on their own length.
    """

    def slice_sql(start: str, end: str) -> str:
        return f"array_join(slice(chars, {start} + 1, {end} - {start}), '')"

    segment = f"if(c.start < reach[i], '', concat({slice_sql('reach[i]', 'c.start')}, '[', upper(c.kind), ']'))"
    tail = slice_sql("reach[size(spans)]", "size(chars)")
    redacted = _bind_running_max_end(
        "spans",
        f"concat(array_join(transform(spans, (c, i) -> {segment}), ''), {tail})",
    )
    return F.when(F.size("spans") == 0, F.col("text")).otherwise(
        F.expr(bind("split(text, '')", "chars", redacted))
    )


def _log_odds(probability: float | np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))
