"""Tests for fingerprints, checked against the exact Jaccard similarity of shingle sets."""

import random

import numpy as np
import pytest

from sagwatch.llm.fingerprints import Fingerprinter, as_hex
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_df,
    generate_text,
    uses_python_udf,
    create_df_with_extra_columns,
)


def jaccard(*texts):
    left, right = (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in map(str.split, texts)
    )
    return len(left & right) / len(left | right)


@pytest.mark.parametrize(
    "prints, spread", [(Fingerprinter(), 0.04), (Fingerprinter(bins=512, bits=1), 0.06)]
)
def test_estimates_are_unbiased_for_sparse_and_full_bins(spark, prints, spread):
    rng, pairs = random.Random(3), []
    for num_words in (7, 40, 1500):
        for _ in range(80):
            text = generate_text(rng, num_words)
            prefix_length = rng.randint(0, num_words)
            pairs.append(
                (
                    text,
                    " ".join(
                        [
                            *text.split()[:prefix_length],
                            *generate_text(rng, num_words - prefix_length).split(),
                        ]
                    ),
                )
            )
    fingerprint_pairs = create_df(spark, pairs, "a string, b string").select(
        prints.of("a").alias("a"), prints.of("b").alias("b")
    )
    estimates = np.array(
        [
            row[0]
            for row in fingerprint_pairs.select(prints.likeness("a", "b")).collect()
        ]
    )
    errors = (estimates - [jaccard(*pair) for pair in pairs]).reshape(3, -1)
    assert 0 <= estimates.min() and estimates.max() <= 1
    assert (
        np.abs(errors.mean(axis=1)).max() < 0.02 and errors.std(axis=1).max() < spread
    )


def test_fingerprint_depends_only_on_normalized_words(spark):
    long_text = generate_text(random.Random(1), 100_000)
    rows = [
        *EDGE_CASE_ROWS,
        (1, "One  id with\ntwo TEXTS"),
        (2, long_text),
        (3, long_text),
        (4, long_text[: len(long_text) // 2]),
    ]
    result = Fingerprinter().apply(create_df(spark, rows))
    fingerprints = dict(
        result.select("text", as_hex("fingerprint")).distinct().collect()
    )
    assert result.count() == len(rows) and {
        len(value) for value in fingerprints.values()
    } == {256}
    assert (
        fingerprints[None] == fingerprints[""] == fingerprints[" \t\r\n "]
        and fingerprints["one id with two texts"]
        == fingerprints["One  id with\ntwo TEXTS"]
    )
    assert len(set(fingerprints.values())) == len(
        fingerprints
    ) - 3 and not uses_python_udf(result)


def test_handles_empty_input_column_name_collisions_and_invalid_bins(spark):
    assert Fingerprinter().apply(create_df(spark, [])).collect() == []
    docs = create_df_with_extra_columns(spark, [(1, "a")], "words", "i", "fingerprint")
    expected_fingerprint = (
        Fingerprinter().apply(docs.select("text")).first().fingerprint
    )
    assert Fingerprinter().apply(docs).first()[2:] == (
        "words",
        "i",
        expected_fingerprint,
    )
    with pytest.raises(ValueError):
        Fingerprinter(bins=100)
