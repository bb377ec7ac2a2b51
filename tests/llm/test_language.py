"""Tests for language identification using synthetic languages."""

import random

import numpy as np
import pyarrow as pa
import pytest

from sagwatch.llm.language import fit_language_filters, identify_language
from tests.llm.texts import EDGE_CASE_ROWS, create_df, generate_text

LABELLED_SCHEMA = "doc_id long, text string, lang string"

# More languages than fit in a one-byte bitmask, all sharing the same alphabet.
SYLLABLES = {
    f"l{n}": " ".join(
        random.Random(n).sample([c + v for c in "bdklmnprstж" for v in "aeioué"], 12)
    )
    for n in range(10)
}


def generate_corpus(seed, docs_per_language, num_words):
    rng = random.Random(seed)
    return [
        (n, generate_text(rng, num_words, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(docs_per_language)
    ]


@pytest.fixture(scope="module")
def filters(spark):
    invalid_rows = [
        (1, None, "l0"),
        (2, "123", "digits"),
        (3, "unlabelled words", None),
    ]
    return fit_language_filters(
        create_df(spark, generate_corpus(1, 10, 200) + invalid_rows, LABELLED_SCHEMA),
        slots=2**18,
    )


def test_identifies_language_of_unseen_texts(spark, filters):
    rows = identify_language(
        create_df(
            spark,
            generate_corpus(2, 20, 12) + generate_corpus(3, 1, 50_000),
            LABELLED_SCHEMA,
        ),
        filters,
    ).collect()
    assert set(filters.languages) == set(SYLLABLES)
    assert all(row.lang_pred == row.lang and 0 < row.score <= 1 for row in rows)


def test_corrects_for_false_positives_in_undersized_filters(spark):
    undersized_filters = fit_language_filters(
        create_df(spark, generate_corpus(1, 10, 200), LABELLED_SCHEMA), slots=2**12
    )
    unknown_language_texts = pa.array(
        [
            generate_text(
                random.Random(4), 3000, " ".join(map(chr, range(0x4E00, 0x5000)))
            )
        ]
    )
    assert (
        min(undersized_filters.false_positive_rates) > 0.07
        and np.max(list(undersized_filters.shares(unknown_language_texts))) < 0.02
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, filters):
    rows = [(*row, "old") for row in [*EDGE_CASE_ROWS, (1, "ᚠᚢᚦ")]]
    predictions = identify_language(
        create_df(spark, rows, "doc_id long, text string, score string"), filters
    ).collect()
    by_text = {row.text: (row.lang_pred, row.score) for row in predictions}
    assert len(predictions) == len(rows) and by_text["ᚠᚢᚦ"] == (
        filters.languages[0],
        0.0,
    )
    undetermined = {text for text, result in by_text.items() if result == ("und", 0.0)}
    assert undetermined == {None, "", " \t\r\n ", "12345 !!! ???"}


def test_handles_empty_inputs(spark, filters):
    assert identify_language(create_df(spark, []), filters).collect() == []
    untrained = fit_language_filters(create_df(spark, [], LABELLED_SCHEMA))
    assert identify_language(create_df(spark, [(1, "words")]), untrained).first()[
        2:
    ] == ("und", 0.0)
