"""Test toxicity classification. All sentences and insults are synthetic test data."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from sagwatch.llm.string_kernel import DECAY, DEGREE, MAX_SKIPPED, LandmarkKernel
from sagwatch.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.texts import EDGE_CASE_ROWS, create_df, generate_text

INSULTS = ("dimwit", "blockhead", "scoundrel", "nincompoop")
SENTENCE_SCHEMA = "doc_id long, text string, toxic int"


def generate_sentence(rng, insult=""):
    return f"{generate_text(rng, rng.randint(2, 12))} {insult} {generate_text(rng, rng.randint(2, 12))}."


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_sentence(rng, rng.choice(INSULTS) * (n % 4 == 0)), int(n % 4 == 0))
        for n in range(600)
    ]
    return create_df(
        spark,
        [*rows, rows[0], (700, None, 1), (701, "dimwit", None), (None, "bako", 1)],
        SENTENCE_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(labelled, labelled)


def scores(spark, model, texts):
    return [
        row.score
        for row in score_toxicity(create_df(spark, enumerate(texts)), model).collect()
    ]


def test_subsequence_kernel_matches_brute_force():
    def extract_features(word):
        padded, weights = f" {word} ", Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            if k - i - 2 <= MAX_SKIPPED:
                weights[padded[i], padded[j], padded[k]] += DECAY ** (k - i - 2)
        norm = np.linalg.norm(list(weights.values()))
        return Counter({key: weight / norm for key, weight in weights.items()})

    words = ["a", "banana", "bananas", "ßé漢", "aaaaaaa", "other"]
    landmarks = ["banana", "aaa", "ßéx漢"]
    cosines = np.array(
        [
            [
                sum(w * extract_features(b)[k] for k, w in extract_features(a).items())
                for b in landmarks
            ]
            for a in words
        ]
    )
    assert next(
        LandmarkKernel(pa.array(landmarks)).kernel(pa.array(words))
    ) == pytest.approx(cosines**DEGREE, abs=1e-6)


def test_detects_plain_and_obfuscated_insults(spark, model):
    rng = random.Random(2)
    variants = [*INSULTS, "DIMWIT!!!", "d.i.m.w.i.t", "d i m w i t"]
    variants += ["dim7wit", "blockxhead", "scounndrel", "ninqcompooop"]
    assert (
        min(
            scores(
                spark, model, [generate_sentence(rng, insult) for insult in variants]
            )
        )
        >= 0.5
    )
    assert (
        max(
            scores(
                spark,
                model,
                [
                    generate_sentence(rng, word)
                    for word in ("dim", "head", "round", *[""] * 100)
                ],
            )
        )
        < 0.5
    )


def test_detects_insult_at_end_of_long_text(spark, model):
    long_text = generate_text(random.Random(3), 200_000)
    for text in (long_text, long_text.replace(" ", "")):
        clean_score, toxic_score = scores(spark, model, [text, f"{text} scoundrel"])
        assert clean_score < 0.5 <= toxic_score


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    docs_df = create_df(
        spark,
        [(*row, "old") for row in EDGE_CASE_ROWS],
        "doc_id long, text string, score string",
    )
    rows = score_toxicity(docs_df, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.5 for row in rows
    )
    assert {row.text for row in rows if row.score == 0} == {
        None,
        "",
        " \t\r\n ",
        "12345 !!! ???",
    }


def test_training_sample_is_independent_of_partitioning(labelled):
    baseline_model, repartitioned_model = (
        fit_toxicity(df, df, sample_texts=40)
        for df in (labelled, labelled.repartition(3))
    )
    assert (
        baseline_model.machine.landmarks.words
        == repartitioned_model.machine.landmarks.words
    )
    assert baseline_model.score_weights == pytest.approx(
        repartitioned_model.score_weights
    )


def test_handles_empty_input_and_single_class_training_data(spark, model, labelled):
    assert scores(spark, model, []) == []
    for non_toxic_df in (
        create_df(spark, [], SENTENCE_SCHEMA),
        labelled.filter("toxic = 0"),
    ):
        assert scores(spark, fit_toxicity(non_toxic_df, non_toxic_df), ["dimwit"]) == [
            0.0
        ]
    toxic_df = create_df(spark, [(1, "dimwit", 1)], SENTENCE_SCHEMA)
    assert scores(spark, fit_toxicity(toxic_df, toxic_df), ["dimwit"])[0] >= 0.5
