"""Tests for benchmark contamination detection, checked against brute-force n-gram matching."""

import random
import re

import pytest

from sagwatch.llm.decontamination import WORD_PATTERN, find_contamination
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    create_df,
    generate_text,
    uses_python_udf,
    rows_equal,
    create_df_with_extra_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows, items, substitutions):
    tokenized_items = [(item_id, tokenize(text)) for item_id, text in items]
    ngrams = [
        (item_id, tokens[i : i + 10])
        for item_id, tokens in tokenized_items
        if tokens
        for i in range(max(len(tokens) - 9, 1))
    ]
    for doc_id, text in rows:
        words, hit_positions, matched_ids = tokenize(text), set(), set()
        for item_id, ngram in ngrams:
            max_mismatches = min(substitutions, max(len(ngram) - 3, 0) // 3)
            for start in range(len(words) - len(ngram) + 1):
                if (
                    sum(a != b for a, b in zip(ngram, words[start : start + 10]))
                    <= max_mismatches
                ):
                    hit_positions.update(range(start, start + len(ngram)))
                    matched_ids.add(item_id)
        yield doc_id, text, len(words), sorted(hit_positions), sorted(
            matched_ids - {None}
        ), bool(hit_positions)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(8)
    passages = [generate_text(rng, 16) for _ in range(3)]
    items = [
        *enumerate(
            [
                *passages,
                passages[0],
                "Solo",
                "two Words",
                "just three words",
                "École de la vie",
                None,
                "?!",
            ],
            7,
        )
    ]
    items += [
        (None, "an item without any id"),
        (7, "same same same same same same same same same same same"),
    ]
    texts = [
        f"{generate_text(rng, 20)} {text.upper()}, {generate_text(rng, 5)}"
        for text in passages
    ] + [apply_random_edits(rng, passages[1], 1)]
    texts += [" ".join(passages[2].split()[:n]) for n in (9, 10)] + [
        " ".join(passages[2].split()[-10:]),
        "same " * 40,
    ]
    texts += [
        "SOLO",
        "x two-words",
        "just three",
        "école de la vie",
        "ÉCOLE DE LA VIE",
        "An item, without any id.",
    ]
    texts += [
        f"{generate_text(rng, 5000)} {passages[1]}",
        *(generate_text(rng, 30) for _ in range(10)),
    ]
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (9007, passages[2]),
        (None, "solo"),
    ], items


@pytest.mark.parametrize("substitutions", [0, 1])
def test_all_occurrences_are_found(spark, corpus, substitutions):
    rows, items = corpus
    result = find_contamination(
        create_df(spark, rows),
        create_df(spark, items, ITEM_SCHEMA),
        substitutions=substitutions,
    )
    assert rows_equal(
        result.collect(), brute_force_contamination(rows, items, substitutions)
    )
    assert not uses_python_udf(result)


def test_handles_benchmark_too_large_to_broadcast(spark, corpus, as_if_large):
    rows, items = corpus
    result = find_contamination(
        create_df(spark, rows), create_df(spark, items, ITEM_SCHEMA)
    )
    assert rows_equal(result.collect(), brute_force_contamination(rows, items, 0))


def test_handles_empty_inputs_and_column_name_collisions(spark):
    result = find_contamination(
        create_df_with_extra_columns(spark, [(1, "a b")], "words", "_key", "n_words"),
        create_df(spark, [], ITEM_SCHEMA),
    )
    assert rows_equal(result.collect(), [(1, "a b", "words", "_key", 2, [], [], False)])
    assert (
        find_contamination(
            create_df(spark, []), create_df(spark, [(1, "a")], ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_word_boundaries_match_reference_without_slow_regex_ranges(spark):
    assert "-" not in WORD_PATTERN
    rows = [
        (code_point, f"Ab{chr(code_point)}cD")
        for code_point in (*range(0x180), 0x212A, 0x3000, 0x1F600)
    ]
    items = [(1, "ab cd"), (2, "abkcd"), (3, "abécd")]
    result = find_contamination(
        create_df(spark, rows), create_df(spark, items, ITEM_SCHEMA)
    )
    assert rows_equal(result.collect(), brute_force_contamination(rows, items, 0))
