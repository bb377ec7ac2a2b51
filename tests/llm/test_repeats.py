"""Test suffix arrays and exact substring deduplication against brute-force implementations."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sagwatch.llm import repeats
from sagwatch.llm.suffix_arrays import (
    Shard,
    WindowIndex,
    compute_lcp_lengths,
    build_suffix_array,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    create_df,
    generate_text,
    rows_equal,
    create_df_with_extra_columns,
)


def brute_force_remove_repeats(rows, width):
    ranked_texts = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, data in sorted(ranked_texts):
        for start in range(len(data) - width + 1):
            min_rank_by_window.setdefault(data[start : start + width], rank)
    for (doc_id, _), (rank, data) in zip(rows, ranked_texts):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if min_rank_by_window[data[start : start + width]] < rank:
                duplicate_mask[start : start + width] = b"x" * width
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def remove_repeats_with_spark(spark, rows, **options):
    result_rows = repeats.remove_repeats(create_df(spark, rows), **options).collect()
    return [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    ]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    passage = generate_text(rng, 60)
    short_fragment = generate_text(rng, 20)[:40]
    texts = [
        generate_text(rng, rng.randint(1, 120), "é ü ba ko 漢 mi") for _ in range(50)
    ]
    texts += [apply_random_edits(rng, text, 1) for text in texts[:25]] + texts[:10]
    excerpts = [passage[rng.randrange(99) : rng.randrange(150, 330)] for _ in range(50)]
    texts += [
        f"{generate_text(rng, 9)} {excerpt} {generate_text(rng, 9)}"
        for excerpt in excerpts
    ]
    texts += [
        f"{generate_text(rng, 5, 'a b')}{short_fragment}{generate_text(rng, 5, 'a b')}"
        for _ in range(60)
    ]
    texts += [
        "a" * 49,
        "a" * 50,
        "a" * 51,
        "a" * 3000,
        "ab" * 900,
        "ba" * 30,
        "\x00" * 60,
        "\x00" * 55 + "z",
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, passage),
        (9007, passage),
        (9007, passage),
    ]


@settings(max_examples=150)
@given(
    st.lists(
        st.text("ab\x00", max_size=70) | st.text(max_size=20), min_size=1, max_size=5
    ),
    st.integers(1, 30),
)
def test_suffix_array_and_lcp_lengths_match_brute_force(texts, max_lcp):
    shard = Shard(pa.array(texts + texts[:1]), np.arange(len(texts) + 1))
    ends = shard.ends[shard.text_at(np.arange(len(shard.data)))]
    suffixes = [shard.data[start:end].tobytes() for start, end in enumerate(ends)]
    suffix_array = build_suffix_array(shard.data, shard.is_text)
    assert suffix_array.tolist() == sorted(
        range(len(suffixes)), key=lambda start: (suffixes[start], start)
    )
    expected_lcp = [
        min(len(os.path.commonprefix([suffixes[a], suffixes[b]])), max_lcp)
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert compute_lcp_lengths(shard, suffix_array, max_lcp)[suffix_array].tolist() == [
        0,
        *expected_lcp,
    ]


def test_handles_text_exceeding_packed_sort_limit():
    text = random.Random(1).randbytes(2_200_000)
    shard = Shard(pa.array([text, text[-5000:-4000]]), np.array([1, 2]))
    assert [offsets.tolist() for offsets in WindowIndex(shard, 50).repeats()] == [
        [shard.starts[1]],
        [shard.ends[1]],
    ]


@pytest.mark.parametrize("width, shard_bytes", [(50, 10**6), (50, 1500), (9, 4000)])
def test_matches_brute_force_across_shard_sizes(spark, corpus, width, shard_bytes):
    assert rows_equal(
        remove_repeats_with_spark(spark, corpus, width=width, shard_bytes=shard_bytes),
        brute_force_remove_repeats(corpus, width),
    )


def test_matches_brute_force_with_high_frequency_anchors(spark, corpus, monkeypatch):
    monkeypatch.setattr(repeats, "POPULAR_SHARDS", 2)
    monkeypatch.setattr(repeats, "CROWDED_SHARDS", 12)
    assert rows_equal(
        remove_repeats_with_spark(spark, corpus, shard_bytes=1500),
        brute_force_remove_repeats(corpus, 50),
    )


def test_handles_empty_input_and_column_name_collisions(spark):
    assert remove_repeats_with_spark(spark, []) == []
    docs_df = create_df_with_extra_columns(
        spark, [(1, "é" * 25), (2, "é" * 25 + "!")], "shard", "bytes"
    )
    assert rows_equal(
        repeats.remove_repeats(docs_df).select("doc_id", "text").collect(),
        [(1, "é" * 25), (2, "!")],
    )
