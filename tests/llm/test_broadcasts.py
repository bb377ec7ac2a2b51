"""Tests that broadcasts in corpus jobs stay small regardless of corpus or benchmark size."""

import random

import pytest
from pyspark.sql import functions as F

from sagwatch.llm.corpus import prefilter_by_bitmap
from sagwatch.llm.decontamination import find_contamination
from tests.llm.texts import create_df


@pytest.fixture
def broadcasts(monkeypatch):
    broadcast_dfs = []
    original_broadcast = F.broadcast
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or original_broadcast(df)
    )
    return broadcast_dfs


def test_bitmap_prefilter_is_compact_and_has_no_false_negatives(spark, broadcasts):
    candidates = prefilter_by_bitmap(
        spark.range(400_000), spark.range(200_000), "xxhash64(id)"
    )
    true_positives, false_positives = candidates.selectExpr(
        "count_if(id < 200000)", "count_if(id >= 200000)"
    ).first()
    assert true_positives == 200_000 and false_positives < 500
    assert broadcasts[0].count() <= 2**15


def test_large_benchmark_ngrams_are_not_broadcast(spark, broadcasts):
    rng = random.Random(1)
    items = [
        (item_id, " ".join(rng.randbytes(20).hex() for _ in range(109)))
        for item_id in range(250)
    ]
    docs = create_df(
        spark, [(1, f"before {items[7][1]} after"), (2, "nothing of the kind")]
    )
    result = find_contamination(
        docs, create_df(spark, items, "item_id long, text string")
    )
    hits = {row.doc_id: (row.hit_words, row.item_ids) for row in result.collect()}
    assert hits == {1: (list(range(1, 110)), [7]), 2: ([], [])}
    assert not any({"item_id", "offset"} & set(df.columns) for df in broadcasts)
