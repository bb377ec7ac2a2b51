"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from sagwatch.llm import near_duplicates
from sagwatch.llm.minhash import BlockMember, MinHashSimilarity
from sagwatch.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    create_df,
    generate_text,
    rows_equal,
)


def brute_force_near_duplicates(rows, threshold_percent=85):
    tokenized_docs = [
        re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()) for _, text in rows
    ]
    shingle_sets = [
        (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
        for words in tokenized_docs
    ]
    groups = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (
            shingle_sets[a]
            and groups[a] != groups[b]
            and 100 * len(shingle_sets[a] & shingle_sets[b])
            >= threshold_percent * len(shingle_sets[a] | shingle_sets[b])
        ):
            old_group, new_group = groups[b], groups[a]
            groups = [new_group if group == old_group else group for group in groups]
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        member_ids = [
            other_id
            for (other_id, _), other_group in zip(rows, groups)
            if other_group == group and other_id is not None
        ]
        yield doc_id, len(shingles), min(member_ids, default=None), doc_id == min(
            member_ids, default=None
        )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(10)
    duplicate_base = generate_text(rng, 200)
    borderline_base = generate_text(rng, 150)
    edit_chain = [generate_text(rng, 150)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    borderline = [apply_random_edits(rng, borderline_base, 3) for _ in range(40)]
    texts = [generate_text(rng, rng.randint(1, 80)) for _ in range(40)]
    texts += (
        [apply_random_edits(rng, duplicate_base, 1) for _ in range(80)]
        + [duplicate_base.upper().replace(" ", "\n ")] * 20
        + edit_chain
    )
    texts += borderline + [apply_random_edits(rng, text, 2) for text in borderline[:20]]
    texts += [
        "Two words",
        "two\twords ",
        "É a",
        "é a",
        long_text := generate_text(rng, 30_000),
        apply_random_edits(rng, long_text, 300),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, duplicate_base)]


def test_groups_match_brute_force(spark, corpus):
    assert rows_equal(
        near_duplicate_groups(create_df(spark, corpus)).collect(),
        brute_force_near_duplicates(corpus),
    )


def test_splitting_candidates_into_blocks_preserves_groups(
    spark, corpus, as_if_large, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 800)
    assert rows_equal(
        near_duplicate_groups(create_df(spark, corpus)).collect(),
        brute_force_near_duplicates(corpus),
    )


def test_avoids_all_pairs_comparison_for_templated_pages(spark, monkeypatch):
    rng = random.Random(6)
    captured_members = []
    assign_blocks = near_duplicates._across_kinds
    template = generate_text(rng, 104)
    pages = [
        f"{template} {' '.join(str(rng.random()) for _ in range(10))}"
        for _ in range(300)
    ]
    extended = [f"{page} {generate_text(rng, 10)}" for page in pages[:3]]
    rows = list(enumerate([*pages, *extended, f"{template} {generate_text(rng, 30)}"]))
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 4000)
    monkeypatch.setattr(
        near_duplicates,
        "_across_kinds",
        lambda members: captured_members.append(members) or assign_blocks(members),
    )
    assert rows_equal(
        near_duplicate_groups(create_df(spark, rows)).collect(),
        brute_force_near_duplicates(rows),
    )
    assert (
        assign_blocks(captured_members[0]).selectExpr("avg(size(seats))").first()[0] < 3
    )


def get_similarity_links(texts):
    shingle_sets = MinHashSimilarity().shingle_sets(pa.array(texts))
    return list(
        MinHashSimilarity().links(
            [
                BlockMember(i, i, list(range(64)), True, True, shingles)
                for i, shingles in enumerate(shingle_sets)
            ]
        )
    )


def test_threshold_is_inclusive_and_exact():
    words = [f"w{i}" for i in range(104)]
    assert get_similarity_links([" ".join(words), " ".join(words[:89])]) == [(1, 0)]
    assert get_similarity_links([" ".join(words), " ".join(words[:88])]) == []


def test_near_duplicate_cluster_yields_spanning_tree_instead_of_all_pairs():
    rng = random.Random(2)
    original = generate_text(rng, 400)
    assert (
        len(
            get_similarity_links(
                [apply_random_edits(rng, original, 1) for _ in range(200)]
            )
        )
        == 199
    )


def test_signature_match_rate_approximates_jaccard_similarity():
    rng = random.Random(3)
    similarity = MinHashSimilarity()
    matches = []
    for _ in range(400):
        words = [str(rng.random()) for _ in range(104)]
        shingle_sets = similarity.shingle_sets(
            pa.array([" ".join(words), " ".join(words[:89])])
        )
        left_signature, right_signature = map(similarity.signature, shingle_sets)
        matches.append((left_signature == right_signature).sum())
    assert sum(matches) / len(matches) == pytest.approx(0.85 * 64, abs=0.5)
    assert min(matches) > similarity.min_matches


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (2, "a b c", "x", 1),
        (1, "A b  c", "y", 2),
        (1, "A b  c", "y", 2),
        (3, None, None, 3),
        (4, "", "z", 4),
    ]
    deduplicated = drop_near_duplicates(
        create_df(spark, rows, "doc_id long, text string, _key string, node int")
    )
    assert rows_equal(deduplicated.collect(), rows[2:])


def test_handles_empty_input(spark):
    assert near_duplicate_groups(create_df(spark, [])).collect() == []
