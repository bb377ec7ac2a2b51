"""Tests for removing boilerplate lines repeated across a site's pages."""

import pytest

from sagwatch.llm.boilerplate import drop_boilerplate_lines
from tests.llm.texts import EDGE_CASE_ROWS, create_df, rows_equal

PAGE_SCHEMA = "doc_id long, text string, source string"


@pytest.mark.parametrize("large", [False, True])
def test_detects_boilerplate_per_host(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    cases = [
        (
            (1, "Menu\nfirst\n\nHalf\n Menu\r", "https://Shop.example/a"),
            ("first\n\nHalf", 5, 2),
        ),
        ((2, "Menu\n\nHalf", "http://shop.example/b?c"), ("\nHalf", 3, 1)),
        ((3, "Menu", "shop.example"), ("", 1, 1)),
        (
            (3, "menu\necho\necho\necho", "shop.example"),
            ("menu\necho\necho\necho", 4, 0),
        ),
        (
            (4, "Menu\nquoted elsewhere", "blog.example"),
            ("Menu\nquoted elsewhere", 2, 0),
        ),
        ((None, "Notice\nno host", None), ("no host", 2, 1)),
        ((6, "Notice", None), ("", 1, 1)),
        ((6, "Notice", None), ("", 1, 1)),
        ((7, None, None), (None, 0, 0)),
    ]
    cleaned = drop_boilerplate_lines(
        create_df(spark, [row for row, _ in cases], PAGE_SCHEMA), ratio=0.5, min_pages=2
    )
    expected = [
        (doc_id, text, source, *counts)
        for (doc_id, _, source), (text, *counts) in cases
    ]
    assert rows_equal(cleaned.collect(), expected)


def test_preserves_small_site_with_edge_case_rows(spark):
    rows = [(*row, "site") for row in EDGE_CASE_ROWS]
    assert rows_equal(
        drop_boilerplate_lines(create_df(spark, rows, PAGE_SCHEMA))
        .drop("n_lines", "n_dropped")
        .collect(),
        rows,
    )


def test_handles_pages_with_many_lines(spark):
    shared_lines = [f"shared {n}" for n in range(40_000)]
    rows = [
        (
            n,
            "\n".join([*shared_lines[:20_000], f"own {n}", *shared_lines[20_000:]]),
            "site",
        )
        for n in range(5)
    ]
    cleaned = drop_boilerplate_lines(create_df(spark, rows, PAGE_SCHEMA))
    assert rows_equal(
        cleaned.collect(), [(n, f"own {n}", "site", 40_001, 40_000) for n in range(5)]
    )


def test_handles_empty_input_and_column_name_collisions(spark):
    assert drop_boilerplate_lines(create_df(spark, [], PAGE_SCHEMA)).collect() == []
    docs = create_df(
        spark,
        [(1, "a", "s", "h", "k", "old")],
        f"{PAGE_SCHEMA}, host string, _found string, n_lines string",
    )
    assert rows_equal(
        drop_boilerplate_lines(docs).collect(), [(1, "a", "s", "h", "k", 1, 0)]
    )
