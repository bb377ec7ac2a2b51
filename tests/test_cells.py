"""Test parsing of raw text cells. The malformed values are synthetic."""

import datetime as dt

from sagwatch.functions import cells
from tests.tables import create_df


def parse_cells(parser, texts):
    return dict(
        create_df("cell string", [(text,) for text in texts])
        .select("cell", parser("cell"))
        .collect()
    )


def test_missing_value_markers_require_exact_match():
    near_misses = (" ", " NA", "na", "Null", "none")
    expected = {
        None: None,
        **dict.fromkeys(cells.MISSING_MARKERS),
        **{text: text for text in near_misses},
    }
    assert parse_cells(cells.read_text, expected) == expected


def test_read_name_trims_only_surrounding_whitespace():
    zero_width_space = chr(0x200B)
    expected = {
        "007": "007",
        f"\t{chr(0xA0)}SP 01{chr(0x3000)}\r\n": "SP 01",
        " two\nlines ": "two\nlines",
        " 🚧": "🚧",
        " NA": "NA",
        zero_width_space: zero_width_space,
        "NA": None,
        " \t": None,
    }
    assert parse_cells(cells.read_name, expected) == expected


def test_read_number_accepts_only_finite_ascii_decimals():
    valid_numbers = {
        "3": 3.0,
        "+3.0": 3.0,
        ".5": 0.5,
        "5.": 5.0,
        "1.2E+01": 12.0,
        " -7\t": -7.0,
        "1e-999": 0.0,
    }
    invalid_numbers = (
        "1d",
        "1f",
        "1,5",
        "0x1A",
        "0x1p3",
        "12.3mm",
        "inf",
        "Infinity",
        "NaN",
        "1e999",
        "1e",
        ".",
        "１２",
        "1 2",
    )
    expected = valid_numbers | dict.fromkeys(invalid_numbers)
    assert parse_cells(cells.read_number, expected) == expected


def test_round_to_int_rounds_half_to_even_and_returns_null_on_overflow():
    expected = {
        "2.5": 2,
        "3.5": 4,
        "3.0": 3,
        "-0.5": 0,
        "2147483647.4": 2**31 - 1,
        "2147483647.5": None,
        "x": None,
    }
    assert (
        parse_cells(
            lambda column: cells.round_to_int(cells.read_number(column)), expected
        )
        == expected
    )


def test_read_date_requires_complete_valid_date():
    leap_day_variants = (
        "2024-02-29",
        "2024/2/29",
        " 2024-2-29 ",
        "2024-02-29 23:59:59",
        "2024/02/29T00:00:00",
    )
    invalid_dates = (
        *(
            "2025",
            "2025-03",
            "2025-02-29",
            "03/04/2025",
            "2024-01/01",
            "1899-12-31",
            "2100-01-01",
        ),
        *("2024-01-01 24:00:00", "2024-01-01 10:00", "2024-01-01T", "2024-001-01"),
    )
    expected = dict.fromkeys(leap_day_variants, dt.date(2024, 2, 29)) | dict.fromkeys(
        invalid_dates
    )
    assert parse_cells(cells.read_date, expected) == expected


def test_long_cells_are_not_truncated():
    padding = " " * 200_000
    assert list(
        parse_cells(cells.read_name, [f"{padding}a{padding}b{padding}"]).values()
    ) == [f"a{padding}b"]
    assert list(
        parse_cells(cells.read_number, [f"{padding}{'0' * 200_000}7{padding}"]).values()
    ) == [7.0]


def test_nearly_well_formed_cells_are_parsed_strictly():
    numbers = dict.fromkeys(
        (
            "0X1P3",
            "-0x.8p1",
            "1d1",
            "+-1",
            "1..2",
            ",5",
            "/2",
            "1\x002",
            "\x001",
            "1\x00",
            ".e5",
        )
    )
    dates = dict.fromkeys(
        (
            "2024-01-1T",
            "2024-01- 1",
            "2024-1T-01",
            "2024-1 -01",
            "20T4-01-01",
            "2024-01-+1",
        )
    )
    names = {
        "~": "~",
        "~a~": "~a~",
        "a\x00": "a\x00",
        "a\x85": "a",
        f"a{chr(0xA0)}": "a",
        "a b": "a b",
    }
    for parser, expected in (
        (cells.read_number, numbers),
        (cells.read_date, dates),
        (cells.read_name, names),
    ):
        assert parse_cells(parser, expected) == expected
