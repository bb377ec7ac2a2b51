"""Test feed cleaning and data quality reports. The invalid lines are synthetic."""

import datetime as dt

import pytest

from sagwatch.operators import reports
from sagwatch.operators.cleaning import (
    POINT_FEED,
    READING_FEED,
    MissingColumnsError,
    clean_lines,
    get_discarded_lines,
)
from sagwatch.operators.corrections import correction_history
from sagwatch.operators.profiles import column_profile
from tests.compare import get_query_plan
from tests.tables import (
    LOADED_AT,
    RECEIVED_AT,
    day,
    create_df,
    line,
    collect_sorted_rows,
)

POINT_LINES = [
    (1, "SP-01\t", "K0+000", "108.5", "36.4", "100", "plate"),
    (2, "SP-01", "K0+000", "108.6", "36.4", "bad", "plate"),
    (3, "   ", "K0+050", "108.5", "36.4", "100", "plate"),
    (4, "SP-01", "K0+100", "", "36.4", "100", "plate"),
    (5, "SP-03", "K0+150", "abc", "36.4", "100", "plate"),
    (6, None, "K0+200", "108.5", "36.4", "100", "plate"),
]

READING_LINES = [
    line(1, "SP-01", "2024-01-01", "5"),
    line(2, "SP-01", "2024-01-01 10:00:00", None),
    line(3, "SP-01", "2024-02-30", "7"),
    line(4, "   ", "2024-01-31", "7"),
    line(5, "SP-01", "2024/1/31", "x"),
    line(6, "sp-01", "2024-01-01", "3"),
]


def test_keeps_lines_with_unparseable_coordinates_but_drops_missing_coordinates():
    cleaned_df = clean_lines(create_df("point_feed", POINT_LINES[::-1]), POINT_FEED)
    assert collect_sorted_rows(cleaned_df, "point_name", "x_coord", "h_initial") == [
        ("SP-01", 108.6, None),
        ("SP-03", None, 100.0),
    ]


def test_every_line_is_either_kept_or_discarded():
    feed_df = create_df("observation_feed", READING_LINES)
    cleaned_rows = collect_sorted_rows(
        clean_lines(feed_df, READING_FEED),
        "line_id",
        "obs_date",
        "cumulative_settlement",
    )
    assert cleaned_rows == [(2, day(0), None), (5, day(30), None), (6, day(0), 3.0)]
    discarded_rows = collect_sorted_rows(
        get_discarded_lines(feed_df, READING_FEED), "line_id", "reason", "kept_line_id"
    )
    assert discarded_rows == [
        (1, "superseded", 2),
        (3, "bad_date", None),
        (4, "blank_name", None),
    ]


def test_cleaning_is_idempotent():
    cleaned_df = clean_lines(create_df("observation_feed", READING_LINES), READING_FEED)
    assert collect_sorted_rows(
        clean_lines(cleaned_df, READING_FEED)
    ) == collect_sorted_rows(cleaned_df)


def test_hot_keys_are_partially_deduplicated_before_shuffle():
    plan = get_query_plan(
        clean_lines(create_df("observation_feed", READING_LINES), READING_FEED)
    )
    assert "row_number(), 1, Partial" in plan
    assert plan.count(") Exchange") == 1


def test_error_lists_all_missing_columns():
    with pytest.raises(MissingColumnsError, match="period, remark") as exc_info:
        clean_lines(
            create_df("observation_feed", []).drop("remark", "period"), READING_FEED
        )
    assert exc_info.value.missing == ["period", "remark"]


def test_profile_treats_period_exceeding_int32_as_parseable():
    feed_df = create_df(
        "observation_feed",
        [
            (n, 1, RECEIVED_AT, "A", None, text)
            for n, text in enumerate(("3e9", "x", ""))
        ],
    )
    profile_df = column_profile(feed_df, READING_FEED).filter("column_name = 'period'")
    assert collect_sorted_rows(profile_df, "missing_cells", "unreadable_cells") == [
        (1, 1)
    ]


def test_builds_cleaning_report_for_point_feed():
    feed_df = create_df("point_feed", POINT_LINES).drop("crew")
    assert reports.build_cleaning_report(
        feed_df, POINT_FEED, "points.csv", LOADED_AT
    ).first().asDict(recursive=True) == {
        "dataset": "survey_points",
        "generated_at": "2023-12-01T08:00:00",
        "report_date": dt.date(2023, 12, 1),
        "input_path": "points.csv",
        "primary_key": ["point_name"],
        "metrics": dict(
            total_rows=2,
            duplicate_rows=0,
            missing_cells=2,
            missing_rate=2 / 12,
            duplicate_rate=0.0,
        ),
        "column_missing": dict(
            point_name=0, chainage=0, x_coord=1, y_coord=0, h_initial=1, point_type=0
        ),
        "notes": dict(dropped_rows=3, deduped_rows=1, blank_key_rows=2, refused_rows=0),
    }


def test_readings_with_blank_names_do_not_count_as_dropped():
    report = reports.build_cleaning_report(
        create_df("observation_feed", READING_LINES), READING_FEED, "", LOADED_AT
    ).first()
    assert report.notes == dict(
        dropped_rows=1, deduped_rows=1, blank_key_rows=1, refused_rows=0
    )


@pytest.mark.parametrize(("key", "duplicates"), [(None, 1), (["a.b"], 2)])
def test_builds_table_report_for_arbitrary_schema(key, duplicates):
    df = create_df(
        "`a.b` string, value double",
        [(None, 1.0), (None, 1.0), ("x", float("nan")), ("x", 2.0)],
    )
    report = reports.build_table_report(
        df, "things", "", LOADED_AT, key, notes={"checked": 1}
    ).first()
    assert tuple(report.metrics) == (4, duplicates, 3, 3 / 8, duplicates / 4)
    assert (report.primary_key, report.column_missing, report.notes) == (
        key,
        {"a.b": 2, "value": 1},
        {"checked": 1},
    )


@pytest.mark.parametrize("large", [False, True])
def test_history_skips_consecutive_duplicates_but_versions_reverted_values(
    request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    values = ["1"] * 25 + ["2"] + ["1"] * 13 + [None] * 20 + ["1.0"]
    lines = [
        line(n, "A", "2024-01-01", value, file_id=n + 1)
        for n, value in enumerate(values)
    ]
    history_df = correction_history(create_df("observation_feed", lines))
    end_times = [
        RECEIVED_AT + dt.timedelta(days=first_line_id)
        for first_line_id in (25, 26, 39, 59)
    ]
    expected = zip(
        range(1, 6), (0, 25, 26, 39, 59), (1.0, 2.0, 1.0, None, 1.0), (*end_times, None)
    )
    assert collect_sorted_rows(
        history_df, "version_no", "line_id", "cumulative_settlement", "valid_to"
    ) == list(expected)
