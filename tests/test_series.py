"""Check time series and section queries against hand-calculated results."""

from sagwatch.functions.rules import Calendar
from sagwatch.operators import followup, series
from sagwatch.operators.summary import compute_point_statistics
from sagwatch.sources.inputs import read_readings
from tests.compare import get_query_plan
from tests.tables import day, create_df, points, readings, collect_sorted_rows


def rates(**rates_by_point):
    rows = [
        (0, name, day(30 * n), n + 1, rate)
        for name in rates_by_point
        for n, rate in enumerate(rates_by_point[name])
    ]
    return create_df("settlement_observations", rows)


def create_readings_df(values_by_day):
    return create_df(
        "settlement_observations",
        [(n, "A", day(n), None, None, value) for n, value in values_by_day.items()],
    )


def test_point_trend_filter_is_pushed_down(spark, small_dir):
    assert "EqualTo(point_name,O'K-1)" in get_query_plan(
        series.get_point_trend(read_readings(spark, small_dir), "O'K-1")
    )


def test_due_date_matches_nearest_reading_and_prefers_earlier_on_tie():
    readings_df = create_readings_df(dict.fromkeys((-6, -2, 2, 5, 14, 23, 24, 35)))
    calendar_df = series.build_observation_calendar(
        points("A"), readings_df, Calendar(periods=4, period_days=10)
    )
    assert collect_sorted_rows(calendar_df, "period", "observed_on") == [
        (1, day(-2)),
        (2, day(14)),
        (3, day(23)),
        (4, None),
    ]


def test_resampling_interpolates_but_never_extrapolates():
    resampled_df = series.resample(
        create_readings_df({-40: 0.0, 0: 4.0, 30: None, 80: 12.0})
    )
    assert collect_sorted_rows(resampled_df.drop("point_name")) == [
        (day(-30), 1.0, False),
        (day(0), 4.0, True),
        (day(30), 7.0, False),
        (day(60), 10.0, False),
    ]


def test_null_rate_does_not_end_alert_episode():
    episodes_df = series.find_alert_episodes(
        rates(A=[5.0, None, 6.1, 4.996, 7.0, None])
    )
    assert collect_sorted_rows(episodes_df, "start_date", "total_mm", "ongoing") == [
        (day(0), 11.1, False),
        (day(120), 7.0, True),
    ]


def test_point_is_stable_after_three_consecutive_low_rates():
    stability_df = followup.classify_stability(
        rates(A=[6.0, 2.0, None, -1.0, 0.5], B=[1.0, -2.5, 1.0], C=[1.0, 3.0])
    )
    expected = [
        ("A", day(30), 3, True),
        ("B", day(60), 1, False),
        ("C", None, 0, False),
    ]
    assert collect_sorted_rows(stability_df.drop("last_date")) == expected


def test_higher_risk_points_have_earlier_due_dates():
    readings_df = readings(calm=[1.0, 2.0], high=[50.0, None], medium=[40.0, 45.0])
    schedule_df = followup.followup_schedule(
        points("calm", "high", "medium", "new"), readings_df
    )
    assert collect_sorted_rows(
        schedule_df, "point_name", "due_date", "days_overdue"
    ) == [
        ("calm", day(60), 0),
        ("high", day(7), 23),
        ("medium", day(45), 0),
        ("new", day(30), 0),
    ]
