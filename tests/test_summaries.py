"""Check summaries, risk levels and chart data against hand-calculated results."""

import numpy as np
import pytest

from sagwatch.functions.rules import RiskRule
from sagwatch.operators import charts, summary
from sagwatch.operators.analysis import analysis_report
from sagwatch.operators.statements import run_statement
from sagwatch.queries import summaries
from tests.compare import get_query_plan
from tests.tables import day, points, readings, collect_sorted_rows


def statistics(**series):
    return summary.compute_point_statistics(points(*series), readings(**series))


def test_risk_levels():
    risk_df = summary.risk_levels(
        statistics(
            tie=[
                4.66,
                14.92,
                22.41,
                29.75,
                32.73,
                38.72,
                39.47,
                40.86,
                41.38,
                41.62,
                42.84,
                44.78,
            ],
            rebound=[10.0, 50.0, 30.0],
            lost=[10.0, None],
            almost=[44.996],
            unread=[],
        )
    )
    assert collect_sorted_rows(risk_df.drop("chainage")) == [
        ("almost", 1, 45.0, 45.0, 45.0, "medium"),
        ("lost", 2, 10.0, 10.0, None, "low"),
        ("rebound", 3, 30.0, 50.0, 30.0, "high"),
        ("tie", 12, 32.85, 44.78, 44.78, "low"),
        ("unread", 0, None, None, None, "low"),
    ]


def test_final_settlement_supports_latest_and_min_modes():
    stats_df = statistics(A=[6.19, 37.61, 30.0])
    assert [
        summary.summarise(stats_df, mode).first().final_settlement
        for mode in ("latest", "min")
    ] == [30.0, 6.19]
    with pytest.raises(ValueError, match="final"):
        summary.summarise(stats_df, "max")


def test_risk_thresholds_are_configurable():
    risk_df = summary.risk_levels(
        statistics(A=[9.0], B=[10.0], C=[20.0]), RiskRule(medium_mm=10, high_mm=20)
    )
    assert dict(collect_sorted_rows(risk_df, "point_name", "risk_level")) == {
        "A": "low",
        "B": "medium",
        "C": "high",
    }
    with pytest.raises(ValueError, match="threshold"):
        RiskRule(medium_mm=60, high_mm=50)


def test_unobserved_point_sorts_first_in_summary_but_is_excluded_from_top_points():
    series = {"B": [5.0], "A": [5.0], "unread": []}
    ranked_df = summary.build_ranked_summary(statistics(**series))
    assert collect_sorted_rows(ranked_df, "row_no", "point_name") == [
        (1, "unread"),
        (2, "A"),
        (3, "B"),
    ]
    report_df = analysis_report(statistics(**series), readings(**series))
    assert collect_sorted_rows(report_df, "report_block", "row_no", "point_name") == [
        *(("nearby", 1, "B"), ("nearby", 2, "unread")),
        *(("top", 1, "A"), ("top", 2, "B")),
        ("trend", 1, "A"),
    ]


@pytest.mark.parametrize(
    "maxima", [[0.0, 10.0], [5.0, 5.0], [-3.0, 0.0, 2.0, 2.25, 7.0, 17.0]]
)
def test_histogram_matches_numpy(maxima):
    bins = collect_sorted_rows(
        charts.histogram(
            statistics(**{f"P{n}": [value] for n, value in enumerate(maxima)})
        )
    )
    counts, edges = np.histogram(maxima, 10)
    assert np.array(bins) == pytest.approx(
        np.column_stack([range(1, 11), edges[:-1], edges[1:], counts])
    )


def test_unobserved_point_has_empty_chart_panel():
    curves_df = charts.curve_data(
        points("A", "B", "C"), readings(B=[1.0, 37.65], C=[2.0]), panels=2
    )
    labels = collect_sorted_rows(
        curves_df, "panel", "title", "month_label", "final_label"
    )
    assert labels == [(2, "B (K0+000)", "2024-01", "最终: 37.7mm")] * 2


def test_parameter_binding_prevents_sql_injection():
    statement = """SELECT count(*) FROM survey_points JOIN settlement_observations USING (point_name)
                   WHERE point_name = :name AND obs_date > :after"""
    tables = points("A"), readings(A=[1.0, 2.0])
    for name, expected_count in (("A", 1), ("x' OR 'a' = 'a", 0), ("%", 0)):
        assert (
            run_statement(*tables, statement, {"name": name, "after": day(0)}).first()[
                0
            ]
            == expected_count
        )


def test_parameterised_filters_are_pushed_down(spark, small_dir):
    plan = get_query_plan(summaries.parameterised_query(spark, small_dir))
    assert "GreaterThanOrEqual(obs_date,2024-01-01)" in plan
    assert "GreaterThanOrEqual(settlement_rate,5.0)" in plan


def test_top_points_query_prunes_columns_and_avoids_global_sort(spark, small_dir):
    plan = get_query_plan(summaries.top_settlement_points(spark, small_dir))
    assert "struct<point_name:string,cumulative_settlement:double>" in plan
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan
