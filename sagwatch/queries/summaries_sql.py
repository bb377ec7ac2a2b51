"""DuckDB cross-checks of ``sagwatch.queries.summaries``."""

from sagwatch.queries.common_sql import (
    POINT_STATISTICS,
    one_decimal,
    pairs_within,
    risk_level,
    rounded,
    rounded_difference,
    rounded_mean,
)

SETTLEMENT_SUMMARY = f"""
    SELECT point_name, chainage, obs_count, avg_settlement, max_settlement, min_settlement AS final_settlement,
           row_number() OVER (ORDER BY max_settlement DESC NULLS FIRST, point_name) AS row_no
    FROM ({POINT_STATISTICS})"""

RISK_LEVELS = f"""
    SELECT point_name, chainage, obs_count, avg_settlement, max_settlement, latest_settlement AS final_settlement,
           {risk_level("max_settlement")} AS risk_level
    FROM ({POINT_STATISTICS})"""

TOP_SETTLEMENT_POINTS = f"""
    SELECT point_name, chainage, unrounded_max AS max_settlement,
           CAST(row_number() OVER (ORDER BY unrounded_max DESC, point_name) AS INTEGER) AS row_no
    FROM ({POINT_STATISTICS}) WHERE unrounded_max IS NOT NULL QUALIFY row_no <= 10"""

SETTLEMENT_RANKING = f"""
    SELECT point_name, max_settlement,
           row_number() OVER (ORDER BY max_settlement NULLS LAST, point_name) - 1 AS rank_position,
           {one_decimal("max_settlement")} AS value_label
    FROM ({POINT_STATISTICS})"""

NETWORK_STATISTICS = f"""
    SELECT count(*) AS point_count, avg(max_settlement) AS mean_mm, min(max_settlement) AS min_mm,
           max(max_settlement) AS max_mm, {rounded_difference("max_mm", "min_mm")} AS range_mm,
           avg(CAST(max_settlement BETWEEN 35 AND 42 AS INTEGER)) AS share_35_to_42,
           avg(CAST(max_settlement > 45 AS INTEGER)) AS share_above_45,
           array_to_string(list(point_name ORDER BY max_settlement DESC, point_name)[1:3], ',') AS top_three,
           array_to_string(list(point_name ORDER BY max_settlement, point_name)[1:3], ',') AS bottom_three
    FROM ({POINT_STATISTICS}) WHERE max_settlement IS NOT NULL"""

ANALYSIS_REPORT = f"""
    WITH leaders AS (
        SELECT *, row_number() OVER (ORDER BY max_settlement DESC, point_name) AS row_no
        FROM ({POINT_STATISTICS}) WHERE max_settlement IS NOT NULL QUALIFY row_no <= 10),
    worst AS (SELECT * FROM leaders WHERE row_no = 1)
    SELECT * REPLACE (CAST(row_no AS INTEGER) AS row_no) FROM (
        SELECT 'top' AS report_block, row_no, point_name, chainage, obs_count, avg_settlement, max_settlement,
               min_settlement AS final_settlement
        FROM leaders
        UNION ALL BY NAME
        SELECT 'trend' AS report_block, row_number() OVER (ORDER BY obs_date) AS row_no, point_name, obs_date,
               cumulative_settlement, settlement_rate
        FROM settlement_observations SEMI JOIN worst USING (point_name)
        UNION ALL BY NAME
        SELECT 'nearby' AS report_block, row_number() OVER (ORDER BY round(distance_m, 2), t.point_name) AS row_no,
               t.point_name, t.chainage, round(distance_m, 2) AS distance_m
        FROM ({pairs_within("worst", "survey_points", "500")}))"""

MONTHLY_RISK_COUNTS = f"""
    WITH months AS (
        SELECT CAST(unnest(generate_series(date_trunc('month', min(obs_date)), max(obs_date),
                                           INTERVAL 1 MONTH)) AS DATE) AS obs_month
        FROM settlement_observations),
    maxima AS (
        SELECT obs_month, {rounded("max(cumulative_settlement)")} AS maximum
        FROM settlement_observations JOIN survey_points USING (point_name)
        JOIN months ON obs_date <= last_day(obs_month)
        GROUP BY obs_month, point_name)
    SELECT obs_month, (SELECT count(*) FROM survey_points) - count(maximum) AS unrated_points,
           count(*) FILTER (maximum < 45) AS low_points,
           count(*) FILTER (maximum >= 45 AND maximum < 50) AS medium_points,
           count(*) FILTER (maximum >= 50) AS high_points
    FROM months LEFT JOIN maxima USING (obs_month) GROUP BY obs_month"""

RATE_ROLLUP = f"""
    SELECT ['type_month', 'type', 'month', 'all'][grouping(point_type, obs_month) + 1] AS grain, point_type, obs_month,
           count(*) AS reading_count, count(DISTINCT point_name) AS point_count,
           count(*) FILTER (settlement_rate >= 5) AS alert_count, {rounded_mean("settlement_rate")} AS avg_rate
    FROM (SELECT *, CAST(date_trunc('month', obs_date) AS DATE) AS obs_month FROM settlement_observations)
    JOIN survey_points USING (point_name)
    GROUP BY CUBE (point_type, obs_month) HAVING count(*) > 0"""

PARAMETERISED_QUERY = """
    SELECT point_name, obs_date, chainage, settlement_rate, cumulative_settlement
    FROM settlement_observations JOIN survey_points USING (point_name)
    WHERE year(obs_date) = 2024 AND settlement_rate >= 5"""
