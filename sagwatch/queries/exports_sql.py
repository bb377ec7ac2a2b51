"""DuckDB reference queries for ``sagwatch.queries.exports``."""

from sagwatch.operators.charts import FINAL_LABEL
from sagwatch.operators.samples import (
    ANSWER,
    AT_RISK_ADVICE,
    NO_DATA,
    QUESTION,
    ROUTINE_ADVICE,
)
from sagwatch.queries.common_sql import (
    POINT_STATISTICS,
    decimal,
    double,
    one_decimal,
    risk_level,
)


def evaluation_set_sql(statistics_sql: str) -> str:
    formatted_stats = ", ".join(
        f"coalesce({stat}_settlement || 'mm', '{NO_DATA}')"
        for stat in ("avg", "max", "latest")
    )
    level = risk_level("max_settlement")
    return f"""
        SELECT point_name,
               printf('{QUESTION}', point_name, coalesce(chainage, '{NO_DATA}'), obs_count, {formatted_stats}) AS question,
               printf('{ANSWER}', {level}, if({level} = 'low', '{ROUTINE_ADVICE}', '{AT_RISK_ADVICE}')) AS answer,
               {level} AS label_risk, chainage, obs_count, avg_settlement AS avg_settlement_mm,
               coalesce(max_settlement, 0) AS max_settlement_mm, latest_settlement AS final_settlement_mm
        FROM ({statistics_sql})"""


CURVE_CHART_DATA = f"""
    WITH panels AS (
        SELECT *, CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS panel FROM survey_points QUALIFY panel <= 6)
    SELECT point_name, obs_date, panel, point_name || coalesce(' (' || chainage || ')', '') AS title,
           strftime(obs_date, '%Y-%m') AS month_label, cumulative_settlement,
           first_value(cumulative_settlement) OVER (PARTITION BY point_name ORDER BY obs_date DESC) AS final_value,
           printf('{FINAL_LABEL}', {one_decimal("final_value")}) AS final_label
    FROM panels JOIN settlement_observations USING (point_name)"""

DISTRIBUTION_CHART_DATA = f"""
    WITH maxima AS (SELECT {decimal("max_settlement")} AS mm FROM ({POINT_STATISTICS}) WHERE mm IS NOT NULL),
    bounds AS (
        SELECT if(min(mm) = max(mm), 0.5, 0) AS margin, min(mm) - margin AS low, (max(mm) + margin - low) * 0.1 AS width
        FROM maxima HAVING count(*) > 0),
    bins AS (
        SELECT bin_no, low + (bin_no - 1) * width AS lower_edge, low + bin_no * width AS upper_edge
        FROM (SELECT *, CAST(unnest(range(1, 11)) AS INTEGER) AS bin_no FROM bounds))
    SELECT bin_no, {double("lower_edge")} AS lower_mm, {double("upper_edge")} AS upper_mm, count(mm) AS point_count
    FROM bins LEFT JOIN maxima ON mm >= lower_edge AND (mm < upper_edge OR bin_no = 10)
    GROUP BY ALL"""

EXPORT_EVAL_SET = evaluation_set_sql(POINT_STATISTICS)

EXPORT_FIRST_POINTS = f"""
    SELECT point_name, CAST(row_number() OVER (ORDER BY point_name) AS INTEGER) AS sample_no,
           question, answer, label_risk
    FROM ({EXPORT_EVAL_SET}) QUALIFY sample_no <= 50"""

EXPORT_TABLES_CSV = """
    SELECT point_name, obs_date, period, settlement_rate, cumulative_settlement, nullif(remark, '') AS remark,
           nullif(chainage, '') AS chainage, x_coord, y_coord, h_initial, nullif(point_type, '') AS point_type
    FROM settlement_observations LEFT JOIN survey_points USING (point_name)"""
