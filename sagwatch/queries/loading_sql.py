"""DuckDB reference queries for ``sagwatch.queries.loading``."""

from sagwatch.queries.cleaning_sql import CLEAN_POINTS, FILE_LOAD_VERDICTS
from sagwatch.queries.common_sql import (
    POINT_STATISTICS,
    TYPED_POINT_LINES,
    TYPED_READING_LINES,
    decimal,
    double,
    reading_outcomes,
    risk_level,
    rounded_difference,
    statistics,
)
from sagwatch.schemas import READING_COLUMNS, READING_VALUES

_COLUMNS = ", ".join(READING_COLUMNS)
_LATEST_PER_KEY = (
    "QUALIFY line_id = max(line_id) OVER (PARTITION BY point_name, obs_date)"
)


def accepted_readings(points: str = "survey_points", files: str = "true") -> str:
    """Build SQL for the latest line per point and date across accepted files matching the ``files`` predicate."""
    return f"""
        WITH kept AS (SELECT * FROM ({reading_outcomes(per="file_id")}) WHERE outcome = 'kept' AND {files})
        SELECT * FROM kept
        WHERE file_id NOT IN (
            SELECT file_id FROM kept WHERE length(remark) > 50 OR point_name NOT IN (SELECT point_name FROM {points}))
        {_LATEST_PER_KEY}"""


def upsert_sql(source_sql: str, target_table: str = "settlement_observations") -> str:
    """Build SQL for the readings after an upsert, with ``line_id`` set only on upserted rows."""
    return f"""
        WITH incoming AS ({source_sql})
        SELECT {_COLUMNS}, line_id FROM incoming
        UNION ALL
        SELECT {_COLUMNS}, NULL FROM {target_table} ANTI JOIN incoming USING (point_name, obs_date)"""


VALID_READINGS = f"""
    SELECT * FROM ({TYPED_READING_LINES})
    WHERE obs_date IS NOT NULL AND point_name IN (SELECT point_name FROM survey_points)
      AND coalesce(length(remark), 0) <= 50
    {_LATEST_PER_KEY}"""

POINTS_WITHIN_TEXT_LIMITS = f"""NOT EXISTS (
    SELECT * FROM ({CLEAN_POINTS}) WHERE length(point_name) > 20 OR length(point_type) > 20 OR length(chainage) > 10)"""

UPSERT_WITH_QUARANTINE = f"""
    SELECT point_name, obs_date, line_id,
           CASE WHEN s.id IS NULL THEN 'inserted'
                WHEN {" AND ".join(f"v.{name} IS NOT DISTINCT FROM s.{name}" for name in READING_VALUES)}
                THEN 'unchanged'
                ELSE 'updated' END AS outcome,
           s.cumulative_settlement AS old_settlement, v.cumulative_settlement AS new_settlement
    FROM ({VALID_READINGS}) v LEFT JOIN settlement_observations s USING (point_name, obs_date)"""

_IN_RANGE = f"SELECT * FROM ({VALID_READINGS}) WHERE obs_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'"

BACKFILL_DATE_RANGE = f"""
    SELECT CAST(date_trunc('month', obs_date) AS DATE) AS obs_month, count(*) AS reading_count,
           count(*) - count(s.id) AS inserted_rows, count(line_id) FILTER (s.id IS NOT NULL) AS overwritten_rows,
           {double(f"sum({decimal('m.cumulative_settlement')})")} AS settlement_sum
    FROM ({upsert_sql(_IN_RANGE)}) m LEFT JOIN settlement_observations s USING (point_name, obs_date)
    GROUP BY obs_month"""

REFRESH_POINTS_KEEP_HISTORY = f"""
    SELECT point_name, count(*) AS reading_count, min(obs_date) AS first_date, max(obs_date) AS last_date,
           point_name IN (SELECT point_name FROM ({TYPED_POINT_LINES}) WHERE point_name IS NOT NULL) AS had_feed_line
    FROM settlement_observations
    WHERE point_name NOT IN (SELECT point_name FROM ({CLEAN_POINTS}) WHERE {POINTS_WITHIN_TEXT_LIMITS}
                             UNION ALL SELECT point_name FROM survey_points WHERE NOT {POINTS_WITHIN_TEXT_LIMITS})
    GROUP BY point_name"""


def _run_status_sql(run: int) -> str:
    return f"""
        SELECT run_date, count(*) FILTER (accepted) AS files_accepted, count(*) FILTER (NOT accepted) AS files_refused,
               (SELECT count(*) FROM after_{run}) AS stored_readings,
               (SELECT count(*) FROM rated_{run} WHERE {risk_level("max_settlement")} = 'medium') AS medium_points,
               (SELECT count(*) FROM rated_{run} WHERE {risk_level("max_settlement")} = 'high') AS high_points,
               (SELECT point_name FROM rated_{run} WHERE max_settlement IS NOT NULL
                ORDER BY max_settlement DESC, point_name LIMIT 1) AS worst_point
        FROM (SELECT *, max(file_day) OVER () AS run_date FROM taken WHERE run = {run}) GROUP BY run_date"""


def _readings_after_run_sql(run: int, target_table: str) -> str:
    return upsert_sql(
        accepted_readings(
            files=f"file_id IN (SELECT file_id FROM taken WHERE run = {run})"
        ),
        target_table,
    )


DAILY_RUN_WITH_RETRY = f"""
    WITH taken AS (
        SELECT *, if(file_day = max(file_day) OVER (), 2, 1) AS run
        FROM (SELECT file_id, CAST(min(received_at) AS DATE) AS file_day FROM observation_feed GROUP BY file_id)
        JOIN ({FILE_LOAD_VERDICTS}) USING (file_id)),
    after_1 AS ({_readings_after_run_sql(1, "settlement_observations")}),
    after_2 AS ({_readings_after_run_sql(2, "after_1")}),
    rated_1 AS ({statistics(readings="after_1")}),
    rated_2 AS ({statistics(readings="after_2")})
    {_run_status_sql(1)} UNION ALL {_run_status_sql(2)}"""

RISK_CHANGES_AFTER_LOAD = f"""
    SELECT point_name, b.max_settlement AS old_max, a.max_settlement AS new_max,
           {risk_level("old_max")} AS old_risk, {risk_level("new_max")} AS new_risk
    FROM ({POINT_STATISTICS}) b JOIN ({statistics(readings=f"({upsert_sql(accepted_readings())})")}) a USING (point_name)
    WHERE old_risk <> new_risk"""

LOAD_GAUGE_READINGS = f"""
    WITH days AS (
        SELECT point_name, CAST(measured_at AS DATE) AS obs_date, cumulative_settlement AS gauged, reading_id
        FROM sensor_readings SEMI JOIN survey_points USING (point_name)
        WHERE measured_at IS NOT NULL AND cumulative_settlement IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY point_name, obs_date ORDER BY measured_at DESC, reading_id DESC) = 1),
    added AS (
        SELECT *, (SELECT arg_max(cumulative_settlement, s.obs_date) FROM settlement_observations s
                   WHERE s.point_name = days.point_name AND s.obs_date < days.obs_date) AS surveyed
        FROM days ANTI JOIN settlement_observations USING (point_name, obs_date))
    SELECT {_COLUMNS}, CAST(NULL AS BIGINT) AS reading_id FROM settlement_observations
    UNION ALL
    SELECT point_name, obs_date, NULL, {rounded_difference("gauged", "surveyed")}, gauged, NULL, reading_id
    FROM added"""
