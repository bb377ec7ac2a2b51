"""DuckDB cross-checks of ``sagwatch.queries.streams``: each stream's expected result after processing all input."""

from sagwatch.queries.cleaning_sql import CLEAN_OBSERVATIONS
from sagwatch.queries.common_sql import (
    TYPED_READING_LINES,
    risk_level,
    rounded,
    rounded_difference,
    rounded_mean,
)
from sagwatch.queries.loading_sql import VALID_READINGS, upsert_sql

_COMPLETE = "point_name IS NOT NULL AND measured_at IS NOT NULL AND cumulative_settlement IS NOT NULL"
_MESSAGES = f"SELECT DISTINCT * FROM sensor_readings WHERE {_COMPLETE}"
_FIRST_VALUE = "first(cumulative_settlement ORDER BY measured_at, reading_id)"
_LAST_VALUE = "last(cumulative_settlement ORDER BY measured_at, reading_id)"

STREAM_INGEST_OBSERVATIONS = upsert_sql(VALID_READINGS)

STREAM_POINT_RISK = f"""
    SELECT point_name, count(*) AS obs_count, {rounded_mean("cumulative_settlement")} AS avg_settlement,
           {rounded("max(cumulative_settlement)")} AS max_settlement,
           {rounded("last(cumulative_settlement ORDER BY obs_date)")} AS final_settlement,
           {risk_level("max_settlement")} AS risk_level
    FROM ({CLEAN_OBSERVATIONS}) GROUP BY point_name"""

STREAM_FEED_QUALITY = f"""
    SELECT date_trunc('hour', received_at) AS window_start, count(*) AS line_count,
           count(*) - count(point_name) AS blank_names, count(point_name) - count(id) AS unknown_points,
           count(*) - count(obs_date) AS bad_dates, count(*) - count(cumulative_settlement) AS missing_values
    FROM ({TYPED_READING_LINES}) LEFT JOIN survey_points USING (point_name) GROUP BY window_start"""

STREAM_SENSOR_ARCHIVE = f"""
    SELECT DISTINCT reading_id, point_name, measured_at, cumulative_settlement,
           CASE WHEN NOT ({_COMPLETE}) THEN 'incomplete'
                WHEN id IS NULL THEN 'unknown_point' ELSE 'archived' END AS outcome,
           CAST(floor((epoch_us(received_at) - epoch_us(measured_at)) / 1e6) AS BIGINT) AS delay_s
    FROM sensor_readings LEFT JOIN survey_points USING (point_name)"""

STREAM_SENSOR_DAILY = f"""
    SELECT point_name, CAST(measured_at AS DATE) AS obs_date, {_LAST_VALUE} AS cumulative_settlement,
           count(*) AS message_count, min(m.cumulative_settlement) AS min_mm, max(m.cumulative_settlement) AS max_mm
    FROM ({_MESSAGES}) m GROUP BY point_name, obs_date"""

STREAM_THRESHOLD_ALERTS = f"""
    SELECT point_name, risk_level, chainage, reading_id, measured_at, cumulative_settlement
    FROM ({_MESSAGES}) JOIN survey_points USING (point_name)
    JOIN (VALUES ('medium', 45), ('high', 50)) levels(risk_level, from_mm)
      ON {rounded("cumulative_settlement")} >= from_mm
    QUALIFY row_number() OVER (PARTITION BY point_name, risk_level ORDER BY measured_at, reading_id) = 1"""

STREAM_SLIDING_RATE = f"""
    SELECT point_name, window_start, count(*) AS message_count,
           {rounded_difference(_LAST_VALUE, _FIRST_VALUE)} AS rise_mm, rise_mm >= 5 AS watch
    FROM (SELECT *, CAST(measured_at AS DATE) - CAST(unnest(range(30)) AS INTEGER) AS window_start FROM ({_MESSAGES}))
    WHERE (window_start - DATE '1970-01-01') % 5 = 0 GROUP BY point_name, window_start HAVING count(*) >= 2"""

STREAM_SENSOR_SESSIONS = """
    WITH signs AS (
        SELECT *, measured_at > lag(measured_at) OVER (PARTITION BY point_name ORDER BY measured_at) + INTERVAL 36 HOURS
               AS after_outage
        FROM (SELECT DISTINCT * FROM sensor_readings WHERE point_name IS NOT NULL AND measured_at IS NOT NULL))
    SELECT point_name, min(measured_at) AS first_at, max(measured_at) AS last_at, count(*) AS message_count,
           count(*) - count(cumulative_settlement) AS null_values
    FROM (SELECT *, count(*) FILTER (after_outage) OVER (PARTITION BY point_name ORDER BY measured_at) AS spell
          FROM signs)
    GROUP BY point_name, spell"""
