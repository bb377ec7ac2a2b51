"""DuckDB reference queries for ``sagwatch.queries.series``."""

from sagwatch.queries.common_sql import (
    POINT_STATISTICS,
    decimal,
    double,
    risk_level,
    rounded_difference,
    rounded_mean,
)

_POINT_DATE_WINDOW = "(PARTITION BY point_name ORDER BY obs_date)"

POINT_TRENDS = """
    SELECT request_id, obs_date, point_name,
           CAST(row_number() OVER (PARTITION BY request_id ORDER BY obs_date) AS INTEGER) AS row_no,
           cumulative_settlement, settlement_rate
    FROM point_requests JOIN settlement_observations USING (point_name)"""

LATEST_READINGS = """
    SELECT point_name, obs_date, period, settlement_rate, cumulative_settlement, remark,
           CAST(max(obs_date) OVER () - obs_date AS INTEGER) AS days_behind
    FROM settlement_observations QUALIFY obs_date = max(obs_date) OVER (PARTITION BY point_name)"""

RATE_ALERTS = """
    SELECT point_name, obs_date, settlement_rate,
           CASE WHEN settlement_rate < 5 THEN '正常' WHEN settlement_rate >= 5 THEN '需关注' END AS rate_status
    FROM settlement_observations"""

RUNNING_SETTLEMENT = f"""
    SELECT point_name, obs_date, floored_rate, {double("round(total, 2)")} AS running_total,
           {double("round(floored, 2)")} AS floored_total,
           {double(f"round({decimal('cumulative_settlement')} - total, 2)")} AS drift
    FROM (SELECT *, if(settlement_rate < 0.1, 1e-1, settlement_rate) AS floored_rate,
                 sum({decimal("settlement_rate")}) OVER {_POINT_DATE_WINDOW} AS total,
                 sum({decimal("floored_rate")}) OVER {_POINT_DATE_WINDOW} AS floored
          FROM settlement_observations)"""

OBSERVATION_CALENDAR = """
    WITH due AS (
        SELECT *, DATE '2024-01-01' + 30 * (period - 1) AS due_date
        FROM (SELECT point_name, CAST(unnest(range(1, 13)) AS INTEGER) AS period FROM survey_points))
    SELECT due.point_name, due.period, due_date,
           first(obs_date ORDER BY abs(obs_date - due_date), obs_date) AS observed_on
    FROM due LEFT JOIN settlement_observations o
      ON o.point_name = due.point_name AND obs_date BETWEEN due_date - 15 AND due_date + 14
    GROUP BY due.point_name, due.period, due_date"""

SURVEY_GAPS = f"""
    SELECT point_name, obs_date AS last_date, lead(obs_date) OVER {_POINT_DATE_WINDOW} AS next_date,
           CAST(coalesce(next_date, max(obs_date) OVER ()) - obs_date AS INTEGER) AS gap_days
    FROM settlement_observations QUALIFY gap_days > 45"""

PHASE_RATES = f"""
    SELECT point_name, count(early) AS construction_count, {rounded_mean("early")} AS construction_rate,
           count(late) AS stable_count, {rounded_mean("late")} AS stable_rate, stable_rate < construction_rate AS slowed
    FROM (SELECT point_name, if(period <= 6, settlement_rate, NULL) AS early,
                 if(period > 6, settlement_rate, NULL) AS late
          FROM settlement_observations)
    GROUP BY point_name"""

STABILITY_VERDICTS = """
    SELECT point_name, max(obs_date) AS last_date, min(obs_date) FILTER (calm_from_here) AS calm_since,
           count(*) FILTER (calm_from_here) AS calm_readings, calm_readings >= 3 AS stable
    FROM (SELECT *, bool_and(abs(settlement_rate) <= 2) OVER (PARTITION BY point_name ORDER BY obs_date DESC)
                    AS calm_from_here
          FROM settlement_observations WHERE settlement_rate IS NOT NULL)
    GROUP BY point_name"""

FOLLOWUP_SCHEDULE = f"""
    WITH points AS (
        SELECT point_name, {risk_level("max_settlement")} AS risk_level,
               (SELECT max(obs_date) FROM settlement_observations o
                WHERE o.point_name = p.point_name AND cumulative_settlement IS NOT NULL) AS last_date,
               (SELECT max(obs_date) FROM settlement_observations) AS today
        FROM ({POINT_STATISTICS}) p)
    SELECT point_name, risk_level, last_date,
           coalesce(last_date + CASE risk_level WHEN 'high' THEN 7 WHEN 'medium' THEN 15 ELSE 30 END, today)
           AS due_date,
           CAST(greatest(today - due_date, 0) AS INTEGER) AS days_overdue
    FROM points"""

JUMPS_AND_REBOUNDS = f"""
    SELECT point_name, obs_date, lag(obs_date) OVER {_POINT_DATE_WINDOW} AS previous_date,
           {rounded_difference("cumulative_settlement", f"lag(cumulative_settlement) OVER {_POINT_DATE_WINDOW}")} AS change_mm,
           if(change_mm < 0, 'rebound', 'jump') AS event_type
    FROM settlement_observations WHERE cumulative_settlement IS NOT NULL QUALIFY change_mm < 0 OR change_mm >= 10"""

ALERT_EPISODES = f"""
    SELECT point_name, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*) AS reading_count,
           max(settlement_rate) AS peak_rate, {double(f"sum({decimal('settlement_rate')})")} AS total_mm,
           end_date = max(last_date) AS ongoing
    FROM (SELECT *, max(obs_date) OVER (PARTITION BY point_name) AS last_date,
                 row_number() OVER {_POINT_DATE_WINDOW}
                 - row_number() OVER (PARTITION BY point_name, settlement_rate >= 5 ORDER BY obs_date) AS island
          FROM settlement_observations WHERE settlement_rate IS NOT NULL)
    WHERE settlement_rate >= 5 GROUP BY point_name, island"""

RESAMPLED_SERIES = """
    WITH known AS (
        SELECT point_name, obs_date, cumulative_settlement AS mm FROM settlement_observations WHERE mm IS NOT NULL),
    days AS (
        SELECT point_name,
               CAST(unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY)) AS DATE) AS grid_date
        FROM known GROUP BY point_name),
    grid AS (SELECT * FROM days WHERE (grid_date - DATE '2024-01-01') % 30 = 0)
    SELECT g.point_name, grid_date,
           if(b.obs_date = grid_date, b.mm, b.mm + (a.mm - b.mm) * (grid_date - b.obs_date) / (a.obs_date - b.obs_date))
           AS settlement_mm,
           b.obs_date = grid_date AS measured
    FROM grid g
    ASOF JOIN known b ON g.point_name = b.point_name AND grid_date >= b.obs_date
    ASOF JOIN known a ON g.point_name = a.point_name AND grid_date <= a.obs_date"""

RATE_OUTLIERS = f"""
    WITH quartiles AS (
        SELECT period, list(settlement_rate ORDER BY settlement_rate) AS rates,
               rates[(len(rates) + 3) // 4] AS q1, rates[(3 * len(rates) + 3) // 4] AS q3
        FROM settlement_observations WHERE settlement_rate IS NOT NULL GROUP BY period)
    SELECT point_name, obs_date, period, settlement_rate, q1, q3
    FROM settlement_observations JOIN quartiles USING (period)
    WHERE {decimal("settlement_rate")} NOT BETWEEN 4 * {decimal("q1")} - 3 * {decimal("q3")}
                                               AND 4 * {decimal("q3")} - 3 * {decimal("q1")}"""

SENSOR_SURVEY_AGREEMENT = f"""
    SELECT o.point_name, obs_date, reading_id, measured_at,
           {rounded_difference("s.cumulative_settlement", "o.cumulative_settlement")} AS difference_mm
    FROM settlement_observations o JOIN sensor_readings s
      ON s.point_name = o.point_name AND CAST(measured_at AS DATE) BETWEEN obs_date - 3 AND obs_date
    WHERE difference_mm IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY o.point_name, obs_date ORDER BY measured_at DESC, reading_id DESC) = 1"""
