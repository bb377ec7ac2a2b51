"""DuckDB reference queries for ``sagwatch.queries.forecasts``."""

TREND_FORECAST = """
    SELECT point_name, last_date, count(*) AS reading_count,
           30 * covar_pop(cumulative_settlement, day) / var_pop(day) AS mm_per_period,
           avg(cumulative_settlement) + mm_per_period / 30 * (30 - avg(day)) AS forecast_mm
    FROM (SELECT *, max(obs_date) OVER (PARTITION BY point_name) AS last_date, obs_date - last_date AS day
          FROM settlement_observations WHERE cumulative_settlement IS NOT NULL)
    WHERE day >= -180 GROUP BY point_name, last_date HAVING count(*) >= 3"""
