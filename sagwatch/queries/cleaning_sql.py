"""DuckDB reference queries for cross-checking ``sagwatch.queries.cleaning``."""

from sagwatch.queries.common_sql import (
    POINT_OUTCOMES,
    READING_OUTCOMES,
    day,
    number,
    reading_outcomes,
    text,
    with_distance,
)
from sagwatch.schemas import (
    POINT_COLUMNS,
    POINT_KEY,
    POINT_VALUES,
    READING_COLUMNS,
    READING_KEY,
)

_POINT_CELLS = (*POINT_COLUMNS, "crew")
_READING_CELLS = (*READING_COLUMNS, "crew")
_NUMBERS = (
    "x_coord",
    "y_coord",
    "h_initial",
    "period",
    "settlement_rate",
    "cumulative_settlement",
)
_PARSERS = {"obs_date": day, **dict.fromkeys(_NUMBERS, number)}


def _report_metrics_sql(columns: tuple[str, ...], dropped_outcomes: str) -> str:
    null_count_sql = " + ".join(
        f"CAST({column} IS NULL AS INTEGER)" for column in columns
    )
    return f"""
        count(*) FILTER (outcome = 'kept') AS total_rows,
        CAST(coalesce(sum({null_count_sql}) FILTER (outcome = 'kept'), 0) AS BIGINT) AS missing_cells,
        coalesce(missing_cells / nullif({len(columns)} * total_rows, 0), 0e0) AS missing_rate,
        count(*) FILTER (outcome IN ({dropped_outcomes})) AS dropped_rows,
        count(*) FILTER (outcome = 'deduped') AS deduped_rows"""


def _table_metrics_sql(
    table: str, key_columns: tuple[str, ...], columns: tuple[str, ...]
) -> str:
    non_null_count_sql = " + ".join(f"count({column})" for column in columns)
    return f"""
        SELECT '{table}' AS dataset, '{",".join(key_columns)}' AS primary_key, count(*) AS total_rows,
               total_rows - count(DISTINCT ({", ".join(key_columns)})) AS duplicate_rows,
               {len(columns)} * total_rows - ({non_null_count_sql}) AS missing_cells,
               coalesce(missing_cells / nullif({len(columns)} * total_rows, 0), 0e0) AS missing_rate,
               coalesce(duplicate_rows / nullif(total_rows, 0), 0e0) AS duplicate_rate
        FROM {table}"""


STORED_TABLE_QUALITY = f"""
    {_table_metrics_sql("survey_points", POINT_KEY, POINT_COLUMNS)}
    UNION ALL {_table_metrics_sql("settlement_observations", READING_KEY, READING_COLUMNS)}"""

CLEAN_POINTS = f"SELECT {', '.join(POINT_COLUMNS)}, line_id FROM ({POINT_OUTCOMES}) WHERE outcome = 'kept'"

CLEAN_OBSERVATIONS = f"SELECT {', '.join(READING_COLUMNS)}, line_id FROM ({READING_OUTCOMES}) WHERE outcome = 'kept'"

DISCARDED_LINES = f"""
    SELECT line_id, file_id,
           CASE outcome WHEN 'blank' THEN 'blank_name' WHEN 'dropped' THEN 'bad_date' ELSE 'superseded' END AS reason,
           CASE outcome WHEN 'deduped' THEN last_line_id END AS kept_line_id
    FROM ({READING_OUTCOMES}) WHERE outcome <> 'kept'"""

CORRECTION_HISTORY = f"""
    WITH lines AS (
        SELECT *, struct_pack(period, settlement_rate, cumulative_settlement, remark) AS content
        FROM ({READING_OUTCOMES}) WHERE outcome IN ('kept', 'deduped')),
    versions AS (
        SELECT * FROM lines
        QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY point_name, obs_date ORDER BY line_id))
    SELECT point_name, obs_date, CAST(row_number() OVER w AS INTEGER) AS version_no, period, settlement_rate,
           cumulative_settlement, remark, line_id, received_at AS valid_from, lead(received_at) OVER w AS valid_to
    FROM versions WINDOW w AS (PARTITION BY point_name, obs_date ORDER BY line_id)"""

QUALITY_REPORT = f"""
    SELECT dataset, primary_key, total_rows, CAST(0 AS BIGINT) AS duplicate_rows, missing_cells, missing_rate,
           0e0 AS duplicate_rate, dropped_rows, deduped_rows
    FROM (SELECT 'survey_points' AS dataset, 'point_name' AS primary_key,
                 {_report_metrics_sql(_POINT_CELLS, "'blank', 'dropped'")}
          FROM ({POINT_OUTCOMES})
          UNION ALL
          SELECT 'settlement_observations', 'point_name,obs_date', {_report_metrics_sql(_READING_CELLS, "'dropped'")}
          FROM ({READING_OUTCOMES}))"""

QUALITY_REPORT_HISTORY = f"""
    SELECT *, lag(missing_rate) OVER (ORDER BY report_date) AS previous_missing_rate
    FROM (SELECT CAST(received_at AS DATE) AS report_date, {_report_metrics_sql(_READING_CELLS, "'dropped'")}
          FROM ({reading_outcomes(per="CAST(received_at AS DATE)")}) GROUP BY report_date)"""

CLEANING_COUNTERS = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, crew, count(*) AS input_rows, count(*) FILTER (outcome = 'blank') AS blank_key_rows,
           count(*) FILTER (outcome = 'dropped') AS dropped_rows, count(*) FILTER (outcome = 'deduped') AS deduped_rows,
           count(*) FILTER (outcome = 'kept') AS kept_rows
    FROM ({outcomes}) GROUP BY crew"""
    for feed, outcomes in (
        ("point_feed", POINT_OUTCOMES),
        ("observation_feed", READING_OUTCOMES),
    )
)

COLUMN_MISSING = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, '{column}' AS column_name, count(*) AS total_rows,
           count(*) - count({text(column)}) AS missing_cells,
           coalesce(missing_cells / nullif(total_rows, 0), 0e0) AS missing_rate,
           count({text(column)}) - count({_PARSERS.get(column, text)(column)}) AS unreadable_cells
    FROM {feed}"""
    for feed, columns in (
        ("point_feed", _POINT_CELLS),
        ("observation_feed", _READING_CELLS),
    )
    for column in columns
)

RAW_DUPLICATE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, '{basis}' AS basis, count(*) AS total_rows,
           count(*) - count(DISTINCT [{", ".join(map(text, columns))}]) AS duplicate_rows,
           coalesce(duplicate_rows / nullif(total_rows, 0), 0e0) AS duplicate_rate
    FROM {feed}"""
    for feed, basis, columns in (
        ("point_feed", "key", POINT_KEY),
        ("point_feed", "row", _POINT_CELLS),
        ("observation_feed", "key", READING_KEY),
        ("observation_feed", "row", _READING_CELLS),
    )
)

_POINT_RULES = {
    "name_missing": "point_name IS NULL",
    "name_too_long": "length(point_name) > 20",
    "key_repeated": "point_name IS NOT NULL AND line_id < max(line_id) OVER (PARTITION BY point_name)",
    "chainage_too_long": "length(chainage) > 10",
    "type_too_long": "length(point_type) > 20",
}
_READING_RULES = {
    "name_missing": "point_name IS NULL",
    "name_too_long": "length(point_name) > 20",
    "key_repeated": "outcome = 'deduped'",
    "date_missing": "obs_date IS NULL",
    "remark_too_long": "length(remark) > 50",
}

CONSTRAINT_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, '{rule}' AS rule_name, count(*) AS violating_lines, min(line_id) AS first_line_id
    FROM (SELECT line_id, {condition} AS broken FROM ({outcomes})) WHERE broken"""
    for feed, outcomes, rules in (
        ("point_feed", POINT_OUTCOMES, _POINT_RULES),
        ("observation_feed", READING_OUTCOMES, _READING_RULES),
    )
    for rule, condition in rules.items()
)

FILE_LOAD_VERDICTS = f"""
    SELECT file_id, count(*) AS line_count, count(*) FILTER (outcome = 'kept') AS kept_rows,
           count(*) FILTER (outcome = 'kept' AND p.id IS NULL) AS unknown_point_rows,
           count(*) FILTER (outcome = 'kept' AND length(remark) > 50) AS long_remark_rows,
           unknown_point_rows + long_remark_rows = 0 AS accepted
    FROM ({reading_outcomes(per="file_id")}) LEFT JOIN survey_points p USING (point_name)
    GROUP BY file_id"""

ORPHAN_OBSERVATIONS = f"""
    SELECT point_name, obs_date, line_id, file_id,
           point_name IN (SELECT point_name FROM ({CLEAN_POINTS})) AS in_point_feed
    FROM ({READING_OUTCOMES})
    WHERE outcome = 'kept' AND point_name NOT IN (SELECT point_name FROM survey_points)"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN s.{name} IS DISTINCT FROM d.{name} THEN '{name}' END"
    for name in POINT_VALUES
)
_COMPARED_POINTS = f"""
    SELECT point_name, concat_ws(',', {_CHANGED_COLUMNS}) AS differing,
           CASE WHEN s.id IS NULL THEN 'added' WHEN d.line_id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
           if(abs(s.x_coord) <= 180, s.x_coord, NULL) AS lon1, if(abs(s.y_coord) <= 90, s.y_coord, NULL) AS lat1,
           if(abs(d.x_coord) <= 180, d.x_coord, NULL) AS lon2, if(abs(d.y_coord) <= 90, d.y_coord, NULL) AS lat2
    FROM survey_points s FULL JOIN ({CLEAN_POINTS}) d USING (point_name)"""

POINT_REGISTER_CHANGES = f"""
    SELECT point_name, change_type, if(change_type = 'changed', differing, NULL) AS changed_columns,
           distance_m AS moved_m
    FROM ({with_distance(_COMPARED_POINTS)})
    WHERE change_type <> 'changed' OR differing <> ''"""
