"""Shared SQL fragments for the DuckDB reference queries.

These use the simplest implementation of each result (exact decimals, whole-table windows, all-pairs joins) to stay
independent of the optimisations in the Spark code. They are meant for test-sized tables only.
"""

from sagwatch.functions.cells import MISSING_MARKERS

_MARKERS = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]+"


def text(cell: str) -> str:
    return f"(CASE WHEN {cell} NOT IN ({_MARKERS}) THEN {cell} END)"


def stripped(cell: str) -> str:
    return f"nullif(regexp_replace({text(cell)}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g'), '')"


def number(cell: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"TRY_CAST({stripped(cell)} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({stripped(cell)}, '{pattern}') AND isfinite({value}) THEN {value} END)"


def day(cell: str) -> str:
    pattern = r"(19|20)\d\d(-\d\d?-|/\d\d?/)\d\d?([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    value = f"TRY_CAST(replace(regexp_extract({stripped(cell)}, '^[^ T]+'), '/', '-') AS DATE)"
    return (
        f"(CASE WHEN regexp_full_match({stripped(cell)}, '{pattern}') THEN {value} END)"
    )


def decimal(value: str) -> str:
    return f"CAST(CAST({value} AS VARCHAR) AS DECIMAL(24, 9))"


def double(decimal_value: str) -> str:
    return f"CAST(CAST({decimal_value} AS VARCHAR) AS DOUBLE)"


def rounded(value: str) -> str:
    return double(f"round({decimal(value)}, 2)")


def rounded_difference(value: str, other: str) -> str:
    return double(f"round({decimal(value)} - {decimal(other)}, 2)")


def rounded_mean(value: str) -> str:
    """Build SQL for the mean to two decimals, rounding in integers because DuckDB averages decimals as doubles."""
    total = f"sum(CAST({decimal(value)} * 1000000000 AS HUGEINT))"
    count = f"nullif(count({value}), 0)"
    return f"(sign({total}) * ((2 * abs({total}) + {count} * 10000000) // (2 * {count} * 10000000)) / 1e2)"


def one_decimal(value: str) -> str:
    return f"CAST(round({decimal(value)}, 1) AS VARCHAR)"


def risk_level(max_settlement: str) -> str:
    return f"(CASE WHEN {max_settlement} >= 50 THEN 'high' WHEN {max_settlement} >= 45 THEN 'medium' ELSE 'low' END)"


def statistics(
    points: str = "survey_points", readings: str = "settlement_observations"
) -> str:
    return f"""
        SELECT p.point_name, p.chainage, p.x_coord, p.y_coord, count(o.obs_date) AS obs_count,
               {rounded_mean("cumulative_settlement")} AS avg_settlement,
               {rounded("max(cumulative_settlement)")} AS max_settlement,
               {rounded("min(cumulative_settlement)")} AS min_settlement,
               {rounded("last(cumulative_settlement ORDER BY obs_date)")} AS latest_settlement,
               max(cumulative_settlement) AS unrounded_max
        FROM {points} p LEFT JOIN {readings} o ON p.point_name = o.point_name
        GROUP BY p.point_name, p.chainage, p.x_coord, p.y_coord"""


def with_distance(pairs_sql: str) -> str:
    """Add ``distance_m`` between ``lon1, lat1`` and ``lon2, lat2`` using Vincenty's inverse formula on WGS84."""
    query = f"""
        SELECT *, 1e0 / 298.257223563 AS f, radians(lon2 - lon1) AS lam,
               atan((1 - f) * tan(radians(lat1))) AS u1, atan((1 - f) * tan(radians(lat2))) AS u2,
               0e0 AS arc, 0e0 AS sin_az, 0e0 AS mid, 0e0 AS c
        FROM ({pairs_sql})"""
    updates = (
        """atan2(sqrt((cos(u2) * sin(lam)) ^ 2 + (cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(lam)) ^ 2),
                 sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(lam)) AS arc""",
        "if(arc = 0, 0, cos(u1) * cos(u2) * sin(lam) / sin(arc)) AS sin_az",
        """if(abs(sin_az) >= 1, 0, cos(arc) - 2 * sin(u1) * sin(u2) / (1 - sin_az ^ 2)) AS mid,
           f / 16 * (1 - sin_az ^ 2) * (4 + f * (1 + 3 * sin_az ^ 2)) AS c""",
        """radians(lon2 - lon1)
           + (1 - c) * f * sin_az * (arc + c * sin(arc) * (mid + c * cos(arc) * (2 * mid ^ 2 - 1))) AS lam""",
    )
    for update in updates * 7:
        query = f"SELECT * REPLACE ({update}) FROM ({query})"
    return f"""
        WITH measured AS MATERIALIZED (
            SELECT *, (1 - sin_az ^ 2) * (1 / (1 - f) ^ 2 - 1) AS k,
                   k / 1024 * (256 + k * (-128 + k * (74 - 47 * k))) AS b,
                   6378137 * (1 - f) * (1 + k / 16384 * (4096 + k * (-768 + k * (320 - 175 * k))))
                   * (arc - b * sin(arc) * (mid + b / 4 * (cos(arc) * (2 * mid ^ 2 - 1)
                      - b / 6 * mid * (4 * sin(arc) ^ 2 - 3) * (4 * mid ^ 2 - 3)))) AS distance_m
            FROM ({query}))
        SELECT * FROM measured"""


def pairs_within(anchors: str, targets: str, radius: str) -> str:
    """Pair different points with valid coordinates at most ``radius`` metres apart, as structs ``a`` and ``t``."""
    has_valid_coords = "abs(x_coord) <= 180 AND abs(y_coord) <= 90"
    candidates_sql = f"""
        SELECT a, t, a.x_coord AS lon1, a.y_coord AS lat1, t.x_coord AS lon2, t.y_coord AS lat2
        FROM (SELECT * FROM {anchors} WHERE {has_valid_coords}) a
        JOIN (SELECT * FROM {targets} WHERE {has_valid_coords}) t
          ON t.y_coord BETWEEN a.y_coord - {radius} / 110000 AND a.y_coord + {radius} / 110000
        WHERE a.point_name <> t.point_name"""
    return f"SELECT a, t, distance_m FROM ({with_distance(candidates_sql)}) WHERE distance_m <= {radius}"


POINT_STATISTICS = statistics()

TYPED_POINT_LINES = f"""
    SELECT line_id, {stripped("point_name")} AS point_name, {text("chainage")} AS chainage,
           {number("x_coord")} AS x_coord, {number("y_coord")} AS y_coord, {number("h_initial")} AS h_initial,
           {text("point_type")} AS point_type, {text("crew")} AS crew,
           {text("raw.x_coord")} IS NOT NULL AND {text("raw.y_coord")} IS NOT NULL AS placed
    FROM point_feed raw"""

TYPED_READING_LINES = f"""
    SELECT * REPLACE (TRY_CAST(if(abs(period % 1) = 0.5, 2 * round(period / 2), round(period)) AS INTEGER) AS period)
    FROM (SELECT line_id, file_id, received_at, {stripped("point_name")} AS point_name, {day("obs_date")} AS obs_date,
                 {number("period")} AS period, {number("settlement_rate")} AS settlement_rate,
                 {number("cumulative_settlement")} AS cumulative_settlement,
                 {text("remark")} AS remark, {text("crew")} AS crew
          FROM observation_feed)"""


def reading_outcomes(per: str = "1") -> str:
    """Label each parsed reading line with its cleaning ``outcome``, deduplicating within each ``per`` group."""
    return f"""
        SELECT *, max(line_id) OVER (PARTITION BY {per}, point_name, obs_date) AS last_line_id,
               CASE WHEN point_name IS NULL THEN 'blank' WHEN obs_date IS NULL THEN 'dropped'
                    WHEN line_id < last_line_id THEN 'deduped' ELSE 'kept' END AS outcome
        FROM ({TYPED_READING_LINES})"""


POINT_OUTCOMES = f"""
    SELECT *, CASE WHEN point_name IS NULL THEN 'blank' WHEN NOT placed THEN 'dropped'
                   WHEN line_id < max(line_id) OVER (PARTITION BY point_name, placed) THEN 'deduped'
                   ELSE 'kept' END AS outcome
    FROM ({TYPED_POINT_LINES})"""

READING_OUTCOMES = reading_outcomes()
