"""DuckDB cross-checks of ``sagwatch.queries.spatial``."""

from sagwatch.queries.common_sql import (
    POINT_STATISTICS,
    decimal,
    pairs_within,
    risk_level,
    rounded_difference,
    rounded_mean,
)

_POINTS_WITH_VALID_COORDS = f"SELECT * FROM ({POINT_STATISTICS}) WHERE abs(x_coord) <= 180 AND abs(y_coord) <= 90"

_SECTION_POINTS = rf"""
    SELECT *, regexp_replace(point_name, '-[^-]*$', '') AS section_code,
           1000 * CAST(split_part(chainage[2:], '+', 1) AS BIGINT)
           + CAST(split_part(chainage, '+', 2) AS BIGINT) AS metres
    FROM ({POINT_STATISTICS})
    WHERE point_name LIKE '_%-%' AND regexp_full_match(chainage, 'K\d+\+\d+')"""

NEARBY_POINTS = f"""
    WITH anchors AS (SELECT * FROM point_requests JOIN survey_points USING (point_name))
    SELECT a.request_id, t.point_name, t.chainage, round(distance_m, 2) AS distance_m
    FROM ({pairs_within("anchors", "survey_points", "coalesce(a.radius_m, 500)")})"""

NEARBY_PAIRS = f"""
    SELECT a.point_name, t.point_name AS nearby_point, distance_m
    FROM ({pairs_within("survey_points", "survey_points", "500")})"""

NEAREST_POINTS = f"""
    WITH close AS ({NEARBY_PAIRS}),
    remote AS (
        SELECT * FROM survey_points
        WHERE point_name NOT IN (
            SELECT point_name FROM close WHERE distance_m < 499 GROUP BY ALL HAVING count(*) >= 3)),
    candidates AS (
        SELECT * FROM close ANTI JOIN remote USING (point_name)
        UNION ALL
        SELECT a.point_name, t.point_name, distance_m FROM ({pairs_within("remote", "survey_points", "50000")}))
    SELECT point_name,
           CAST(row_number() OVER (PARTITION BY point_name ORDER BY round(distance_m, 2), nearby_point) AS INTEGER)
           AS neighbour_no,
           nearby_point, distance_m
    FROM candidates QUALIFY neighbour_no <= 3"""

NEIGHBOURHOOD_CONTRAST = f"""
    WITH rated AS (SELECT * FROM ({_POINTS_WITH_VALID_COORDS}) WHERE max_settlement IS NOT NULL)
    SELECT point_name, max_settlement, count(distance_m) AS neighbour_count,
           count(*) FILTER (t.max_settlement >= 50) AS high_neighbours,
           {rounded_mean("t.max_settlement")} AS neighbour_mean,
           {rounded_difference("max_settlement", "neighbour_mean")} AS excess_mm
    FROM rated LEFT JOIN ({pairs_within("rated", "rated", "500")}) ON a.point_name = point_name
    GROUP BY point_name, max_settlement"""

ESTIMATE_UNOBSERVED_POINTS = f"""
    WITH sources AS (SELECT * FROM ({_POINTS_WITH_VALID_COORDS}) WHERE unrounded_max IS NOT NULL),
    unobserved AS (SELECT * FROM ({_POINTS_WITH_VALID_COORDS}) WHERE unrounded_max IS NULL)
    SELECT point_name, count(distance_m) AS source_count,
           sum(t.unrounded_max / greatest(distance_m, 1) ^ 2) / sum(1 / greatest(distance_m, 1) ^ 2) AS estimated_mm
    FROM unobserved LEFT JOIN ({pairs_within("unobserved", "sources", "500")}) ON a.point_name = point_name
    GROUP BY point_name"""

SETTLEMENT_GRID = f"""
    SELECT CAST(floor(100 * {decimal("x_coord")}) AS INTEGER) AS cell_x,
           CAST(floor(100 * {decimal("y_coord")}) AS INTEGER) AS cell_y,
           count(*) AS point_count, count(max_settlement) AS observed_points,
           count(*) FILTER (max_settlement >= 45) AS at_risk_points,
           {rounded_mean("max_settlement")} AS mean_mm, max(max_settlement) AS peak_mm
    FROM ({_POINTS_WITH_VALID_COORDS}) GROUP BY cell_x, cell_y"""

SUBSIDENCE_ZONES = f"""
    WITH RECURSIVE at_risk AS MATERIALIZED (SELECT * FROM ({_POINTS_WITH_VALID_COORDS}) WHERE max_settlement >= 45),
    links AS MATERIALIZED (
        SELECT a.point_name AS member, t.point_name AS linked FROM ({pairs_within("at_risk", "at_risk", "500")})),
    reached(point_name, member) AS (
        SELECT point_name, point_name FROM at_risk
        UNION SELECT point_name, linked FROM reached JOIN links USING (member))
    SELECT reached.point_name, min(member) AS zone_name, count(*) AS zone_points, max(max_settlement) AS zone_peak_mm
    FROM reached JOIN at_risk ON at_risk.point_name = member GROUP BY reached.point_name"""

SECTION_SUMMARY = f"""
    SELECT regexp_replace(point_name, '-[^-]*$', '') AS section_code, count(*) AS point_count,
           min(metres) AS from_m, max(metres) AS to_m, count(max_settlement) AS observed_points,
           count(*) FILTER ({risk_level("max_settlement")} = 'medium') AS medium_points,
           count(*) FILTER ({risk_level("max_settlement")} = 'high') AS high_points,
           {rounded_mean("max_settlement")} AS mean_mm, max(max_settlement) AS peak_mm,
           first(point_name ORDER BY max_settlement DESC, point_name) FILTER (max_settlement IS NOT NULL) AS worst_point
    FROM ({POINT_STATISTICS}) LEFT JOIN (SELECT point_name, metres FROM ({_SECTION_POINTS})) USING (point_name)
    WHERE point_name LIKE '_%-%' GROUP BY section_code"""

SECTION_REBOUNDS = f"""
    WITH steps AS (
        SELECT *, lag(cumulative_settlement) OVER (PARTITION BY point_name ORDER BY obs_date) AS previous
        FROM settlement_observations WHERE cumulative_settlement IS NOT NULL AND point_name LIKE '_%-%')
    SELECT regexp_replace(point_name, '-[^-]*$', '') AS section_code, obs_date, count(*) AS point_count,
           count(*) FILTER (change_mm < 0) AS risen_points, {rounded_mean("change_mm")} AS mean_change_mm,
           risen_points >= 3 AND risen_points > point_count / 2 AS suspect
    FROM (SELECT *, {rounded_difference("cumulative_settlement", "previous")} AS change_mm FROM steps)
    WHERE change_mm IS NOT NULL GROUP BY section_code, obs_date"""

DIFFERENTIAL_SETTLEMENT = f"""
    WITH pairs AS (
        SELECT point_name, lead(point_name) OVER w AS next_point, section_code,
               lead(metres) OVER w - metres AS spacing_m
        FROM ({_SECTION_POINTS}) WINDOW w AS (PARTITION BY section_code ORDER BY metres, point_name)
        QUALIFY next_point IS NOT NULL),
    latest AS (
        SELECT pairs.point_name, here.obs_date,
               {rounded_difference("there.cumulative_settlement", "here.cumulative_settlement")} AS difference_mm
        FROM pairs JOIN settlement_observations here USING (point_name)
        JOIN settlement_observations there ON there.point_name = next_point AND there.obs_date = here.obs_date
        WHERE difference_mm IS NOT NULL QUALIFY here.obs_date = max(here.obs_date) OVER (PARTITION BY pairs.point_name))
    SELECT *, difference_mm / nullif(spacing_m, 0) AS mm_per_m FROM pairs LEFT JOIN latest USING (point_name)"""

RISK_STRETCHES = f"""
    SELECT first(point_name ORDER BY metres, point_name) AS first_point,
           last(point_name ORDER BY metres, point_name) AS last_point,
           section_code, min(metres) AS from_m, max(metres) AS to_m, count(*) AS point_count,
           max(max_settlement) AS peak_mm
    FROM (SELECT *, row_number() OVER (PARTITION BY section_code ORDER BY metres, point_name)
                    - row_number() OVER (PARTITION BY section_code, max_settlement >= 45 ORDER BY metres, point_name)
                    AS island
          FROM ({_SECTION_POINTS}) WHERE max_settlement IS NOT NULL)
    WHERE max_settlement >= 45 GROUP BY section_code, island"""
