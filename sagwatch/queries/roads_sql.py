"""DuckDB reference queries for ``sagwatch.queries.roads``."""

from sagwatch.queries.common_sql import POINT_STATISTICS, double

_IS_MAIN = "coalesce(fclass IN ('motorway', 'trunk', 'primary', 'secondary', 'tertiary'), false)"

# Published WGS84 values for the scaled rectifying radius and the Krueger series coefficients.
_RADIUS = "(0.9996e0 * 6367449.145823415e0)"
_ALPHA = {
    2: "8.377318206244698e-4",
    4: "7.608527773572307e-7",
    6: "1.197645503329453e-9",
    8: "2.429170607201358e-12",
}


def _project_to_utm_sql(source_sql: str) -> str:
    """Add ``east`` and ``north`` in UTM zone 48N to rows with ``lon`` and ``lat``."""
    east_terms = " + ".join(
        f"{alpha} * cos({k} * xi) * sinh({k} * eta)" for k, alpha in _ALPHA.items()
    )
    north_terms = " + ".join(
        f"{alpha} * sin({k} * xi) * cosh({k} * eta)" for k, alpha in _ALPHA.items()
    )
    return f"""
        SELECT *, 500000 + {_RADIUS} * (eta + {east_terms}) AS east, {_RADIUS} * (xi + {north_terms}) AS north
        FROM (SELECT *, 0.08181919084262149e0 AS e,
                     sinh(atanh(sin(radians(lat))) - e * atanh(e * sin(radians(lat)))) AS t,
                     atan2(t, cos(radians(lon - 105))) AS xi, atanh(sin(radians(lon - 105)) / sqrt(1 + t * t)) AS eta
              FROM ({source_sql}))"""


def _segments_sql(vertices_sql: str) -> str:
    """Add each vertex's distance to the next vertex and cumulative distance along the road, in metres and degrees."""
    return f"""
        SELECT *, coalesce(sum(step_m) OVER before, 0) AS start_m, coalesce(sum(step_deg) OVER before, 0) AS start_deg
        FROM (SELECT *, lead(east) OVER w - east AS d_east, lead(north) OVER w - north AS d_north,
                     lead(lon) OVER w - lon AS d_lon, lead(lat) OVER w - lat AS d_lat,
                     sqrt(d_east ^ 2 + d_north ^ 2) AS step_m, sqrt(d_lon ^ 2 + d_lat ^ 2) AS step_deg
              FROM ({_project_to_utm_sql(vertices_sql)}) WINDOW w AS (PARTITION BY road_id ORDER BY seq))
        WINDOW before AS (PARTITION BY road_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def _road_summaries_sql(vertices_sql: str) -> str:
    return f"""
        SELECT road_id, min(fclass) AS fclass, CAST(count(*) AS INTEGER) AS vertex_count,
               arg_min(lon, seq) AS start_lon, arg_min(lat, seq) AS start_lat,
               arg_max(lon, seq) AS end_lon, arg_max(lat, seq) AS end_lat,
               coalesce(sum(step_m ORDER BY step_m), 0) AS length_m
        FROM ({_segments_sql(vertices_sql)}) GROUP BY road_id"""


def _round_degrees_sql(degrees: str) -> str:
    return double(f"round(CAST(CAST({degrees} AS VARCHAR) AS DECIMAL(24, 18)), 6)")


_VERTICES = """
    SELECT road_id, fclass, seq, vertex.lon, vertex.lat
    FROM (SELECT road_id, fclass, unnest(vertices) AS vertex, generate_subscripts(vertices, 1) AS seq FROM roads)
    WHERE vertex.lon IS NOT NULL AND vertex.lat IS NOT NULL"""
_SEGMENTS = _segments_sql(_VERTICES)
_ROAD_SUMMARIES = _road_summaries_sql(_VERTICES)

ASSEMBLE_ROADS = _road_summaries_sql(
    """
    SELECT road_id, seq, min(fclass) AS fclass, min(lon) AS lon, first(lat ORDER BY lon, lat) AS lat
    FROM road_vertices WHERE lon IS NOT NULL AND lat IS NOT NULL GROUP BY road_id, seq"""
)

ROAD_LENGTHS = f"""
    SELECT road_id, CAST(count(seq) AS INTEGER) AS vertex_count, max(start_m) AS length_m,
           max(start_deg) * 111000 AS rough_length_m, {_IS_MAIN} AS is_main,
           coalesce(length_m > 100, false) AS meets_min_length
    FROM roads LEFT JOIN (SELECT * EXCLUDE (fclass) FROM ({_SEGMENTS})) USING (road_id) GROUP BY road_id, fclass"""

MAIN_ROAD = f"""
    SELECT road_id, name, fclass, length_m, length_m > 100 AS meets_min_length, count(*) OVER () AS candidate_count
    FROM ({_ROAD_SUMMARIES}) JOIN roads USING (road_id, fclass) WHERE {_IS_MAIN} ORDER BY length_m DESC, road_id LIMIT 1"""

LAYOUT_SUMMARY = f"""
    SELECT *, CAST(least(50, greatest(1, length_m // 50)) AS INTEGER) AS point_count,
           if(point_count = 1, 0, length_m // (point_count - 1)) AS spacing_m
    FROM (SELECT road_id, CAST(floor(length_m) AS BIGINT) AS length_m FROM ({_ROAD_SUMMARIES}))"""

POINT_LAYOUT = f"""
    WITH places AS (SELECT *, unnest(range(point_count)) AS i FROM ({LAYOUT_SUMMARY})),
    legs AS (SELECT *, max(start_deg) OVER (PARTITION BY road_id) AS span_deg FROM ({_SEGMENTS})),
    found AS (
        SELECT *, i / greatest(point_count - 1, 1) AS fraction, (fraction * span_deg - start_deg) / step_deg AS part
        FROM places JOIN legs USING (road_id) WHERE start_deg <= fraction * span_deg
        QUALIFY seq = max(seq) OVER (PARTITION BY road_id, i))
    SELECT road_id, printf('SP-%02d', i + 1) AS point_name,
           printf('K0+%03d', CAST(floor(fraction * length_m) AS BIGINT)) AS chainage,
           {_round_degrees_sql("lon + coalesce(part * d_lon, 0)")} AS x_coord,
           {_round_degrees_sql("lat + coalesce(part * d_lat, 0)")} AS y_coord, '沉降观测点' AS point_type
    FROM found"""

PLAN_MAIN_ROAD_SURVEY = f"""
    SELECT point_name, period, DATE '2024-01-01' + 30 * (period - 1) AS obs_date, road_id, chainage, x_coord, y_coord
    FROM (SELECT *, CAST(unnest(range(1, 13)) AS INTEGER) AS period
          FROM ({POINT_LAYOUT}) SEMI JOIN ({MAIN_ROAD}) USING (road_id))"""

_IN_ZONE = """
    SELECT point_name, x_coord AS lon, y_coord AS lat
    FROM survey_points WHERE abs(lon - 105) <= 30 AND abs(lat) <= 90"""

SNAP_POINTS_TO_ROADS = f"""
    WITH p AS MATERIALIZED ({_project_to_utm_sql(_IN_ZONE)}),
    s AS MATERIALIZED (SELECT * FROM ({_SEGMENTS}) WHERE step_m IS NOT NULL),
    nearest AS (
        SELECT point_name, road_id, p.east - s.east AS to_east, p.north - s.north AS to_north,
               if(step_m = 0, 0, least(1, greatest(0, (to_east * d_east + to_north * d_north) / step_m ^ 2))) AS foot,
               sqrt((to_east - foot * d_east) ^ 2 + (to_north - foot * d_north) ^ 2) AS offset_m,
               start_m + foot * step_m AS along_m
        FROM p JOIN s ON p.east BETWEEN s.east - step_m - 101 AND s.east + step_m + 101
        WHERE offset_m <= 100
        QUALIFY row_number() OVER (PARTITION BY point_name ORDER BY round(offset_m, 3), road_id, seq) = 1)
    SELECT point_name, road_id, offset_m, along_m FROM survey_points LEFT JOIN nearest USING (point_name)"""

ROAD_RISK_EXPOSURE = f"""
    SELECT road_id, count(point_name) AS point_count,
           count(*) FILTER (max_settlement >= 45 AND max_settlement < 50) AS medium_points,
           count(*) FILTER (max_settlement >= 50) AS high_points, max(max_settlement) AS peak_mm,
           first(point_name ORDER BY max_settlement DESC, point_name) FILTER (max_settlement IS NOT NULL) AS worst_point
    FROM roads LEFT JOIN ({SNAP_POINTS_TO_ROADS}) USING (road_id) LEFT JOIN ({POINT_STATISTICS}) USING (point_name)
    WHERE {_IS_MAIN} GROUP BY road_id"""

MAIN_ROAD_CORRIDORS = f"""
    WITH RECURSIVE main AS MATERIALIZED (SELECT * FROM ({_ROAD_SUMMARIES}) WHERE {_IS_MAIN}),
    ends AS (SELECT road_id, unnest([[start_lon, start_lat], [end_lon, end_lat]]) AS vertex FROM main),
    links AS MATERIALIZED (SELECT a.road_id AS member, b.road_id AS linked FROM ends a JOIN ends b USING (vertex)),
    reached(road_id, member) AS (
        SELECT road_id, road_id FROM main UNION SELECT road_id, linked FROM reached JOIN links USING (member))
    SELECT reached.road_id, min(member) AS corridor_id, count(*) AS corridor_roads, sum(length_m) AS corridor_length_m
    FROM reached JOIN main ON main.road_id = member GROUP BY reached.road_id"""
