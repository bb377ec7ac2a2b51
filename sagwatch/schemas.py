"""Table schemas, keys and length limits. Settlement is in millimetres, positive downwards."""

POINT_KEY = ("point_name",)
POINT_VALUES = ("chainage", "x_coord", "y_coord", "h_initial", "point_type")
POINT_COLUMNS = POINT_KEY + POINT_VALUES

READING_KEY = ("point_name", "obs_date")
READING_VALUES = ("period", "settlement_rate", "cumulative_settlement", "remark")
READING_COLUMNS = READING_KEY + READING_VALUES

# Ingestion metadata on each feed record: arrival order, source file and arrival time.
ARRIVAL_COLUMNS = {
    "line_id": "bigint",
    "file_id": "bigint",
    "received_at": "timestamp_ntz",
}

# Maximum string lengths in the stored tables, in code points.
TEXT_LIMITS = {"point_name": 20, "chainage": 10, "point_type": 20, "remark": 50}

WGS84_SRID = 4326

POINTS_SCHEMA = """
    id bigint, point_name string, chainage string, x_coord double, y_coord double, h_initial double,
    point_type string, created_at timestamp_ntz
"""

READINGS_SCHEMA = """
    id bigint, point_name string, obs_date date, period int, settlement_rate double,
    cumulative_settlement double, remark string, created_at timestamp_ntz
"""

POINT_LINES_SCHEMA = """
    line_id bigint, point_name string, chainage string, x_coord string, y_coord string, h_initial string,
    point_type string, crew string
"""

READING_LINES_SCHEMA = """
    line_id bigint, file_id bigint, received_at timestamp_ntz, point_name string, obs_date string,
    period string, settlement_rate string, cumulative_settlement string, remark string, crew string
"""

UPLOADS_SCHEMA = (
    "upload_id bigint, file_name string, uploaded_at timestamp_ntz, csv_text string"
)

GAUGE_MESSAGES_SCHEMA = """
    reading_id bigint, point_name string, measured_at timestamp_ntz, received_at timestamp_ntz,
    cumulative_settlement double
"""

ROADS_SCHEMA = "road_id bigint, fclass string, name string, vertices array<struct<lon: double, lat: double>>"

ROAD_VERTICES_SCHEMA = "road_id bigint, seq int, fclass string, lon double, lat double"

POINT_REQUESTS_SCHEMA = "request_id bigint, point_name string, radius_m double"

INPUT_TABLES = {
    "survey_points": POINTS_SCHEMA,
    "settlement_observations": READINGS_SCHEMA,
    "point_feed": POINT_LINES_SCHEMA,
    "observation_feed": READING_LINES_SCHEMA,
    "csv_uploads": UPLOADS_SCHEMA,
    "sensor_readings": GAUGE_MESSAGES_SCHEMA,
    "roads": ROADS_SCHEMA,
    "road_vertices": ROAD_VERTICES_SCHEMA,
    "point_requests": POINT_REQUESTS_SCHEMA,
}

STORED_POINTS_SCHEMA = (
    f"{POINTS_SCHEMA}, geom struct<lon: double, lat: double, srid: int>"
)

# The three lineage IDs identify the source of the values: a streamed record, a CSV upload or a gauge message.
STORED_READINGS_SCHEMA = f"{READINGS_SCHEMA}, line_id bigint, upload_id bigint, reading_id bigint, obs_month date"

QUARANTINED_LINES_SCHEMA = f"source string, {READING_LINES_SCHEMA}, reason string"

PROCESSED_FILES_SCHEMA = "file_id bigint, run_date date, accepted boolean"

DAILY_RUNS_SCHEMA = """
    run_date date, files_accepted bigint, files_refused bigint, stored_readings bigint,
    medium_points bigint, high_points bigint, worst_point string
"""
