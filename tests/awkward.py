"""Test data for a small survey network in which nearly every row is an edge case.

All data, including the malformed text, is synthetic.
"""

import datetime as dt
from random import Random

from tests.tables import BOM, LOADED_AT, READING_HEADER, RECEIVED_AT, day

_NBSP, _WIDE_SPACE = chr(0xA0), chr(0x3000)

_POINT_NAMES = (
    *(f"A-{n}" for n in range(1, 25)),
    *(f"B-x-{n:02d}" for n in range(1, 13)),
    *(
        "a-1",
        "007",
        "7",
        "O'K-1",
        "隧-1",
        "隧-2",
        "Ａ-1",
        "🚧-1",
        "%",
        "A -1",
        "N" * 20,
        '"q"-1',
        "#-1",
        "c,d-1",
    ),
)
_NEAR_ROAD_COORDS = ((106.5, 32.05), (106.504, 32.05))
_VALID_COORDS = (
    *_NEAR_ROAD_COORDS,
    (179.9985, -15.0),
    (-179.9985, -15.0),
    (0.0, 0.0),
    (40.0, 89.998),
    (-140.0, 89.998),
)
_INVALID_COORDS = ((None, 32.0), (106.5, None), (32.05, 106.5), (181.0, 0.0))
_CHAINAGES = (
    *(None, "", "NA", "bridge", "k0+100", "K0+100 ", "K1+250", "K0+1250"),
    *(f"K0+{50 * n:03d}" for n in range(24)),
)
_POINT_TYPES = (None, "", "plate", "Plate", "桩")
_SETTLEMENT_VALUES = (
    *(None, 0.0, -0.001, -0.005, -0.04, 1.005, 2.675, 20.125),
    *(35.0, 42.0, 44.994, 44.995, 45.0, 45.05, 49.996, 50.0, 61.25),
)
_RATES = (
    None,
    -30.0,
    -0.005,
    0.0,
    0.1,
    0.7,
    1.005,
    1.1,
    1.2,
    1.3,
    4.996,
    5.0,
    5.005,
    40.0,
)
_REMARKS = (
    *(None, "", "NA", " pad ", 'say "B"', "a,b"),
    *("two\nlines", "two\r\nlines", "cr\rhere", "back\\", "🚧" * 50, '"'),
)
_NUMBER_CELLS = (
    *(None, "", "NaN", " ", "abc", "1d", "0x1A", "inf", "1e999", "1,5", "１２"),
    *("+3.0", ".5", "5.", "4.5E+01", f"{_NBSP}50\t"),
)
_PERIOD_CELLS = (
    "1",
    "2.5",
    "3.5",
    "3.0",
    "-0.5",
    "2147483647.4",
    "2147483647.5",
    "3e9",
    "x",
    None,
)
_VALID_DATE_CELLS = (
    *("2024-01-01", "2024/1/1", " 2024-1-31T10:00:00 ", "2024-02-29"),
    *("2024-10-01", "2024-12-31 23:59:59", "1900-01-01"),
)
_INVALID_DATE_CELLS = (
    "null",
    "2025",
    "2025-03",
    "2025-02-30",
    "03/04/2025",
    "1899-12-31",
    "2024-01/01",
    "2024-01-01 24:00:00",
)
_CREWS = (None, "", "n/a", "crew", "crew ")
_ROAD_CLASSES = (
    *("motorway", "trunk", "primary", "secondary", "tertiary", "primary"),
    *("primary_link", "Primary", " trunk", None),
)
CSV_UPLOADS = (
    None,
    "",
    BOM,
    READING_HEADER,
    f"{BOM}\r\n\n{READING_HEADER}\r\nA-1,2024-01-01,1,1,9.5,\r\n\r\nA-1,2024/1/1,1,1,8\r\n",
    'remark,obs_date,"point_name",x,period,settlement_rate,cumulative_settlement,remark\n'
    '"a,""b""\nc",2024-01-01,A-2,,NA,"",3,z',
    f"{READING_HEADER}\nA-3,2024-01-01,1,1,1,ok,extra",
    f'{READING_HEADER}\nA-3,2024-01-01,1,1,1,"cut off',
    "Point_Name, obs_date,period,\n1,2,3",
    f"{READING_HEADER}\nnew-1,2024-01-01,1,1,1,\nA-4,2024-01-01,1,1,1,",
    f"{READING_HEADER}\nA-5,2024-01-01,1,1,1,{'x' * 51}",
    f'{READING_HEADER}\nA-5,2024-01-01,1,1,1,{"x" * 51}\n A-5,2024-01-01,2.5,1,,5" rod\n'
    "A-1,2024-01-01,,,,\n,2024-01-01\n \n",
)


def build(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    points = _generate_points(rng)
    return {
        "survey_points": points,
        "settlement_observations": _generate_readings(rng),
        "point_feed": _generate_point_lines(rng, points),
        "observation_feed": _generate_reading_lines(rng),
        "csv_uploads": [
            (10**12 * n, "sheet.csv", RECEIVED_AT, text)
            for n, text in enumerate(CSV_UPLOADS)
        ],
        "sensor_readings": _generate_messages(rng),
        "roads": _generate_roads(rng),
        "road_vertices": _generate_road_vertices(rng),
        "point_requests": _generate_requests(rng),
    }


def _generate_points(rng: Random) -> list[tuple]:
    points = []
    for point_id, name in zip(
        rng.sample(range(1, 500), len(_POINT_NAMES)), _POINT_NAMES
    ):
        lon, lat = rng.choice(_VALID_COORDS + _NEAR_ROAD_COORDS * 4)
        jittered = round(lon + rng.uniform(-0.0015, 0.0015), 6), round(
            lat + rng.uniform(-0.002, 0.002), 6
        )
        coords = rng.choices(
            [rng.choice(_INVALID_COORDS), (lon, lat), jittered], [1, 3, 8]
        )[0]
        elevation = rng.choice((None, 100.25))
        points.append(
            (
                point_id,
                name,
                rng.choice(_CHAINAGES),
                *coords,
                elevation,
                rng.choice(_POINT_TYPES),
                LOADED_AT,
            )
        )
    return points


def _generate_readings(rng: Random) -> list[tuple]:
    offsets = (
        -31,
        -15,
        0,
        14,
        15,
        25,
        30,
        35,
        59,
        105,
        150,
        151,
        180,
        274,
        330,
        344,
        345,
        365,
        430,
    )
    choices = (
        (None, 1, 2, 6, 7),
        _RATES + _RATES[6:10] * 3,
        _SETTLEMENT_VALUES,
        _REMARKS,
        (None, LOADED_AT),
    )
    keys = [
        (name, day(offset))
        for name in (*_POINT_NAMES, "ghost-1")
        for offset in rng.sample(offsets, rng.choice((0, 1, 2, 3, 6, 14)))
    ]
    return [(3 * n, *key, *map(rng.choice, choices)) for n, key in enumerate(keys, -2)]


def _generate_name_cell(rng: Random) -> str | None:
    name = rng.choice(_POINT_NAMES + ("A-1",) * 25)
    variants = [
        name,
        f" {name}\t",
        f"{_WIDE_SPACE}{name}{_NBSP}",
        rng.choice((None, "", " ", "nan")),
    ]
    return rng.choices(variants, [8, 1, 1, 1])[0]


def _generate_point_lines(rng: Random, points: list[tuple]) -> list[tuple]:
    lines = [("new-1", "K0+000", "106.5", "32", None, "two\r\nlines")]
    for _ in range(10):
        lines.append(
            (
                _generate_name_cell(rng),
                "K" * 11,
                rng.choice(_NUMBER_CELLS),
                rng.choice((None, "NA")),
                "1",
                "t" * 21,
            )
        )
    for _, name, *cells, _ in points[3:]:
        chainage, lon, lat, elevation, point_type = (
            None if cell is None else str(cell) for cell in cells
        )
        lines.append((name, chainage, lon, lat, elevation, point_type))
        if rng.random() < 0.4:
            other_lon = rng.choice(("abc", "106.51", "0"))
            other_elevation = rng.choice(_NUMBER_CELLS)
            lines.append(
                (f" {name} ", chainage, other_lon, "32.05", other_elevation, point_type)
            )
    line_ids = rng.sample(range(1000), len(lines))
    return [
        (line_id, *line, rng.choice(_CREWS)) for line_id, line in zip(line_ids, lines)
    ]


def _generate_reading_lines(rng: Random) -> list[tuple]:
    lines = []
    for line_id in rng.sample(range(-50, 10**13), 700):
        file_id = rng.randrange(30)
        delay = dt.timedelta(
            days=file_id % 4,
            hours=rng.choice((0, 1, 16)),
            microseconds=rng.choice((0, -1)),
        )
        name = "new-1" if rng.random() < 0.01 else _generate_name_cell(rng)
        date = rng.choice((None, *_INVALID_DATE_CELLS, *_VALID_DATE_CELLS * 3))
        remark = (
            "长" * 51 if rng.random() < 0.01 else rng.choice(_REMARKS + (None,) * 30)
        )
        random_cells = rng.choice(_PERIOD_CELLS), rng.choice(
            _NUMBER_CELLS + tuple(map(str, _SETTLEMENT_VALUES))
        )
        period, value = rng.choice([("1", "45"), random_cells])
        cells = (name, date, period, "1", value, remark, rng.choice(_CREWS))
        lines.append((line_id, file_id, RECEIVED_AT + delay, *cells))
    return lines


def _generate_messages(rng: Random) -> list[tuple]:
    # 02:30 on 9 March 2025 falls in the daylight saving time gap in some time zones.
    dst_gap_time = dt.datetime(2025, 3, 9, 2, 30)
    messages = []
    for reading_id in rng.sample(range(10**6), 300):
        name = rng.choice((None, "ghost-1", *_POINT_NAMES[:6], "A-1", "A-1"))
        event_time = dst_gap_time + dt.timedelta(
            hours=18 * rng.randrange(-8, 40), microseconds=rng.choice((0, 0, 1))
        )
        received_at = event_time + dt.timedelta(
            seconds=rng.choice((-1.5, 0, 0.999999, 86400 * 20))
        )
        measured_at = rng.choices([None, event_time], [1, 12])[0]
        messages += [
            (reading_id, name, measured_at, received_at, rng.choice(_SETTLEMENT_VALUES))
        ] * rng.choice((1, 1, 1, 2, 5))
    rng.shuffle(messages)
    return messages


def _generate_vertex(rng: Random) -> dict | None:
    vertex = {
        "lon": 106.499 + 0.0007 * rng.randrange(9),
        "lat": 32.048 + 0.0007 * rng.randrange(6),
    }
    return rng.choices([vertex, None, {**vertex, "lat": None}], [12, 1, 1])[0]


def _generate_roads(rng: Random) -> list[tuple]:
    polylines = [
        None,
        [],
        *(
            [_generate_vertex(rng) for _ in range(rng.choice((1, 2, 2, 3, 12)))]
            for _ in range(38)
        ),
    ]
    polylines += [polylines[-1], polylines[-2][::-1]]
    road_ids = rng.sample(range(99), len(polylines))
    return [
        (road_id, rng.choice(_ROAD_CLASSES), rng.choice((None, "route")), line)
        for road_id, line in zip(road_ids, polylines)
    ]


def _generate_road_vertices(rng: Random) -> list[tuple]:
    vertices = [_generate_vertex(rng) or {"lon": None, "lat": 1.0} for _ in range(70)]
    return [
        (
            rng.randrange(8),
            5 * rng.randrange(6),
            rng.choice(_ROAD_CLASSES),
            *vertex.values(),
        )
        for vertex in vertices
    ]


def _generate_requests(rng: Random) -> list[tuple]:
    names = (*_POINT_NAMES, None, " A-1", "A-%", "ghost-1", "A-1", "A-1")
    return [
        (n, rng.choice(names), rng.choice((None, None, -1.0, 0.0, 120.5, 5000.0)))
        for n in range(80)
    ]
