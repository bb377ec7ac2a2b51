"""Check geodesic distances and the UTM projection against published reference values."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from sagwatch.functions import geodesy, polylines
from tests.tables import create_df


@pytest.mark.parametrize(
    ("start", "end", "metres"),
    [
        pytest.param((108.5, 36.4), (108.5, 36.404), 443.87, id="north"),
        pytest.param((108.5, 36.4), (108.505, 36.4), 448.53, id="east"),
        pytest.param(
            (108.5, 36.4), (108.5, 36.4045), 499.35, id="over 500 m on a sphere"
        ),
        pytest.param(
            (179.999, 0.0), (-179.999, 0.0), 222.64, id="across the 180th meridian"
        ),
        pytest.param((0.0, 89.999), (180.0, 89.999), 223.39, id="across the pole"),
        pytest.param(
            (180.0, 10.0), (-180.0, 10.0), 0.0, id="two spellings of one place"
        ),
        pytest.param((0.0, 0.0), (1.0, 0.0), 111_319.49, id="a degree of the equator"),
        pytest.param((0.0, 0.0), (0.0, 90.0), 10_001_965.729, id="a quarter meridian"),
        pytest.param(
            (0.0, -30.0), (179.8, 29.9), 19_989_832.828, id="nearly antipodal"
        ),
        pytest.param((0.0, 0.0), (180.0, 0.0), 20_003_931.459, id="antipodal"),
    ],
)
def test_geodesic_distance(start, end, metres):
    endpoints_df = create_df(
        "lon double, lat double, to_lon double, to_lat double",
        [(*start, *end), (*end, *start)],
    )
    ecef_df = endpoints_df.withColumns(
        geodesy.to_ecef("lon", "lat") | geodesy.to_ecef("to_lon", "to_lat", "near_")
    )
    assert [
        row[0] for row in ecef_df.select(geodesy.geodesic_m()).collect()
    ] == pytest.approx([metres] * 2, abs=0.005)


def test_utm_projection(spark):
    path_df = spark.range(1).selectExpr(
        "array(struct(108.5D AS x, 36.4D AS y), struct(105D AS x, 0D AS y)) AS degrees"
    )
    projected = path_df.select(F.inline(polylines.utm_path("degrees"))).collect()
    assert [*projected[0], *projected[1]] == pytest.approx(
        [813_904.196, 4_034_009.382, 500_000, 0], abs=0.001
    )


def test_central_meridian_supports_zones_1_to_60():
    assert [polylines.central_meridian(zone) for zone in (1, 48, 60)] == [
        -177,
        105,
        177,
    ]
    with pytest.raises(ValueError, match="61"):
        polylines.central_meridian(61)


def test_exclusive_prefix_sums_of_short_and_long_arrays():
    rows = [
        ([float(i % 7) for i in range(1, size + 1)],)
        for size in (*range(10), 16, 17, 20_000)
    ]
    sums_df = create_df("lengths array<double>", rows).select(
        "lengths", polylines.exclusive_prefix_sums(F.col("lengths"))
    )
    for lengths, prefix_sums in sums_df.collect():
        assert prefix_sums == list(accumulate(lengths, initial=0.0))[:-1]
