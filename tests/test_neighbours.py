"""Check distance joins against all-pairs results for coincident, dense, sparse and distant points."""

from random import Random

import pytest
from pyspark.sql import functions as F

from sagwatch.functions.geodesy import AXES
from sagwatch.operators import neighbours, proximity
from tests.tables import START_DATE, create_df, points, write_tables


def generate_random_coords(count, extent_deg, seed=0):
    rng = Random(seed)
    return [
        (108.5 + rng.uniform(0, extent_deg), 36.4 + rng.uniform(0, extent_deg))
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def uneven_dir(tmp_path_factory):
    coords = (
        [(108.5, 36.4)] * 60
        + generate_random_coords(60, 1e-6)
        + generate_random_coords(150, 0.01)
        + generate_random_coords(60, 0.1)
        + generate_random_coords(20, 3)
    )
    rng = Random(1)
    return write_tables(
        tmp_path_factory.mktemp("uneven"),
        survey_points=[(n, f"P{n}", None, *coord) for n, coord in enumerate(coords)],
        settlement_observations=[
            (n, f"P{n}", START_DATE, 1, 1.0, rng.choice((None, 7.5, 46.0, 52.25)))
            for n in range(350)
        ],
        point_requests=[
            (n, f"P{7 * n}", rng.choice((0.0, 0.05, 300.0, 9e3, 4e5)))
            for n in range(50)
        ],
    )


def test_dense_cluster_is_aggregated_without_materialising_all_pairs():
    cluster_df = create_df(
        "x_coord double, y_coord double", generate_random_coords(5_000, 0.0005)
    )
    sites_df = proximity.add_cartesian_coordinates(cluster_df).select(
        *AXES, F.lit(1).alias("sites")
    )
    joined_df = proximity.join_neighbour_groups(sites_df, 500, {"sites": F.sum})
    row_count, pair_count = joined_df.agg(F.count("*"), F.sum("near_sites")).first()
    assert pair_count == 5_000**2
    assert row_count <= 8 * 5_000


def test_points_near_returns_neighbours_within_radius():
    points_df = points(
        ("A", 108.5, 36.4),
        ("in", 108.5, 36.4045),
        ("out", 108.5, 36.4046),
        "twin",
        ("lost", None, 1.0),
    )
    assert neighbours.points_near(points_df, "A").drop("chainage").collect() == [
        ("twin", 0.0),
        ("in", 499.35),
    ]
    assert neighbours.points_near(points_df, "lost").isEmpty()
    assert neighbours.points_near(points_df, "unknown").isEmpty()
