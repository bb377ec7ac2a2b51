"""Tests for measuring roads, generating survey points and reading road layers."""

import json
from random import Random

import pytest

from sagwatch.functions.rules import Calendar
from sagwatch.operators import roads
from sagwatch.operators.roads import LayoutConfig
from sagwatch.operators.snapping import snap_points
from sagwatch.plans.survey_plan import (
    NoMainRoadError,
    plan_survey,
    export_survey_points,
)
from sagwatch.queries.roads import snap_points_to_roads
from sagwatch.queries.roads_sql import SNAP_POINTS_TO_ROADS
from sagwatch.sources.road_layers import read_road_features, read_road_layer
from tests.compare import assert_same_rows, get_query_plan
from tests.tables import (
    BOM,
    POINT_HEADER,
    READING_HEADER,
    create_df,
    points,
    collect_sorted_rows,
    run_duckdb_sql,
    write_tables,
    write_text,
    read_output_lines,
)


def make_northward_road(road_id, fclass, end_lat):
    """Build a road record running north from the equator along the UTM zone's central meridian."""
    return (
        road_id,
        fclass,
        None,
        [{"lon": 105.0, "lat": 0.0}, {"lon": 105.0, "lat": end_lat}],
    )


@pytest.fixture
def layer():
    rows = [
        make_northward_road(1, "primary", 1.0),
        make_northward_road(2, "trunk", 0.0005),
        make_northward_road(3, "primary_link", 2.0),
    ]
    return create_df("roads", rows)


def test_selects_longest_main_road_even_below_min_length(layer):
    assert collect_sorted_rows(roads.select_main_road(layer)) == [
        (1, None, "primary", pytest.approx(110_530.16, abs=0.01), True, 2)
    ]
    assert collect_sorted_rows(
        roads.select_main_road(layer.filter("road_id > 1")),
        "road_id",
        "meets_min_length",
    ) == [(2, False)]


def test_generated_points_span_full_road_length(layer):
    point_rows = collect_sorted_rows(
        roads.generate_road_points(layer.filter("road_id < 3")),
        "road_id",
        "point_name",
        "chainage",
        "y_coord",
    )
    assert point_rows[:2] == [
        (1, "SP-01", "K0+000", 0.0),
        (1, "SP-02", "K0+2255", 0.020408),
    ]
    assert point_rows[49:] == [
        (1, "SP-50", "K0+110530", 1.0),
        (2, "SP-01", "K0+000", 0.0),
    ]


def test_point_layout_is_configurable(layer):
    layout = LayoutConfig(interval_m=10, max_points=3, start_chainage_m=990)
    point_rows = collect_sorted_rows(
        roads.generate_road_points(layer.filter("road_id = 2"), layout),
        "point_name",
        "chainage",
    )
    assert dict(point_rows) == {
        "SP-01": "K0+990",
        "SP-02": "K0+1017",
        "SP-03": "K0+1045",
    }


def test_point_generation_does_not_shuffle(layer):
    assert "Exchange" not in get_query_plan(roads.generate_road_points(layer))


def test_point_snaps_to_middle_of_long_segment(layer):
    snapped_df = snap_points(
        points(("beside", 105.0005, 0.5), ("too far", 105.001, 0.5)), layer
    )
    assert collect_sorted_rows(
        snapped_df, "point_name", "road_id", "offset_m", "along_m"
    ) == [
        (
            "beside",
            1,
            pytest.approx(55.64, abs=0.01),
            pytest.approx(55_265.04, abs=0.01),
        ),
        ("too far", None, None, None),
    ]


def test_snapping_in_dense_road_network_matches_brute_force(
    spark, tmp_path, as_if_large
):
    rng = Random(0)

    def generate_coord(extent_deg):
        return {
            "lon": 106 + rng.uniform(0, extent_deg),
            "lat": 32 + rng.uniform(0, extent_deg),
        }

    data_dir = write_tables(
        tmp_path,
        roads=[
            (n, None, None, [generate_coord(0.001) for _ in range(3)])
            for n in range(60)
        ],
        survey_points=[
            (n, f"P{n}", None, *generate_coord(0.001 if n % 3 else 0.003).values())
            for n in range(600)
        ],
    )
    assert_same_rows(
        snap_points_to_roads(spark, data_dir).toArrow(),
        run_duckdb_sql(data_dir, SNAP_POINTS_TO_ROADS),
    )


def test_plan_survey_writes_csv_templates(layer, tmp_path):
    plan_survey(
        layer.filter("road_id > 1"), str(tmp_path), calendar=Calendar(periods=2)
    )
    assert set(read_output_lines(tmp_path)) == {
        *(BOM + POINT_HEADER, "SP-01,K0+000,105.0,0.0,,沉降观测点"),
        *(BOM + READING_HEADER, "SP-01,2024-01-01,1,,,", "SP-01,2024-01-31,2,,,"),
    }


def test_plan_survey_fails_without_main_road(layer, tmp_path):
    with pytest.raises(NoMainRoadError):
        plan_survey(layer.filter("road_id = 3"), str(tmp_path))


def test_road_layer_is_identical_across_input_formats(spark, tmp_path):
    road_df = create_df("roads", [make_northward_road(1, "primary", 1.0)])
    road_df.write.parquet(str(tmp_path / "lines"))
    road_df.write.json(str(tmp_path / "json"))
    vertices_df = create_df(
        "road_vertices", [(1, 9, "primary", 105.0, 1.0), (1, 2, None, 105.0, 0.0)]
    )
    vertices_df.write.parquet(str(tmp_path / "vertices"))
    feature = {
        "type": "Feature",
        "properties": {"osm_id": 1, "fclass": "primary"},
        "geometry": {"type": "LineString", "coordinates": [[105, 0], [105, 1]]},
    }
    write_text(tmp_path / "features", json.dumps(feature))
    for name, file_format in {
        "lines": "parquet",
        "vertices": "parquet",
        "json": "json",
        "features": "geojson",
    }.items():
        assert (
            read_road_layer(spark, str(tmp_path / name), file_format).collect()
            == road_df.collect()
        )


def test_points_span_multipart_road_and_skip_gaps(spark, tmp_path):
    geometries = [
        {
            "type": "MultiLineString",
            "coordinates": [[[105, 0], [105, 0.0008]], [], [[105, 1.0008], [105, 1]]],
        },
        {"type": "LineString", "coordinates": [[105, 2], [105, 2.001]]},
        {"type": "Point", "coordinates": [105, 3]},
    ]
    features = (
        {"properties": {"osm_id": n, "fclass": "primary"}, "geometry": g}
        for n, g in enumerate(geometries)
    )
    roads_df = read_road_features(
        spark, write_text(tmp_path / "layer", "\n".join(map(json.dumps, features)))
    )
    points_df = export_survey_points(roads_df, f"{tmp_path}/all")
    assert collect_sorted_rows(
        points_df, "feature_id", "chainage", "part_count", "part_no", "y_coord"
    ) == [
        (0, "K0+000", 2, 1, 0.0),
        (0, "K0+088", 2, 1, 0.0008),
        (0, "K0+176", 2, 2, 1.0),
        (1, "K0+000", 1, 1, 2.0),
        (1, "K0+110", 1, 1, 2.001),
    ]
    assert set(
        collect_sorted_rows(plan_survey(roads_df, f"{tmp_path}/longest"), "road_id")
    ) == {(0,)}
    headers = {
        csv_path.read_text("utf-8").partition("\n")[0]
        for csv_path in tmp_path.rglob("part-*.csv")
    }
    assert headers == {
        f"{BOM}{header}"
        for header in (f"feature_id,{POINT_HEADER}", POINT_HEADER, READING_HEADER)
    }
