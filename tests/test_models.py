"""Check statistical and ML models against brute-force results, simple baselines and held-out data."""

import numpy as np
import pandas as pd
import pytest

from sagwatch.models import surface
from sagwatch.models.curve_shapes import curve_shape_clusters
from tests.tables import create_df, readings


def stored(data_dir, required_columns):
    readings_pdf = pd.read_parquet(f"{data_dir}/settlement_observations.parquet")
    return readings_pdf.dropna(subset=required_columns).sort_values(
        ["point_name", "obs_date"]
    )


def to_pandas_by_point_name(df):
    return df.toArrow().to_pandas().set_index("point_name").sort_index()


def roc_auc(scores, is_positive):
    return (
        np.sign(
            scores[is_positive].to_numpy()[:, None] - scores[~is_positive].to_numpy()
        ).mean()
        + 1
    ) / 2


def test_all_four_clusters_are_used_when_most_curves_are_identical():
    series = {
        f"P{n}": [float(max(n - 89, 0) * period) for period in range(12)]
        for n in range(100)
    }
    clusters = to_pandas_by_point_name(curve_shape_clusters(readings(**series)))[
        "cluster_no"
    ]
    assert set(clusters) == {1, 2, 3, 4}
    assert set(clusters[[f"P{n}" for n in range(90)]]) == {1}


STATISTICS_SCHEMA = "x_coord double, y_coord double, max_settlement double, point_name string, chainage string"


@pytest.mark.parametrize("gap_cells", [14, 120])
def test_surface_covers_section_gap_with_highest_std_error_in_gap(gap_cells):
    observed_cells = [*range(6), *range(6 + gap_cells, 12 + gap_cells)]
    section_rows = [
        (108.0025 + n / 200, 36.0525, 40.0 + n % 6 + n % 2, f"S-{n}", f"K{n}+000")
        for n in observed_cells
    ]
    cells_pdf = (
        surface.settlement_surface(create_df(STATISTICS_SCHEMA, section_rows))
        .filter("cell_y = 7210")
        .toArrow()
        .to_pandas()
    )
    std_errors = cells_pdf.set_index(cells_pdf["cell_x"] - 21_600)["std_error_mm"].loc[
        range(12 + gap_cells)
    ]
    assert std_errors[6 + gap_cells // 2] == pytest.approx(std_errors.max(), rel=0.01)
    assert std_errors.drop(observed_cells).min() > std_errors[observed_cells].max()


@pytest.mark.parametrize("west", [108.0, 179.9])
def test_surface_recovers_known_field_within_error_bounds(west):
    def true_settlement(lon, lat):
        return 40 + 8 * np.sin(((lon - west + 180) % 360) * 60) + 6 * np.cos(lat * 50)

    rng = np.random.default_rng(0)
    lon = (west + rng.uniform(0, 0.25, 900) + 180) % 360 - 180
    lat = rng.uniform(36, 36.25, 900)
    observations = zip(lon, lat, true_settlement(lon, lat) + rng.normal(0, 0.5, 900))
    stats_df = create_df(STATISTICS_SCHEMA, list(observations))
    cells_pdf = surface.settlement_surface(stats_df).toArrow().to_pandas()
    assert not cells_pdf.duplicated(["cell_x", "cell_y"]).any()
    assert cells_pdf["point_count"].sum() == 900

    empty_cells_pdf = cells_pdf.query("point_count == 0")
    errors = empty_cells_pdf["estimate_mm"] - true_settlement(
        empty_cells_pdf["lon"], empty_cells_pdf["lat"]
    )
    is_near_points = (
        (empty_cells_pdf["lon"] - west + 0.015) % 360 < 0.28
    ) & empty_cells_pdf["lat"].between(35.985, 36.265)
    assert errors[is_near_points].std() < 0.3 * true_settlement(lon, lat).std()
    assert (errors.abs() < 2 * empty_cells_pdf["std_error_mm"]).mean() > 0.9
    assert (
        empty_cells_pdf["std_error_mm"].mean()
        > cells_pdf.query("point_count > 0")["std_error_mm"].mean()
    )
    assert 0 < cells_pdf["needs_point"].sum() == empty_cells_pdf["needs_point"].sum()
