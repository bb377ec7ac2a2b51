"""Test the CLI end to end, from CSV input to every output."""

import json

import pytest

from sagwatch.cli.main import main
from sagwatch.queries.catalog import QUERIES
from sagwatch.sources.outputs import get_latest_output
from sagwatch.sources.warehouse import Warehouse
from tests.tables import (
    BOM,
    POINT_HEADER,
    READING_HEADER,
    collect_sorted_rows,
    write_text,
    read_output_lines,
)

POINTS_CSV = f"{BOM}{POINT_HEADER}\nSP-01,K0+000,108.5,36.4,100,桩\nSP-02,K0+444,108.5,36.404,101,桩\n"
READINGS_CSV = f"{BOM}{READING_HEADER}\nSP-01,2024-01-01,1,6.19,6.19,\nSP-01,2024-01-31,2,44,50.19,需关注\n"


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Return a warehouse populated by one full pipeline run."""
    base_dir = tmp_path_factory.mktemp("cli")
    points_path = write_text(base_dir / "points.csv", POINTS_CSV)
    readings_path = write_text(base_dir / "readings.csv", READINGS_CSV)
    assert (
        main(
            [
                "run",
                f"{base_dir}/warehouse",
                "--points",
                points_path,
                "--readings",
                readings_path,
            ],
            spark,
        )
        == 0
    )
    return Warehouse(spark, f"{base_dir}/warehouse")


@pytest.fixture
def cli(spark, capsys):
    def run_cli(*args, status=0):
        assert main(list(map(str, args)), spark) == status
        return capsys.readouterr().out

    return run_cli


def test_full_run_writes_all_outputs(spark, loaded):
    expected = {
        "analysis": 4,
        "charts/curves": 2,
        "charts/histogram": 10,
        "charts/ranking": 2,
    }
    assert {
        name: get_latest_output(spark, loaded.path("output", name)).read().count()
        for name in expected
    } == expected
    samples_df = get_latest_output(
        spark, loaded.path("output/training/eval"), "json"
    ).read()
    assert collect_sorted_rows(samples_df, "meta.point_name", "label_risk") == [
        ("SP-01", "high"),
        ("SP-02", "low"),
    ]
    assert collect_sorted_rows(loaded.reports(), "dataset") == [
        ("settlement_observations",),
        ("survey_points",),
    ]


@pytest.mark.parametrize(
    ("command", "options", "shown"),
    [
        ("run", ["--stage", "training"], "training/sft"),
        ("analyse", [], "443.87"),
        ("trend", ["SP-01"], "50.19"),
        ("nearby", ["SP-02", "--radius", "450"], "SP-01"),
        (
            "sql",
            [
                "SELECT :n + sum(h_initial) FROM survey_points",
                "--param",
                "n:number=0.5",
            ],
            "201.5",
        ),
        ("query", ["risk_levels"], "high"),
        ("export-training", ["--limit", "1", "--high-mm", "60"], "training/eval"),
        ("superseded", [], "survey_points/v0000000001"),
        ("drift", [], "settlement_observations"),
    ],
)
def test_warehouse_commands_print_expected_output(cli, loaded, command, options, shown):
    assert shown in cli(command, loaded.root, *options)


@pytest.mark.parametrize(
    ("options", "figures"),
    [([], 3), (["--figure", "own.png"], 1), (["--no-figures"], 0)],
)
def test_training_samples_include_figure_paths_by_default(
    cli, loaded, tmp_path, options, figures
):
    cli("export-training", loaded.root, "--out", tmp_path, *options)
    assert (
        len(
            json.loads(read_output_lines(f"{tmp_path}/training/sft")[0])["meta"].get(
                "figure_paths", []
            )
        )
        == figures
    )


def test_daily_run_applies_custom_thresholds(spark, cli, tmp_path):
    cli(
        "import-points",
        tmp_path / "store",
        write_text(tmp_path / "points.csv", POINTS_CSV),
    )
    readings_path = write_text(tmp_path / "readings.csv", READINGS_CSV)
    cli("daily", tmp_path / "store", readings_path, "2099-01-01", "--high-mm", "60")
    warehouse = Warehouse(spark, tmp_path / "store")
    assert collect_sorted_rows(
        warehouse.daily_runs.read(), "files_accepted", "medium_points", "high_points"
    ) == [(1, 1, 0)]
    samples_df = get_latest_output(
        spark, warehouse.path("output/training/eval"), "json"
    ).read()
    assert collect_sorted_rows(
        samples_df, "label_risk", "meta.risk_rule.high_ge_mm"
    ) == [("low", 60), ("medium", 60)]


def test_stream_restart_preserves_output(cli, loaded, awkward_dir):
    command = (
        "stream",
        loaded.root,
        "gauge-sessions",
        f"{awkward_dir}/sensor_readings.parquet",
        "--show",
        1_000,
    )
    first_output = cli(*command)
    assert "ghost-1" in first_output
    assert sorted(cli(*command).splitlines()) == sorted(first_output.splitlines())


def test_lists_all_queries_with_descriptions(cli, loaded):
    assert all(query.__doc__ for query in QUERIES.values())
    assert [
        line.split(":")[0] for line in cli("query", loaded.root).splitlines()
    ] == list(QUERIES)


def test_csv_export_and_import_round_trip(spark, cli, loaded, tmp_path):
    paths = dict(
        line.split(": ")
        for line in cli("export-csv", loaded.root, "--out", tmp_path).splitlines()
    )
    cli(
        "import",
        tmp_path / "copy",
        paths["survey_points"],
        paths["settlement_observations"],
    )
    reimported = Warehouse(spark, tmp_path / "copy")
    metadata_columns = ("id", "created_at", "line_id")
    assert collect_sorted_rows(
        reimported.points.read().drop(*metadata_columns)
    ) == collect_sorted_rows(loaded.points.read().drop(*metadata_columns))
    assert collect_sorted_rows(
        reimported.readings.read().drop(*metadata_columns)
    ) == collect_sorted_rows(loaded.readings.read().drop(*metadata_columns))


def test_rejected_import_fails_run_before_writing_output(cli, tmp_path, caplog):
    points_path = write_text(
        tmp_path / "points.csv", POINTS_CSV.replace("SP-02", "X" * 21)
    )
    readings_path = write_text(tmp_path / "readings.csv", READINGS_CSV)
    cli(
        "run",
        tmp_path / "warehouse",
        "--points",
        points_path,
        "--readings",
        readings_path,
        status=1,
    )
    assert "1 with point_name over 20 characters" in caplog.text
    assert not (tmp_path / "warehouse" / "output").exists()


def test_invalid_paths_fail_with_error_message(cli, tmp_path, caplog):
    cli("analyse", tmp_path, status=1)
    cli("import-points", tmp_path, tmp_path / "absent.csv", status=1)
    assert "holds no register" in caplog.text and "absent.csv" in caplog.text


def test_plans_survey_from_road_layer(spark, cli, small_dir, empty_dir, tmp_path):
    options = ("--max-points", "3", "--periods", "2", "--save-to", tmp_path / "plan")
    cli("plan-survey", tmp_path, f"{small_dir}/roads.parquet", *options)
    assert get_latest_output(spark, f"{tmp_path}/plan").read().count() == 6
    cli("plan-survey", tmp_path, f"{empty_dir}/roads.parquet", status=1)
