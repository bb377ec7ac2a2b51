"""Tests for the contents of exported files."""

import json

import pytest

from sagwatch.plans import exports
from sagwatch.queries import exports_sql
from sagwatch.queries.exports import export_training_sets
from sagwatch.sources.inputs import read_readings
from tests.compare import assert_same_rows
from tests.tables import (
    LOADED_AT,
    POINT_HEADER,
    READING_HEADER,
    points,
    readings,
    collect_sorted_rows,
    run_duckdb_sql,
    read_output_lines,
)

INSTRUCTION = (
    "你是施工监测数据分析助手，请根据输入的测点沉降统计信息，给出风险等级与监测建议。"
)
SERIES_AT_THRESHOLD = [
    5.95,
    13.92,
    17.92,
    23.68,
    28.79,
    36.43,
    37.09,
    39.17,
    40.95,
    41.94,
    44.2,
    45.0,
]


def read_samples(output):
    return {
        sample["meta"]["point_name"]: sample
        for sample in map(json.loads, read_output_lines(output.path))
    }


def test_training_samples(tmp_path):
    options = {
        "dataset_tag": "east",
        "figure_paths": ["curves.png"],
        "run_at": LOADED_AT,
    }
    outputs = exports.export_training_sets(
        points("A", "B"), readings(A=SERIES_AT_THRESHOLD), str(tmp_path), **options
    )
    question = "测点A，里程K0+000；观测期数12；平均沉降31.25mm；最大沉降45.0mm；期末沉降45.0mm。"
    answer = "风险等级：medium。\n建议：加密观测频率并复核施工工况。"
    meta = {
        "generated_at": "2023-12-01T08:00:00",
        "dataset": "east",
        "point_name": "A",
        "chainage": "K0+000",
        "obs_count": 12,
        "avg_settlement_mm": 31.25,
        "max_settlement_mm": 45.0,
        "final_settlement_mm": 45.0,
        "risk_rule": {"medium_ge_mm": 45, "high_ge_mm": 50},
        "figure_paths": ["curves.png"],
    }
    assert read_samples(outputs["eval"])["A"] == dict(
        question=question, answer=answer, label_risk="medium", meta=meta
    )
    assert read_samples(outputs["sft"])["A"] == dict(
        instruction=INSTRUCTION, input=question, output=answer, meta=meta
    )
    assert any(question in line for line in read_output_lines(outputs["eval"].path))

    unobserved_sample = read_samples(outputs["eval"])["B"]
    assert (
        unobserved_sample["question"]
        == "测点B，里程K0+000；观测期数0；平均沉降暂无数据；最大沉降暂无数据；期末沉降暂无数据。"
    )
    assert unobserved_sample["answer"] == "风险等级：low。\n建议：按计划继续常规监测。"
    assert (
        unobserved_sample["meta"]["avg_settlement_mm"],
        unobserved_sample["meta"]["max_settlement_mm"],
    ) == (None, 0.0)


@pytest.mark.parametrize(
    ("limit", "names"), [(2, {"A-100", "A-11"}), (0, {"A-100", "A-11", "A-2", "a-1"})]
)
def test_limit_selects_names_in_lexicographic_order(tmp_path, limit, names):
    outputs = exports.export_training_sets(
        points("a-1", "A-2", "A-11", "A-100"), readings(), str(tmp_path), limit
    )
    assert (
        set(read_samples(outputs["sft"])) == set(read_samples(outputs["eval"])) == names
    )
    assert "figure_paths" not in read_samples(outputs["sft"])["A-11"]["meta"]


def test_negative_limit_is_rejected(tmp_path):
    with pytest.raises(ValueError, match="negative"):
        exports.export_training_sets(points("A"), readings(), str(tmp_path), limit=-1)


def test_fine_tuning_set_matches_evaluation_samples(spark, awkward_dir):
    sft_df = export_training_sets(spark, awkward_dir)
    assert sft_df.select("generated_at").distinct().count() == 1
    expected_sql = f"""
        SELECT point_name, '{INSTRUCTION}' AS instruction, question AS input, answer AS output, chainage, obs_count,
               avg_settlement_mm, max_settlement_mm, final_settlement_mm, 45 AS medium_ge_mm, 50 AS high_ge_mm
        FROM ({exports_sql.EXPORT_EVAL_SET})"""
    assert_same_rows(
        sft_df.drop("generated_at").toArrow(), run_duckdb_sql(awkward_dir, expected_sql)
    )


def test_csv_export_matches_import_format(tmp_path):
    outputs = exports.export_tables_csv(
        points("007"), readings(A=[0.1 + 0.2]), str(tmp_path)
    )
    assert set(read_output_lines(outputs["survey_points"].path)) == {
        POINT_HEADER,
        "007,K0+000,108.5,36.4,100.0,plate",
    }
    expected_line = "A,2024-01-01,1,1.0,0.30000000000000004,"
    assert set(read_output_lines(outputs["settlement_observations"].path)) == {
        READING_HEADER,
        expected_line,
    }


def test_outlier_split_preserves_all_readings(spark, awkward_dir, tmp_path):
    readings_df = read_readings(spark, awkward_dir)
    outputs = exports.filter_outliers(readings_df, str(tmp_path))
    outliers_df = outputs["outliers"].read().drop("q1", "q3")
    assert not outliers_df.isEmpty()
    assert collect_sorted_rows(
        outliers_df.unionByName(outputs["remaining"].read())
    ) == collect_sorted_rows(readings_df)
