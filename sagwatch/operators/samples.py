"""Rule-labelled text samples, one per point, for fine-tuning a language model to classify settlement risk.

The evaluation set contains the same samples as the fine-tuning set under different field names. It checks
that a model has learnt the rule; it is not held-out data.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sagwatch.functions.millimetres import format_trimmed_decimal
from sagwatch.functions.rules import RiskRule
from sagwatch.operators.ordering import get_top_n_rows
from sagwatch.operators.summary import risk_levels

# Prompt and response templates, with full-width punctuation.
INSTRUCTION = (
    "你是施工监测数据分析助手，请根据输入的测点沉降统计信息，给出风险等级与监测建议。"
)
QUESTION = "测点%s，里程%s；观测期数%d；平均沉降%s；最大沉降%s；期末沉降%s。"
NO_DATA = "暂无数据"
ANSWER = "风险等级：%s。\n建议：%s。"
ROUTINE_ADVICE = "按计划继续常规监测"
AT_RISK_ADVICE = "加密观测频率并复核施工工况"

DEFAULT_DATASET_TAG = "settlement"


def limit_points_by_name(points: DataFrame, limit: int | None) -> DataFrame:
    """Return the first ``limit`` points in lexicographic name order, or all points if ``limit`` is 0 or ``None``."""
    if limit is not None and limit < 0:
        raise ValueError(f"the limit must not be negative, but is {limit}")
    return (
        get_top_n_rows(points, ["point_name"], limit, "_place").drop("_place")
        if limit
        else points
    )


def build_labelled_samples(
    statistics: DataFrame,
    run_at: dt.datetime,
    dataset_tag: str = DEFAULT_DATASET_TAG,
    figure_paths: Sequence[str] = (),
    rule: RiskRule = RiskRule(),
) -> DataFrame:
    """Build the evaluation set: ``question``, ``answer``, ``label_risk`` and ``meta`` for each point.

    ``meta.figure_paths`` is omitted when no figure paths are given.
    """
    question = F.format_string(
        QUESTION,
        "point_name",
        F.coalesce("chainage", F.lit(NO_DATA)),
        "obs_count",
        *map(
            _format_with_unit, ("avg_settlement", "max_settlement", "final_settlement")
        ),
    )
    advice = F.when(F.col("risk_level") == "low", ROUTINE_ADVICE).otherwise(
        AT_RISK_ADVICE
    )
    thresholds = F.struct(
        F.lit(rule.medium_mm).alias("medium_ge_mm"),
        F.lit(rule.high_mm).alias("high_ge_mm"),
    )
    meta = F.struct(
        F.lit(run_at.isoformat(timespec="seconds")).alias("generated_at"),
        F.lit(dataset_tag).alias("dataset"),
        "point_name",
        "chainage",
        "obs_count",
        F.col("avg_settlement").alias("avg_settlement_mm"),
        F.coalesce("max_settlement", F.lit(0.0)).alias("max_settlement_mm"),
        F.col("final_settlement").alias("final_settlement_mm"),
        thresholds.alias("risk_rule"),
    )
    if figure_paths:
        meta = meta.withField("figure_paths", F.lit(list(figure_paths)))
    return risk_levels(statistics, rule).select(
        question.alias("question"),
        F.format_string(ANSWER, "risk_level", advice).alias("answer"),
        F.col("risk_level").alias("label_risk"),
        meta.alias("meta"),
    )


def as_fine_tuning_set(samples: DataFrame) -> DataFrame:
    """Convert samples to the fine-tuning schema: ``instruction``, ``input``, ``output`` and ``meta``."""
    with_instruction = samples.select(
        F.lit(INSTRUCTION).alias("instruction"), "question", "answer", "meta"
    )
    return with_instruction.withColumnsRenamed(
        {"question": "input", "answer": "output"}
    )


def _format_with_unit(statistic: str) -> Column:
    return F.coalesce(
        F.concat(format_trimmed_decimal(F.col(statistic)), F.lit("mm")), F.lit(NO_DATA)
    )
