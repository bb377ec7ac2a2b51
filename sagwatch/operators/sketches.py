"""Single-pass approximate aggregations. Groups are merged as fixed-size sketches, so hot keys cause no skew."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sagwatch.operators.cleaning import READING_FEED, get_valid_lines
from sagwatch.operators.series import filter_non_null_rate
from sagwatch.schemas import READING_KEY
from sagwatch.session import get_shuffle_partitions

RATE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Per-partition sketches are merged into this many intermediate groups before the final merge.
_MERGE_GROUPS = 64


def estimate_rate_quantiles(readings: DataFrame, accuracy: int = 4_000) -> DataFrame:
    """Estimate the monthly median and upper percentiles of the rate, with rank error at most ``1 / accuracy``."""
    estimates = F.percentile_approx(
        "settlement_rate", list(RATE_QUANTILES.values()), accuracy
    )
    quantiles = (
        estimates[index].alias(name) for index, name in enumerate(RATE_QUANTILES)
    )
    return (
        filter_non_null_rate(readings)
        .select("obs_date", "settlement_rate")
        # One task merges all of a month's sketches, so their count must not grow with the number of input splits.
        .repartition(get_shuffle_partitions(readings.sparkSession))
        .groupBy(F.trunc("obs_date", "month").alias("obs_month"))
        .agg(F.count("*").alias("rate_count"), *quantiles)
    )


def estimate_feed_cardinality(lines: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Estimate distinct points and readings per arrival date, and cumulative distinct readings to that date.

    HyperLogLog with 2^15 registers has a standard error of 0.6%. The window merges one sketch per day.
    """
    daily_sketches = (
        get_valid_lines(lines, READING_FEED)
        .withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy(F.to_date("received_at").alias("received_on"), "group")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("point_name", precision_bits).alias("points"),
            F.hll_sketch_agg(F.xxhash64(*READING_KEY), precision_bits).alias("keys"),
        )
        .groupBy("received_on")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_union_agg("points").alias("points"),
            F.hll_union_agg("keys").alias("keys"),
        )
    )
    keys_to_date = F.hll_union_agg("keys").over(Window.orderBy("received_on"))
    return daily_sketches.select(
        "received_on",
        "line_count",
        F.hll_sketch_estimate("points").alias("approx_points"),
        F.hll_sketch_estimate("keys").alias("approx_keys"),
        F.hll_sketch_estimate(keys_to_date).alias("approx_keys_to_date"),
    )


def find_frequent_points(lines: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy hitters: all point names on at least ``min_share`` of the named lines, and none below half of that.

    A frequent-items sketch with m counters has a maximum error of 3.5 / m of the lines. It is sized to keep
    the error below ``min_share / 4``, and the reporting threshold is ``0.75 * min_share``.
    """
    num_counters = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    return (
        lines.select(READING_FEED.read("point_name").alias("name"))
        .filter("name IS NOT NULL")
        .withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(
            F.count("*").alias("lines"),
            F.expr(f"approx_top_k_accumulate(name, {num_counters})").alias("sketch"),
        )
        # Without a grouping key an empty partition emits an empty sketch, which Spark cannot serialise.
        .groupBy(F.lit(True))
        .agg(
            F.sum("lines").alias("named_lines"),
            F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        )
        .select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")), "named_lines"
        )
        .toDF("point_name", "approx_lines", "named_lines")
        .filter(F.col("approx_lines") >= 0.75 * min_share * F.col("named_lines"))
    )
