"""Build the version history (SCD Type 2) of each reading from its corrections.

Most keys need only a window over their lines. However, a logger can send any number of lines for one
point and day, causing skew. These hot keys are range-partitioned into sorted slices, versioned within
each slice, and then reconciled across slice boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sagwatch.operators.cleaning import READING_FEED, get_valid_lines
from sagwatch.operators.joins import find_hot_keys
from sagwatch.operators.ordering import SLICE, range_partition_and_sort
from sagwatch.schemas import READING_KEY, READING_VALUES
from sagwatch.sources.scratch import checkpoint

_SLICE_KEY = [*READING_KEY, SLICE]


def correction_history(lines: DataFrame) -> DataFrame:
    """Return one row per version, valid from the arrival of its first line until the next version arrives.

    Consecutive duplicates do not start a new version, but reverting to older values does.
    """
    valid_lines = get_valid_lines(lines, READING_FEED).select(
        *READING_KEY,
        "line_id",
        F.col("received_at").alias("valid_from"),
        F.struct(*READING_VALUES).alias("values"),
    )
    hot_keys = checkpoint(find_hot_keys(valid_lines, READING_KEY, spread_by="line_id"))
    if hot_keys.isEmpty():
        versions = _build_versions(valid_lines, READING_KEY)
    else:
        non_skewed_lines = valid_lines.join(
            F.broadcast(hot_keys), list(READING_KEY), "left_anti"
        )
        skewed_lines = checkpoint(
            valid_lines.join(F.broadcast(hot_keys), list(READING_KEY), "left_semi")
        )
        versions = _build_versions(non_skewed_lines, READING_KEY).unionByName(
            _build_versions_by_slice(skewed_lines)
        )
    return versions.select(
        *READING_KEY, "version_no", "values.*", "line_id", "valid_from", "valid_to"
    )


def _build_versions(lines: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*partition_columns).orderBy("line_id")
    return (
        lines.withColumn(
            "repeats", F.col("values").eqNullSafe(F.lag("values").over(window))
        )
        .filter("NOT repeats")
        .drop("repeats")
        .withColumns(
            {
                "version_no": F.row_number().over(window),
                "valid_to": F.lead("valid_from").over(window),
            }
        )
    )


def _build_versions_by_slice(lines: DataFrame) -> DataFrame:
    slice_versions = checkpoint(
        _build_versions(
            range_partition_and_sort(lines, [*READING_KEY, "line_id"]), _SLICE_KEY
        )
    )
    # Safe to broadcast: there is at most one row per hot key plus one per slice boundary.
    return (
        slice_versions.join(
            F.broadcast(_compute_slice_boundaries(slice_versions)), _SLICE_KEY
        )
        .filter("version_no > 1 OR NOT continues")
        .withColumn("version_no", F.expr("int(version_no + shift)"))
        .withColumn("valid_to", F.coalesce("valid_to", "next_slice_from"))
        .drop(SLICE, "continues", "shift", "next_slice_from")
    )


def _compute_slice_boundaries(versions: DataFrame) -> DataFrame:
    """Compute the metadata needed to merge versions across slices, with one row per key and slice.

    ``continues`` is true if the slice's first version duplicates the previous slice's last version.
    ``shift`` is the offset from slice-local to per-key version numbers, and ``next_slice_from`` is the
    ``valid_to`` of the slice's last version.
    """
    slices = versions.groupBy(_SLICE_KEY).agg(
        F.count("*").alias("versions"),
        F.min_by(F.struct("values", "valid_from", "valid_to"), "line_id").alias(
            "first"
        ),
        F.max_by("values", "line_id").alias("last_values"),
    )
    window = Window.partitionBy(*READING_KEY).orderBy(SLICE)
    lookahead = (
        Window.partitionBy(*READING_KEY)
        .orderBy(F.desc(SLICE))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_version_count = F.col("versions") - F.col("continues").cast("int")
    first_change_at = F.when(F.col("continues"), F.col("first.valid_to")).otherwise(
        F.col("first.valid_from")
    )
    return slices.withColumn(
        "continues", F.col("first.values").eqNullSafe(F.lag("last_values").over(window))
    ).select(
        *_SLICE_KEY,
        "continues",
        (F.sum(new_version_count).over(window) - F.col("versions")).alias("shift"),
        F.last(first_change_at, ignorenulls=True)
        .over(lookahead)
        .alias("next_slice_from"),
    )
