"""Order-dependent operations that stay parallel when a group, or the whole table, is too large for one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sagwatch.sources.scratch import checkpoint

SLICE = "_slice"
_PLACE_IN_SLICE = "_place_in_slice"

# ``monotonically_increasing_id`` stores the row index within a partition in its lowest 33 bits.
ROW_BITS = 33

# Maximum number of rows that a top-k may process in a single task.
TOP_K_LIMIT = 100_000


def row_index_in_partition() -> Column:
    """Return the zero-based row index within the partition. Checkpoint the result before relying on it."""
    return F.monotonically_increasing_id().bitwiseAND(2**ROW_BITS - 1)


def keep_last_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row that sorts last by ``order_by``.

    Spark also applies the limit before the shuffle, so a hot key shuffles one row per input partition.
    """
    desc_window = Window.partitionBy(*key).orderBy(*map(F.desc, order_by))
    return (
        rows.withColumn("_age", F.row_number().over(desc_window))
        .filter("_age = 1")
        .drop("_age")
    )


def range_partition_and_sort(
    rows: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    """Split the rows into range partitions of similar size, with the partition id in the ``SLICE`` column.

    A large group spans several partitions. Range boundaries are sampled, so a checkpoint keeps them stable.
    """
    return checkpoint(
        rows.repartitionByRange(*order_by).withColumn(SLICE, F.spark_partition_id())
    )


def add_sequential_index(rows: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Checkpoint the rows and number them consecutively in their current order. Collects one count per partition."""
    indexed = checkpoint(
        rows.withColumns(
            {SLICE: F.spark_partition_id(), _PLACE_IN_SLICE: row_index_in_partition()}
        )
    )
    sizes = dict(indexed.groupBy(SLICE).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=start
    )
    row_number = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{SLICE}] + {_PLACE_IN_SLICE}"
    )
    return indexed.withColumn(name, row_number).drop(SLICE, _PLACE_IN_SLICE)


def add_global_row_number(
    rows: DataFrame, order_by: Sequence[str | Column], name: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers without an unpartitioned window. ``order_by`` must define a total order."""
    return add_sequential_index(
        rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by), name, start
    )


def get_top_n_rows(
    rows: DataFrame, order_by: Sequence[str | Column], n: int, name: str
) -> DataFrame:
    """Return the first ``n`` rows with their one-based rank. ``order_by`` must define a total order."""
    if n > TOP_K_LIMIT:
        return add_global_row_number(rows, order_by, name).filter(F.col(name) <= n)
    return (
        rows.orderBy(*order_by)
        .limit(n)
        .withColumn(name, F.row_number().over(Window.orderBy(*order_by)))
    )


def running_total(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    name: str,
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` within each group, for groups of any size.

    Each partition computes a local running sum and adds the group's total from preceding partitions.
    The ``group_by`` and ``value_col`` columns must not be null.
    """
    partitioned = range_partition_and_sort(rows, [*group_by, *order_by])
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier partition, so this has at most one row per partition.
    offsets = (
        partitioned.groupBy(*group_by, SLICE)
        .agg(F.sum(value_col).alias("_subtotal"))
        .select(
            *group_by,
            SLICE,
            F.sum("_subtotal").over(preceding_window).alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    local_window = (
        Window.partitionBy(*group_by, SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(F.broadcast(offsets), [*group_by, SLICE], "left")
        .withColumn(
            name, F.sum(value_col).over(local_window) + F.coalesce("_carried", F.lit(0))
        )
        .drop(SLICE, "_carried")
    )
