"""Skew-resistant equi-joins for data where a single key holds a large share of the rows.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle, and
it relies on input size, a poor predictor of many-to-many join cost. These joins count rows per key first
and salt the hottest keys. Salting affects only partitioning, never the result. Salts are row hashes
rather than random numbers, so task retries are deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from sagwatch.session import get_shuffle_partitions

# A lookup table is broadcast if it is within both limits.
BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 64 * 2**20

# Maximum number of salted keys, which bounds the hot-key broadcast. All other keys are joined unsalted.
MAX_HOT_KEYS = 10_000

# Target rows per key and task, for many-to-one and many-to-many joins respectively.
ROWS_PER_SALT = 100_000
ROWS_PER_BLOCK = 1_000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str,
    spread_by: str,
    max_bytes: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table, using a broadcast join if it is small and a salted join otherwise.

    The lookup is evaluated first to get its size, so it should be stored, checkpointed or a plain scan.
    ``max_bytes``, if given, overrides ``BROADCAST_BYTES``.
    """
    if fits_broadcast(lookup, max_bytes):
        return rows.join(F.broadcast(lookup), list(key), how)
    return salted_join(rows, lookup, key, how, spread_by)


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Check in a single pass whether the DataFrame is within the broadcast row and byte limits."""
    row_bytes = " + ".join(map(_byte_size_sql, df.schema))
    row_count, total_bytes = df.selectExpr(
        "count(*)", f"coalesce(sum({row_bytes}), 0)"
    ).first()
    return row_count <= BROADCAST_ROWS and total_bytes <= (
        BROADCAST_BYTES if max_bytes is None else max_bytes
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str,
    spread_by: str,
    fans_out: bool = False,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a ``lookup`` with one row per key, or a few hundred if ``fans_out`` is set.

    Rows with a hot key are salted by a hash of the ``spread_by`` column, and their lookup rows are
    replicated for each salt. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    key = list(key)
    hot_keys = F.broadcast(find_hot_keys(rows, key, spread_by, fans_out))
    num_salts = F.coalesce("_salts", F.lit(1))
    # Rows with a null join key never match. Salt them too, or they would all go to the same task.
    has_key = F.expr(" AND ".join(f"{column} IS NOT NULL" for column in key))
    salt = F.when(has_key, F.pmod(F.hash(spread_by), num_salts)).otherwise(
        F.hash(spread_by)
    )
    salted_rows = (
        rows.join(hot_keys, key, "left").withColumn("_salt", salt).drop("_salts")
    )
    salted_lookup = (
        lookup.join(hot_keys, key, "left")
        .withColumn("_salt", _explode_split_ids(num_salts))
        .drop("_salts")
    )
    return salted_rows.join(salted_lookup, [*key, "_salt"], how).drop("_salt")


def find_hot_keys(
    rows: DataFrame, key: Sequence[str], spread_by: str, fans_out: bool = False
) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` keys with too many rows for one task, with their salt count in ``_salts``.

    Row counts need not be exact, so they are estimated from a sample selected by hashing ``spread_by``.
    """
    rows_per_salt = ROWS_PER_BLOCK if fans_out else ROWS_PER_SALT
    sample_interval = max(rows_per_salt // 100, 1)
    sampled = rows.filter(f"pmod(xxhash64({spread_by}), {sample_interval}) = 0").dropna(
        subset=list(key)
    )
    key_counts = sampled.groupBy(*key).agg(
        F.expr(f"count(*) * {sample_interval} AS _rows")
    )
    hot_keys = _top_hot_keys(
        key_counts.filter(f"_rows > {rows_per_salt}"), key, F.col("_rows")
    )
    return hot_keys.select(
        *key, _split_count(rows, "_rows", rows_per_salt).alias("_salts")
    )


def block_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on a key that may have many distinct rows on either or both sides.

    Both sides of a hot key are split into blocks, and the block pairs are distributed across tasks.
    The partition count is fixed because AQE would coalesce partitions with small input but large output.
    """
    skewed_counts = _count_rows_by_key(left, right, key).filter(
        f"greatest(_left, _right) > {ROWS_PER_BLOCK}"
    )
    block_counts = (
        _split_count(left, side, ROWS_PER_BLOCK).alias(side)
        for side in ("_left", "_right")
    )
    hot_keys = F.broadcast(
        _top_hot_keys(
            skewed_counts, [key], F.expr("(_left + 1D) * (_right + 1D)")
        ).select(key, *block_counts)
    )
    block_key = [key, "_left_block", "_right_block"]

    def assign_blocks(rows: DataFrame, this_side: str, other_side: str) -> DataFrame:
        block_id = F.pmod(F.hash(*rows.columns), F.coalesce(this_side, F.lit(1)))
        other_block_ids = _explode_split_ids(F.coalesce(other_side, F.lit(1)))
        return (
            rows.join(hot_keys, key, "left")
            .select(
                *rows.columns,
                block_id.alias(f"{this_side}_block"),
                other_block_ids.alias(f"{other_side}_block"),
            )
            .repartition(get_shuffle_partitions(rows.sparkSession), *block_key)
        )

    left_blocks = assign_blocks(left, "_left", "_right")
    right_blocks = assign_blocks(right, "_right", "_left")
    return left_blocks.join(right_blocks.hint("merge"), block_key).drop(
        "_left_block", "_right_block"
    )


def find_many_to_many_hot_keys(
    left: DataFrame, right: DataFrame, key: str, rows: int
) -> DataFrame:
    """Return the keys whose row count exceeds ``rows`` on both sides, where a join does quadratic work."""
    return (
        _count_rows_by_key(left, right, key)
        .filter(f"least(_left, _right) > {rows}")
        .select(key)
    )


def _byte_size_sql(field: StructField) -> str:
    """Build a SQL expression that estimates a value's size in bytes. Nested types use their JSON length."""
    name = f"`{field.name}`"
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return f"8L + coalesce(octet_length(to_json({name})), 0)"
    return (
        f"8L + coalesce(octet_length({name}), 0)"
        if isinstance(field.dataType, StringType | BinaryType)
        else "8L"
    )


def _count_rows_by_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    return (
        left.selectExpr(key, "1 AS _left", "0 AS _right")
        .unionByName(right.selectExpr(key, "0 AS _left", "1 AS _right"))
        .groupBy(key)
        .agg(F.sum("_left").alias("_left"), F.sum("_right").alias("_right"))
    )


def _top_hot_keys(key_counts: DataFrame, key: Sequence[str], cost: Column) -> DataFrame:
    return key_counts.orderBy(cost.desc(), *key).limit(MAX_HOT_KEYS)


def _split_count(rows: DataFrame, size: str, rows_per_split: int) -> Column:
    """Return a key's number of splits, capped at a few per shuffle partition, which is enough to balance the load."""
    return F.expr(
        f"int(least(ceil({size} / {rows_per_split}), {4 * get_shuffle_partitions(rows.sparkSession)}))"
    )


def _explode_split_ids(num_splits: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_splits - 1))
