"""Column expressions and joins shared by the corpus operators."""

import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of 64-bit words in the ``prefilter_by_bitmap`` bitmap, which bounds its broadcast size.
BITMAP_FILTER_WORDS = 2**21


def sanitized_text() -> Column:
    """Return ``text`` as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. ASCII text uses ``lower``, which gives the same result and is much cheaper."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from training. False if ``doc_id`` is null."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)
    )


def row_key(*extra_cols: Column) -> Column:
    """Build a join key from the id and a content hash, so a duplicate or null ``doc_id`` does not mix up results."""
    return F.struct("doc_id", F.xxhash64("text", *extra_cols).alias("content"))


def bind(value: str, name: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` in ``body``.

    If it were inlined in a lambda, Spark would re-evaluate it for each element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column, *names: str) -> DataFrame:
    """Add the named fields of a struct as columns, computing the struct once."""
    temp_col = unique_column_name(df, "_fields")
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: F.col(temp_col)[name] for name in names})
        .drop(temp_col)
    )


def join_document_results(
    docs: DataFrame,
    key: Column,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``results`` to ``docs`` and add the columns returned by ``build_columns``.

    ``build_columns`` receives each document's matching row as a struct, which is null if there is no match.
    ``results`` must have one row per ``key``.
    """
    key_col = unique_column_name(docs, "_key")
    match_col = unique_column_name(docs, "_found")
    packed = results.select(
        F.col("key").alias(key_col),
        F.struct(*results.drop("key").columns).alias(match_col),
    )
    joined = docs.withColumn(key_col, key).join(packed, key_col, "left")
    return joined.withColumns(dict(build_columns(F.col(match_col)))).drop(
        key_col, match_col
    )


def prefilter_by_bitmap(
    df: DataFrame, lookup_df: DataFrame, hash_expr: str
) -> DataFrame:
    """Drop most rows whose 64-bit ``hash_expr`` has no match in ``lookup_df``, without shuffling ``df``.

    There are no false negatives, and the bitmap has a fixed size regardless of the size of ``lookup_df``.
    The overhead of a broadcast row is many times the size of one word, so each row covers 64 words: it stores
    the non-zero words in descending slot order and records their positions in the ``_slots`` bitmask.
    """
    word = f"(shiftright({hash_expr}, 6) & {BITMAP_FILTER_WORDS - 1})"
    bit = f"shiftleft(1L, int({hash_expr} & 63))"
    bitmap = (
        lookup_df.groupBy(
            F.expr(f"shiftright({word}, 6) AS _page"),
            F.expr(f"int({word} & 63) AS _slot"),
        )
        .agg(F.expr(f"bit_or({bit}) AS _bits"))
        .groupBy("_page")
        .agg(
            F.expr("bit_or(shiftleft(1L, _slot)) AS _slots"),
            F.expr(
                "sort_array(collect_list(struct(_slot, _bits)), false)._bits AS _words"
            ),
        )
    )
    shifted_slots = f"shiftrightunsigned(_slots, int({word} & 63))"
    is_set = f"({shifted_slots} & 1) = 1 AND (get(_words, bit_count({shifted_slots}) - 1) & {bit}) != 0"
    return df.join(
        F.broadcast(bitmap),
        F.expr(f"_page = shiftright({word}, 6) AND {is_set}"),
        "left_semi",
    )
