"""Detect evaluation benchmark contamination in a corpus using a prefix-filtered set join in native Spark.

Each benchmark item is split into sliding windows of words, and each window is a set of word shingles. A passage
that contains the window must contain all of its shingles, so it is enough to search for the rarest ones: the
window's prefix (Chaudhuri, Ganti and Kaushik, 2006). The prefix's position in the window determines where the
passage must start and end (Xiao, Wang, Lin and Yu, 2008), and only those words are then compared.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sagwatch.llm.corpus import (
    ascii_lower,
    row_key,
    prefilter_by_bitmap,
    join_document_results,
)
from sagwatch.operators.joins import lookup_join
from sagwatch.sources.scratch import staged

# A word is a run of ASCII letters, digits and non-ASCII characters. The excluded characters are listed individually:
# Java uses a lookup table for those, but tests ranges sequentially, which is several times slower.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

SHINGLE_WORDS = 3

# Broadcast threshold for windows. In a hash table, arrays of short words take many times their raw text size.
BROADCAST_WINDOW_BYTES = 8 * 2**20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    substitutions: int = 0,
) -> DataFrame:
    """Annotate each document with its overlap with the ``benchmark`` items (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. A window
    matches where a document has the same words in the same order, with up to ``substitutions`` words replaced.
    Substitutions are capped per window so that at least one of its shingles is guaranteed to stay intact.

    Adds the columns ``n_words``; ``hit_words``, the zero-based positions of all words within a match;
    ``item_ids``, the sorted distinct ids of the matched items; and ``contaminated``. Null texts on either side
    have no words and never match. An item with a null id still counts as contamination, but is not listed.
    """
    windows = staged(_build_benchmark_windows(benchmark, window_words))
    shingles = _document_shingles(docs, windows)
    prefixes = staged(
        _select_prefix_shingles(
            windows.select("window").distinct(), shingles, substitutions
        )
    )
    occurrences = _find_occurrences(
        prefilter_by_bitmap(shingles, prefixes, "shingle"), prefixes, window_words
    )
    per_window = occurrences.groupBy("key", "window").agg(
        F.collect_set("start").alias("starts")
    )
    positions = "flatten(transform(starts, start -> sequence(start, start + size(window) - 1))) AS places"
    hits = per_window.selectExpr("key", "window", positions)
    per_document = (
        lookup_join(hits, windows, ["window"], "inner", "key", BROADCAST_WINDOW_BYTES)
        .groupBy("key")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("places")))).alias(
                "hit_words"
            ),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )

    def build_columns(match: Column) -> dict[str, Column]:
        array_cols = {
            name: F.coalesce(match[name], F.array())
            for name in ("hit_words", "item_ids")
        }
        return {**array_cols, "contaminated": match.isNotNull()}

    n_words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast(
        "long"
    )
    return join_document_results(
        docs.withColumn("n_words", n_words), row_key(), per_document, build_columns
    )


def _words() -> Column:
    return F.regexp_extract_all(
        ascii_lower(F.coalesce("text", F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def _shingle_hash_sql(words: str, start: str, width: int = SHINGLE_WORDS) -> str:
    """Return SQL that hashes a shingle. Out-of-range words are null, so the hash equals that of the shorter shingle."""
    return f"xxhash64({', '.join(f'get({words}, {start} + {offset})' for offset in range(width))})"


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select("item_id", _words().alias("words")).filter(
        "size(words) > 0"
    )
    starts = items.selectExpr(
        "*",
        f"explode(sequence(1, greatest(size(words) - {window_words - 1}, 1))) AS start",
    )
    return starts.selectExpr(
        "item_id", f"slice(words, start, {window_words}) AS window"
    ).distinct()


def _document_shingles(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Explode documents into shingles, including the narrower widths needed to match one- or two-word items."""
    widths = windows.selectExpr(
        f"collect_set(least(size(window), {SHINGLE_WORDS}))"
    ).first()[0] or [SHINGLE_WORDS]
    hashes = ", ".join(
        _shingle_hash_sql("words", "place", width) for width in sorted(widths)
    )
    # A non-outer explode would make Spark tokenize each text again just to check that it has words.
    return (
        docs.select(row_key().alias("key"), _words().alias("words"))
        .selectExpr("*", "posexplode_outer(words) AS (place, word)")
        .selectExpr(
            "key", "words", "place", f"explode_outer(array({hashes})) AS shingle"
        )
    )


def _select_prefix_shingles(
    windows: DataFrame, shingles: DataFrame, substitutions: int
) -> DataFrame:
    """Select each window's rarest shingles by corpus frequency, taking one more than its substitutions can alter."""
    max_offset = f"greatest(size(window) - {SHINGLE_WORDS}, 0)"
    window_shingles = windows.selectExpr(
        "window", f"explode(sequence(0, {max_offset})) AS offset"
    )
    window_shingles = window_shingles.withColumn(
        "shingle", F.expr(_shingle_hash_sql("window", "offset"))
    )
    frequencies = (
        prefilter_by_bitmap(shingles.select("shingle"), window_shingles, "shingle")
        .groupBy("shingle")
        .count()
    )
    return (
        window_shingles.join(frequencies, "shingle", "left")
        .groupBy("window")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(coalesce(count, 0) AS count, shingle, offset))) AS by_rarity"
            )
        )
        .withColumn(
            "slack",
            F.expr(f"least({substitutions}, int({max_offset} / {SHINGLE_WORDS}))"),
        )
        .selectExpr(
            "window",
            "slack",
            f"inline(slice(by_rarity, 1, slack * {SHINGLE_WORDS} + 1))",
        )
        .drop("count")
    )


def _find_occurrences(
    shingles: DataFrame, prefixes: DataFrame, window_words: int
) -> DataFrame:
    """Return the ``key``, ``window`` and ``start`` of every match.

    Each shingle row carries only the surrounding words needed to verify a match.
    """
    context_words = max(window_words - SHINGLE_WORDS, 0)
    probes = shingles.withColumn(
        "first", F.greatest(F.col("place") - context_words, F.lit(0))
    ).selectExpr(
        "key",
        "shingle",
        "place",
        "first",
        "size(words) AS n_words",
        f"slice(words, first + 1, {context_words + window_words}) AS nearby",
    )
    n_mismatches = (
        "size(filter(window, (word, i) -> NOT word <=> get(nearby, start - first + i)))"
    )
    return (
        lookup_join(
            probes, prefixes, ["shingle"], "inner", "key", BROADCAST_WINDOW_BYTES
        )
        .withColumn("start", F.col("place") - F.col("offset"))
        .filter(
            "size(window) <= n_words AND start BETWEEN 0 AND n_words - size(window)"
        )
        .filter(f"{n_mismatches} <= slack")
        .select("key", "window", "start")
    )
