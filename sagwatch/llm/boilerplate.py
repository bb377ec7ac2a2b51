"""Remove boilerplate lines that a site repeats across many pages, such as menus, footers and notices.

Line frequency is measured per host, so a sentence that is boilerplate on one site is kept when another site
quotes it. Lines are shuffled as hashes and counts are partially aggregated before each shuffle, so a host or
line that makes up a large share of the corpus does not cause task skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sagwatch.llm.corpus import row_key, join_document_results
from sagwatch.operators.joins import lookup_join
from sagwatch.sources.scratch import staged


def extract_host(site: str) -> Column:
    """Return the lowercased host of column ``site``, or its lowercased value if not a URL. Null becomes empty."""
    return F.lower(F.coalesce(F.try_parse_url(site, F.lit("HOST")), site, F.lit("")))


def drop_boilerplate_lines(
    docs: DataFrame, site: str = "source", ratio: float = 0.02, min_pages: int = 5
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``ratio`` of their host's pages, and add line counts.

    ``site`` is the name of the URL or host column; rows without a value are grouped as one host. Every row,
    including duplicates, counts as a page, and a line counts at most once per page. A line must also appear on
    at least ``min_pages`` pages, otherwise a small site would lose all its text. Lines are split on line feeds
    and compared after trimming spaces, tabs and carriage returns. Blank lines are always kept, and null text
    stays null. Adds the columns ``n_lines`` (0 for null text) and ``n_dropped``.
    """
    key = row_key(extract_host(site))
    host = F.xxhash64(extract_host(site))
    pages = docs.select(
        key.alias("key"),
        host.alias("host"),
        F.transform(_lines(), _line_hash).alias("lines"),
    )
    lines = pages.select(
        "key", "host", F.posexplode_outer("lines").alias("place", "line")
    )
    dropped = lookup_join(
        lines,
        _find_boilerplate_lines(pages, ratio, min_pages),
        ["host", "line"],
        "left_semi",
        "key",
    )

    def build_columns(match: Column) -> dict[str, Column]:
        return {
            "text": F.when(match.isNull(), F.col("text")).otherwise(
                _remove_lines(match["places"])
            ),
            "n_lines": F.coalesce(F.array_size(_lines()), F.lit(0)).cast("long"),
            "n_dropped": F.coalesce(F.array_size(match["places"]), F.lit(0)).cast(
                "long"
            ),
        }

    return join_document_results(
        docs,
        key,
        dropped.groupBy("key").agg(F.collect_set("place").alias("places")),
        build_columns,
    )


def _find_boilerplate_lines(
    pages: DataFrame, ratio: float, min_pages: int
) -> DataFrame:
    """Return the ``host`` and ``line`` hashes of all boilerplate lines."""
    page_lines = pages.select(
        "host", F.explode_outer(F.array_distinct("lines")).alias("line")
    ).dropna()
    repeated = (
        page_lines.groupBy("host", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    host_counts = (
        pages.groupBy("host")
        .agg(F.count("*").alias("all_pages"))
        .filter(F.col("all_pages") >= min_pages)
    )
    line_stats = lookup_join(
        staged(repeated), staged(host_counts), ["host"], "inner", "line"
    )
    return staged(
        line_stats.filter(F.col("pages") / F.col("all_pages") > ratio).select(
            "host", "line"
        )
    )


def _lines() -> Column:
    return F.split("text", "\n")


def _line_hash(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(" \t\r"))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _remove_lines(positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda pos: lines[pos]), "\n"
        )

    return F.transform(F.array(_lines()), join_remaining_lines)[0]
