"""Turning delivered text lines into typed rows, one per key.

A feed is a DataFrame with a unique ``line_id``, where higher means later, and a text column per CSV
column. Its physical row order never matters.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sagwatch.functions import cells
from sagwatch.operators.joins import salted_join
from sagwatch.operators.ordering import keep_last_per_key
from sagwatch.schemas import (
    ARRIVAL_COLUMNS,
    POINT_COLUMNS,
    POINT_KEY,
    READING_COLUMNS,
    READING_KEY,
    TEXT_LIMITS,
)
from sagwatch.sources.scratch import checkpoint

REJECT_REASON = "_fault"

# Why cleaning discards a line.
BLANK_NAME = "blank_name"
NO_POSITION = "no_position"
BAD_DATE = "bad_date"
SUPERSEDED = "superseded"


class MissingColumnsError(ValueError):
    """A delivery lacks required columns; ``missing`` names all of them."""

    def __init__(self, source: str, missing: Sequence[str]):
        super().__init__(f"{source} lacks required columns: {', '.join(missing)}")
        self.missing = list(missing)


@dataclass(frozen=True)
class Feed:
    """How the lines of one kind of delivery are read, and the stored table, ``dataset``, that they are meant for.

    A line is unusable if it has no name, or if ``drops`` holds for it.
    """

    name: str
    dataset: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    parsers: Mapping[str, Callable[[str], Column]]
    drops: Callable[[], Column]
    drop_reason: str
    whole_numbers: tuple[str, ...] = ()

    def read(self, name: str) -> Column:
        """The typed value of a raw line's cell."""
        parser = (
            cells.read_name
            if name == "point_name"
            else self.parsers.get(name, cells.read_text)
        )
        return (
            cells.round_to_int(parser(name))
            if name in self.whole_numbers
            else parser(name)
        )

    def typed_key(self) -> Column:
        """Generator: the key's typed columns.

        Catalyst copies a projection's expressions into every filter that it pushes down. It pushes none
        below a generator, so the key is parsed once however often it is tested.
        """
        return F.inline(
            F.array(F.struct(*(self.read(name).alias(name) for name in self.key)))
        )

    def fault(self) -> Column:
        """Why a line with a typed key and otherwise raw cells is unusable; null if it is usable."""
        return F.when(F.isnull("point_name"), BLANK_NAME).when(
            self.drops(), self.drop_reason
        )


# Only a missing coordinate drops a line. An unreadable one becomes null, and its line can still win.
POINT_FEED = Feed(
    name="point_feed",
    dataset="survey_points",
    columns=POINT_COLUMNS,
    key=POINT_KEY,
    parsers={
        "x_coord": cells.read_number,
        "y_coord": cells.read_number,
        "h_initial": cells.read_number,
    },
    drops=lambda: cells.is_missing("x_coord") | cells.is_missing("y_coord"),
    drop_reason=NO_POSITION,
)

READING_FEED = Feed(
    name="observation_feed",
    dataset="settlement_observations",
    columns=READING_COLUMNS,
    key=READING_KEY,
    parsers={
        "obs_date": cells.read_date,
        "period": cells.read_number,
        "settlement_rate": cells.read_number,
        "cumulative_settlement": cells.read_number,
    },
    drops=lambda: F.isnull("obs_date"),
    drop_reason=BAD_DATE,
    whole_numbers=("period",),
)


def require_columns(
    present: Iterable[str], required: Sequence[str], source: str
) -> None:
    present = set(present)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(source, missing)


def cell_columns(lines: DataFrame, feed: Feed) -> list[str]:
    """The columns that came from the CSV cells, extra ones included. Fails if a required one is absent."""
    require_columns(lines.columns, feed.columns, feed.name)
    return [
        name for name in lines.columns if name not in (*ARRIVAL_COLUMNS, REJECT_REASON)
    ]


def exceeds_max_length(name: str) -> Column:
    """Whether the column's text breaks the stored tables' limit. Never null."""
    return F.expr(f"length({name}) > {TEXT_LIMITS[name]} IS TRUE")


def parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Every line with its cells typed, and in the column ``FAULT`` the reason if it is unusable."""
    names = cell_columns(lines, feed)
    arrival = [name for name in lines.columns if name in ARRIVAL_COLUMNS]
    keyed = lines.select(
        *arrival,
        feed.typed_key(),
        *(cells.quoted(name) for name in names if name not in feed.key),
    )
    typed = (
        name if name in feed.key else feed.read(name).alias(name) for name in names
    )
    return keyed.select(*arrival, *typed, feed.fault().alias(REJECT_REASON))


def drop_rejected_lines(typed_lines: DataFrame) -> DataFrame:
    return typed_lines.filter(F.isnull(REJECT_REASON)).drop(REJECT_REASON)


def get_valid_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """The typed lines without a fault. Keys may repeat."""
    return drop_rejected_lines(parse_lines(lines, feed))


def clean_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """The last usable line of each key, whole: a later null replaces an earlier value."""
    return keep_last_per_key(get_valid_lines(lines, feed), feed.key, ["line_id"])


def get_discarded_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Every line that ``clean_lines`` does not keep, with its ``reason`` and the line that replaced it."""
    arrival = [name for name in ("line_id", "file_id") if name in lines.columns]
    keys = checkpoint(
        parse_lines(lines, feed).select(*arrival, *feed.key, REJECT_REASON)
    )
    usable = drop_rejected_lines(keys)
    winners = (
        usable.groupBy(*feed.key)
        .agg(F.max("line_id").alias("kept_line_id"), F.count("*").alias("lines"))
        .filter("lines > 1")
    )
    superseded = (
        salted_join(usable, winners, feed.key, "inner", spread_by="line_id")
        .filter("line_id != kept_line_id")
        .select(*arrival, F.lit(SUPERSEDED).alias("reason"), "kept_line_id")
    )
    faulty = keys.filter(F.isnotnull(REJECT_REASON)).select(
        *arrival, F.col(REJECT_REASON).alias("reason")
    )
    return superseded.unionByName(faulty, allowMissingColumns=True)
