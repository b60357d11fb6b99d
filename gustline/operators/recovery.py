"""Hourly records whose logger garbled their station, day, time or year, put back between their neighbours in the file.

A logger writes its records hour by hour, so a line between two good ones of a station that lie two hours apart belongs
to the hour between, whatever its own keys say, as long as none of them names another station, day or time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.config import SENTINELS
from gustline.functions.calendar import date_from_day_of_year, hour_from_time, timestamp_from_date_hour
from gustline.functions.numbers import is_whole
from gustline.operators.ingest import key_is_valid

#: Lines of a fetched copy that one task puts in order; a longer copy is cut into such blocks.
BLOCK_LINES = 200_000
COPY = ("file_name", "fetched_at")
PLACE = ("line_no", "line_id")


def dated_hour() -> Column:
    """(sta, dt) of a record whose own keys give a station, a real date and an hour; else null."""
    date = date_from_day_of_year(F.when(is_whole(F.col("x2")), F.col("x2")).try_cast("int"), F.when(is_whole(F.col("x3")), F.col("x3")).try_cast("int"))
    dt = timestamp_from_date_hour(date, hour_from_time(F.col("x4")))
    sta = F.when(key_is_valid(F.col("x1")), F.col("x1")).try_cast("bigint")
    return F.when(sta.isNotNull() & dt.isNotNull(), F.struct(sta.alias("sta"), dt.alias("dt")))


def between_neighbours(lines: DataFrame) -> DataFrame:
    """``lines`` with ``before`` and ``after``: the (sta, dt) of the nearest dated lines on both sides in the same copy.

    ``lines`` has file_name, fetched_at, line_no, line_id and ``dated``. Blocks of a copy are put in order apart; the
    nearest dated line beyond a block's ends comes from a summary with one row per block. ``lines`` is read twice: pass a
    stored table.
    """
    block = F.floor(F.col("line_no") / BLOCK_LINES).alias("block")
    cut = lines.select("*", block)
    place = F.when(F.col("dated").isNotNull(), F.struct(*PLACE))
    ends = cut.groupBy(*COPY, "block").agg(F.min_by("dated", place).alias("first"), F.max_by("dated", place).alias("last"))

    def nearest(value: str, keys: list[str], order: list[Column]) -> Column:
        return F.last(value, ignorenulls=True).over(Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))

    beyond = ends.select(*COPY, "block", nearest("last", [*COPY], [F.asc("block")]).alias("earlier"), nearest("first", [*COPY], [F.desc("block")]).alias("later"))
    inside = cut.select(
        "*",
        nearest("dated", [*COPY, "block"], [F.asc(c) for c in PLACE]).alias("before"),
        nearest("dated", [*COPY, "block"], [F.desc(c) for c in PLACE]).alias("after"),
    )
    joined = inside.join(beyond, [*COPY, "block"])
    return joined.select(*lines.columns, F.coalesce("before", "earlier").alias("before"), F.coalesce("after", "later").alias("after"))


def hours_by_place(lines: DataFrame) -> DataFrame:
    """(sta, dt, line_id): the hours to which lines belong by their place in the file, each with its smallest line id."""
    hour = F.col("before.dt") + F.expr("INTERVAL 1 HOUR")
    two_apart = (F.col("before.sta") == F.col("after.sta")) & (F.col("after.dt") == hour + F.expr("INTERVAL 1 HOUR"))

    def agrees(key: str, value: Column) -> Column:
        return F.col(key).isNull() | F.col(key).isin(*SENTINELS) | (F.col(key) == value)

    own = agrees("x1", F.col("before.sta")) & agrees("x3", F.dayofyear(hour)) & agrees("x4", (F.hour(hour) + 1) * 100)
    found = between_neighbours(lines).where(two_apart & own).select(F.col("before.sta").alias("sta"), hour.alias("dt"), "line_id")
    return found.groupBy("sta", "dt").agg(F.min("line_id").alias("line_id"))
