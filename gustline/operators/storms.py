"""Storms: one-minute rain records of a station that follow one another without a long dry spell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.config import SENTINELS
from gustline.functions.calendar import date_from_day_of_year
from gustline.functions.numbers import is_whole

MINUTE, DAY = 60, 1440


def rain_minutes(rain: DataFrame) -> DataFrame:
    """(sta, minute, ppt): rain per station and minute, minutes counted from 1970, of usable records with rain.

    `rain` has the record's first five fields. A record is usable if its station is known, its year and day make a date
    and its time is a clock time. Different amounts in one minute add up.
    """
    x1, time = F.col("x1"), F.col("x4").try_cast("int")
    date = date_from_day_of_year(F.when(is_whole(F.col("x2")), F.col("x2")).try_cast("int"), F.when(is_whole(F.col("x3")), F.col("x3")).try_cast("int"))
    clock = is_whole(F.col("x4")) & F.col("x4").between(0, 2359) & (time % 100 < 60)
    usable = rain.where(is_whole(x1) & ~x1.isin(*SENTINELS) & (F.abs("x1") < float(1 << 63)) & clock & (F.col("x5") > 0))
    minute = F.unix_date(date).cast("bigint") * DAY + F.floor(time / 100) * MINUTE + time % 100
    return usable.select(x1.cast("bigint").alias("sta"), minute.alias("minute"), "x5").where("minute is not null").groupBy("sta", "minute").agg(F.sum("x5").alias("ppt"))


def storms(minutes: DataFrame, dry_hours: int = 6, peak_minutes: int = 30) -> DataFrame:
    """One row per storm: sta, start_dt, end_dt, rain_minutes, total_mm and the peak over `peak_minutes` minutes in a row.

    A storm ends when the next rain comes `dry_hours` or more later; `peak_minutes` may be no longer than that. Minutes
    are first joined into spells within each station's days, which spreads a station over many tasks; only the few spells
    are then strung together per station. For the peak a day also sees the first minutes of the next.
    """
    if peak_minutes > dry_hours * MINUTE:
        raise ValueError("the peak's minutes must fit into a dry spell")
    day = F.floor(F.col("minute") / DAY)
    next_start = (F.col("minute") % DAY < peak_minutes - 1)
    copies = F.when(next_start, F.array(day, day - 1)).otherwise(F.array(day))
    dealt = minutes.select("sta", "minute", "ppt", F.explode(copies).alias("day"))
    by_day = Window.partitionBy("sta", "day").orderBy("minute")
    seen = dealt.select(
        "*",
        F.sum("ppt").over(by_day.rangeBetween(0, peak_minutes - 1)).alias("ahead"),
        (F.col("minute") - F.lag("minute").over(by_day) >= dry_hours * MINUTE).cast("int").alias("breaks"),
    )
    numbered = seen.withColumn("spell", F.coalesce(F.sum("breaks").over(by_day), F.lit(0))).where(F.floor(F.col("minute") / DAY) == F.col("day"))
    spells = numbered.groupBy("sta", "day", "spell").agg(
        F.min("minute").alias("first"), F.max("minute").alias("last"), F.count("minute").alias("n"), F.sum("ppt").alias("total"), F.max("ahead").alias("peak")
    )
    by_station = Window.partitionBy("sta").orderBy("first")
    starts = spells.withColumn("breaks", (F.col("first") - F.lag("last").over(by_station) >= dry_hours * MINUTE).cast("int"))
    joined = starts.withColumn("storm", F.coalesce(F.sum("breaks").over(by_station), F.lit(0))).groupBy("sta", "storm")
    whole = joined.agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("rain_minutes"), F.sum("total").alias("total_mm"), F.max("peak").alias("peak"))

    def moment(minute: str) -> Column:
        return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(mins=F.col(minute).cast("int"))

    return whole.select(
        "sta",
        moment("first").alias("start_dt"),
        moment("last").alias("end_dt"),
        "rain_minutes",
        "total_mm",
        F.col("peak").alias(f"peak_{peak_minutes}min_mm"),
    )
