"""Stations beside their nearest neighbours: blank values filled from them, and sensors that drift away from them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.operators.joins import spread_by
from gustline.operators.outliers import ROWS, medians
from gustline.session import materialize

#: Stations whose coordinates may be held by every task: 24 bytes each.
MAX_STATIONS = 1_000_000


def nearest_stations(stations: DataFrame, first: int, last: int) -> DataFrame:
    """(sta, donor, rank): the other stations of each station by great-circle distance, those of rank `first` to `last` - 1.

    Rank 0 is the nearest; at equal distance the smaller id comes first. `stations` has station_id, latitude and longitude.
    """
    rows = stations.select("station_id", "latitude", "longitude").take(MAX_STATIONS + 1)
    if len(rows) > MAX_STATIONS:
        raise ValueError(f"more than {MAX_STATIONS} stations; fill the gaps by region")
    known = stations.sparkSession.sparkContext.broadcast((np.array([r[0] for r in rows], np.int64), np.array([r[1:] for r in rows], float).reshape(-1, 2)))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, place = known.value
        for batch in (b for b in batches if b.num_rows):
            found = []
            for sta, north, east in zip(*(batch.column(k).to_pylist() for k in range(3))):
                latitude, longitude = np.radians(place[:, 0]), np.radians(place[:, 1] - east)
                apart = np.sin(np.radians(place[:, 0] - north) / 2) ** 2 + np.cos(np.radians(north)) * np.cos(latitude) * np.sin(longitude / 2) ** 2
                order = np.lexsort([ids, apart])
                near = ids[order[ids[order] != sta][first:last]]
                found.append(np.stack([np.full(len(near), sta), near, first + np.arange(len(near))]))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, 1)], ["sta", "donor", "rank"])

    return stations.select("station_id", "latitude", "longitude").mapInArrow(rank, "sta bigint, donor bigint, rank bigint")


def fill_from_nearest(hours: DataFrame, stations: DataFrame, measures: Sequence[str], gaps: str = "gaps", step: int = 16) -> DataFrame:
    """(sta, dt, variable, donor, value) for every gap that some other station can fill at that hour.

    `hours` has one row per station and `dt`, the `measures`, and in column `gaps` the names of those to fill. Gaps first
    ask the `step` nearest stations, and only those left unfilled ask further ones, so hours are joined to a few neighbours
    rather than to each other. Gaps that no station can fill are put aside before. Only measured values are passed on.
    Stations without coordinates neither give nor take.
    """
    placed = stations.where("latitude is not null and longitude is not null").dropDuplicates(["station_id"])
    hours = materialize(hours.join(placed.select(F.col("station_id").alias("sta")), "sta", "left_semi"), "neighbour_hours")
    known = hours.groupBy("dt").agg(F.array_compact(F.array(*[F.when(F.count(m) > 0, F.lit(m)) for m in measures])).alias("known"))
    left = hours.where(F.size(gaps) > 0).join(known, "dt").select("sta", "dt", F.explode(F.array_intersect(gaps, "known")).alias("variable"))
    total, first, filled = placed.count(), 0, []
    while first < total - 1:
        left = materialize(left, "gaps")
        if first and left.isEmpty():
            break
        asked = left.groupBy("sta", "dt").agg(F.collect_list("variable").alias("wanted")).join(nearest_stations(placed, first, first + step), "sta")
        values = F.array(*[F.struct(F.lit(m).alias("variable"), F.col(m).alias("value")) for m in measures])
        given = hours.select(F.col("sta").alias("donor"), "dt", *measures)
        useful = F.filter(values, lambda v: v["value"].isNotNull() & F.array_contains("wanted", v["variable"]))
        offers = asked.join(given, ["donor", "dt"]).select("sta", "dt", "rank", "donor", F.inline(useful))
        best = offers.groupBy("sta", "dt", "variable").agg(F.min_by(F.struct("donor", "value"), "rank").alias("best"))
        filled.append(materialize(best.select("sta", "dt", "variable", "best.donor", "best.value"), "filled"))
        left = left.join(filled[-1], ["sta", "dt", "variable"], "left_anti")
        first, step = first + step, 8 * step
    if not filled:
        return left.select("sta", "dt", "variable", F.lit(None).cast("bigint").alias("donor"), F.lit(None).cast("double").alias("value")).where("false")
    return reduce(DataFrame.union, filled)


def monthly_bias(hours: DataFrame, stations: DataFrame, measures: Sequence[str], neighbours: int = 5) -> DataFrame:
    """(sta, variable, year, month, hours, bias): how far each measure lies from that of the nearest stations.

    An hour's difference is its value minus the median of those that the `neighbours` nearest stations measured at the same
    `dt`; it counts if there is one. `bias` is the month's median difference, rounded to 6 decimals. `hours` has one row per
    station and `dt`. All stations' hours of a day meet in one task, so each is sent there once, whomever it is near to.
    """
    placed = stations.where("latitude is not null and longitude is not null").dropDuplicates(["station_id"])
    near = nearest_stations(placed, 0, neighbours).groupBy("sta").agg(F.collect_list("donor").alias("near"))

    def differ(day: pa.Table) -> pa.Table:
        known, sta = np.unique(day.column("sta").to_numpy(), return_inverse=True)
        place = np.unique(day.column("hour").to_numpy(), return_inverse=True)[1] * len(known)
        values = np.stack([day.column(m).to_numpy().astype(float) for m in measures], 1)
        order = np.argsort(place + sta)
        at, lists = (place + sta)[order], day.column("near").combine_chunks()
        donors = np.full((len(sta), neighbours), -1)
        n = lists.value_lengths().to_numpy()
        ids = lists.flatten().to_numpy()
        found = np.minimum(np.searchsorted(known, ids), len(known) - 1)
        donors[np.arange(neighbours) < n[:, None]] = np.where(known[found] == ids, found, -1)
        apart = np.empty_like(values)
        for low in range(0, len(sta), ROWS):
            own = slice(low, low + ROWS)
            wanted = place[own, None] + donors[own]
            row = np.minimum(np.searchsorted(at, wanted), len(at) - 1)
            met = (at[row] == wanted) & (donors[own] >= 0)
            apart[own] = values[own] - medians(np.where(met[:, :, None], values[order[row]], np.nan))
        columns = [pa.array(apart[:, k], pa.float64(), from_pandas=True) for k in range(len(measures))]
        return pa.table([day.column("sta"), day.column("year"), day.column("month"), *columns], ["sta", "year", "month", *measures])

    dated = hours.join(near, "sta").select("sta", "near", F.to_date("dt").alias("date"), F.hour("dt").alias("hour"), F.year("dt").alias("year"), F.month("dt").alias("month"), *measures)
    schema = "sta bigint, year int, month int, " + ", ".join(f"{m} double" for m in measures)
    by_month = spread_by(dated.groupBy("date").applyInArrow(differ, schema), "sta", "year", "month").groupBy("sta", "year", "month")
    found = by_month.agg(*[F.struct(F.lit(m).alias("variable"), F.count(m).alias("hours"), F.round(F.median(m), 6).alias("bias")).alias(m) for m in measures])
    rows = found.select("sta", "year", "month", F.inline(F.filter(F.array(*measures), lambda r: r["hours"] > 0)))
    return rows.select("sta", "variable", "year", "month", "hours", "bias")
