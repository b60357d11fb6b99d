"""Values that are far from what a station usually measures at that hour and season."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows whose windows are looked at in one go: so few that the windows stay in a core's cache.
ROWS = 256


def medians(values: np.ndarray, axis: int = 1) -> np.ndarray:
    """Medians along an axis, NaN left out."""
    ordered, n = np.sort(values, axis), np.count_nonzero(~np.isnan(values), axis, keepdims=True)
    low, high = (np.take_along_axis(ordered, np.maximum(k, 0), axis) for k in ((n - 1) // 2, np.minimum(n // 2, values.shape[axis] - 1)))
    return ((low + high) / 2).squeeze(axis)


def seasonal_outliers(qc: DataFrame, measures: Sequence[str], limit: float = 10.0, days: int = 15) -> DataFrame:
    """(sta, dt, variable, value, median, score) of values more than ``limit`` spreads from their window's median.

    A window holds the station's values at the same hour of day, up to ``days`` days before and after; its spread is the
    median distance from the median. Where that is 0 nothing is listed. A task holds one station's rows of one hour of day
    at a time, which is one row a day. Windows are arrays, as sorting lists in SQL took several times as long.
    """
    names = ["sta", "dt", "variable", "value", "median", "score"]

    def score(table: pa.Table) -> pa.Table:
        table = table.sort_by("day")
        day = table.column("day").to_numpy()
        values = np.stack([table.column(m).to_numpy().astype(float) for m in measures])
        first, end = np.searchsorted(day, day - days), np.searchsorted(day, day + days, "right")
        found = []
        for low in range(0, len(day), ROWS):
            own = slice(low, low + ROWS)
            at = first[own, None] + np.arange((end - first)[own].max())
            near = np.where(at < end[own, None], values[:, np.minimum(at, len(day) - 1)], np.nan)
            middle = medians(near, 2)
            off, apart = np.abs(near - middle[..., None]), np.abs(values[:, own] - middle)
            # Half of a window must lie this near its median, or the spread is too large for the value to be listed.
            reach = apart / limit * (1 + 1e-6) if limit > 0 else np.full_like(apart, np.inf)
            column, row = np.nonzero(2 * np.count_nonzero(off <= reach[..., None], -1) >= np.count_nonzero(~np.isnan(near), -1))
            spread = medians(off[column, row])
            scores = np.round(apart[column, row] / np.where(spread > 0, spread, np.nan), 6)
            listed = scores > limit
            column, row, scores = column[listed], row[listed], scores[listed]
            cells = [pa.array(np.array(measures, object)[column], pa.string()), *(pa.array(x) for x in (values[column, low + row], middle[column, row], scores))]
            keys = table.select(["sta", "dt"]).take(pa.array(low + row))
            found.append(pa.table([*keys.columns, *cells], names))
        return pa.concat_tables(found)

    dated = qc.where("dt is not null").select("sta", "dt", "hour", F.unix_date("date").alias("day"), *measures)
    schema = "sta bigint, dt timestamp_ntz, variable string, value double, median double, score double"
    return dated.groupBy("sta", "hour").applyInArrow(score, schema)
