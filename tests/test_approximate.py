"""Approximate quantiles land within the promised rank of the exact ones; counts and extremes stay exact."""

import os

import numpy as np

from gustline.config import MEASURES
from gustline.plans import quality_control
from gustline.plans.quality_control import quality_controlled
from gustline.sources.tables import TableSet


def _rank_ok(values: np.ndarray, q: float, target: float) -> bool:
    """True when some 1-based rank of ``q`` among the sorted values is within 0.01 * n + 1 of ``target``."""
    n = len(values)
    ranks = np.nonzero(values == q)[0] + 1
    return len(ranks) > 0 and bool(np.min(np.abs(ranks - target)) <= 0.01 * n + 1)


def test_station_stats_approx(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    got = quality_control.station_stats_approx(spark, tables_dir).toPandas()
    qc = quality_controlled(TableSet(spark, tables_dir), None).toPandas()
    assert len(got) == qc.sta.nunique() * len(MEASURES)
    for row in got.itertuples():
        values = np.sort(qc.loc[qc.sta == row.sta, row.variable].dropna().to_numpy())
        assert row.n == len(values)
        if len(values) == 0:
            assert np.isnan(row.median) or row.median is None
            continue
        assert (row.min, row.max) == (values[0], values[-1])
        assert abs(row.mean - values.mean()) <= 1e-9 * max(1.0, abs(values.mean()))
        assert _rank_ok(values, row.median, len(values) / 2)


def test_profile_columns_approx(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    got = quality_control.profile_columns_approx(spark, tables_dir).toPandas()
    qc = quality_controlled(TableSet(spark, tables_dir), None).toPandas()
    assert sorted(got.variable) == sorted(MEASURES)
    for row in got.itertuples():
        column = qc[row.variable]
        values = np.sort(column.dropna().to_numpy())
        assert row.nulls == column.isna().sum()
        if len(values) == 0:
            continue
        assert (row.min, row.max) == (values[0], values[-1])
        for p, q in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert _rank_ok(values, q, 1 + p * (len(values) - 1))
