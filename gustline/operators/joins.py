"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.config import BROADCAST_MAX_ROWS


def bounded_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The check is one small counting job on the lookup side. Beyond the bound the
    join falls back to a shuffle join (which adaptive execution may still turn
    into a broadcast from runtime statistics).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_lookup(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``big`` to a lookup table, broadcasting the lookup only behind a size check."""
    return big.join(bounded_side(small, max_rows), on, how)


def spread_by(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` over all shuffle partitions, for steps that compute much on few bytes.

    Adaptive execution merges small partitions by their size alone and would leave such a step to one task.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
