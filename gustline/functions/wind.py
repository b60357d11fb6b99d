"""Wind vector helpers. Directions are degrees the wind blows from, clockwise from north."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.config import MPS_TO_MPH


def wind_east(speed: Column, direction_deg: Column) -> Column:
    """East component ``speed * sin(dir * pi / 180)``."""
    return speed * F.sin(direction_deg * F.lit(math.pi) / F.lit(180.0))


def wind_north(speed: Column, direction_deg: Column) -> Column:
    """North component ``speed * cos(dir * pi / 180)``."""
    return speed * F.cos(direction_deg * F.lit(math.pi) / F.lit(180.0))


def vector_speed(east: Column, north: Column) -> Column:
    """Magnitude of the vector ``(east, north)``."""
    return F.sqrt(east * east + north * north)


def vector_direction_deg(east: Column, north: Column) -> Column:
    """Compass bearing of ``(east, north)`` in degrees, wrapped into [0, 360]."""
    deg = F.atan2(east, north) * F.lit(180.0) / F.lit(math.pi)
    return F.when(deg < 0, deg + F.lit(360.0)).otherwise(deg)


def mps_to_mph(x: Column) -> Column:
    """Metres per second to miles per hour."""
    return x * F.lit(MPS_TO_MPH)
