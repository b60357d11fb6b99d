"""Column expressions: pure ``Column -> Column`` helpers built from Spark's own functions."""

from gustline.functions.calendar import (
    date_from_day_of_year,
    hour_from_time,
    timestamp_from_date_hour,
)
from gustline.functions.numbers import is_whole, parse_number, round_half_away
from gustline.functions.wind import mps_to_mph, vector_direction_deg, vector_speed, wind_east, wind_north

__all__ = [
    "date_from_day_of_year",
    "hour_from_time",
    "is_whole",
    "mps_to_mph",
    "parse_number",
    "round_half_away",
    "timestamp_from_date_hour",
    "vector_direction_deg",
    "vector_speed",
    "wind_east",
    "wind_north",
]
