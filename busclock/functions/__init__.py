"""Column expressions shared by the operators: parsing, geometry and time."""

from busclock.functions.geo import EARTH_RADIUS_KM, haversine_km, round_km
from busclock.functions.parsing import parse_signed_integer, parse_digits, parse_decimal, parse_json_number
from busclock.functions.timecols import (utc_date, utc_hour, utc_hour_start, utc_day_ms,
                                         with_calendar_parts, millis_of)
from busclock.functions.arrays import join_arrays, split_sequence

__all__ = ["EARTH_RADIUS_KM", "haversine_km", "round_km",
           "parse_signed_integer", "parse_digits", "parse_decimal", "parse_json_number",
           "utc_date", "utc_hour", "utc_hour_start", "utc_day_ms",
           "with_calendar_parts", "millis_of", "join_arrays", "split_sequence"]
