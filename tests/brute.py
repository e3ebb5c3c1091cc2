"""Plain-Python readings of the tables, written independently of the library
to check its Spark jobs row by row."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

DECIMAL_TEXT = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
WHOLE_TEXT = re.compile(r"^[+-]?[0-9]+$")
INT64 = (-(2 ** 63), 2 ** 63 - 1)

FIELDS = [
    ("atmospheric_pressure_on_ground_level_in_hpa", "main.grnd_level", "double", True),
    ("atmospheric_pressure_on_sea_level_in_hpa", "main.pressure", "double", True),
    ("city_name", "name", "string", True),
    ("cloudiness_in_percentage", "clouds.all", "double", True),
    ("country", "sys.country", "string", True),
    ("humidity_in_percentage", "main.humidity", "double", True),
    ("latitude", "coord.lat", "double", True),
    ("longitude", "coord.lon", "double", True),
    ("rain_in_mm_per_h", "rain.1h", "double", False),
    ("snow_in_mm_per_h", "snow.1h", "double", False),
    ("sunrise_as_unix_timestamp_in_utc", "sys.sunrise", "bigint", True),
    ("sunset_as_unix_timestamp_in_utc", "sys.sunset", "bigint", True),
    ("temperature_feels_like_in_celsius", "main.feels_like", "double", True),
    ("temperature_in_celsius", "main.temp", "double", True),
    ("temperature_max_in_celsius", "main.temp_max", "double", True),
    ("temperature_min_in_celsius", "main.temp_min", "double", True),
    ("time_of_data_calculation_as_unix_timestamp_in_utc", "dt", "bigint", True),
    ("timezone_shift_in_seconds_from_utc", "timezone", "double", True),
    ("visibility_in_meter", "visibility", "double", True),
    ("weather_description", "weather.0.description", "string", True),
    ("weather_group", "weather.0.main", "string", True),
    ("wind_direction_in_degrees", "wind.deg", "double", True),
    ("wind_speed_in_meter_per_second", "wind.speed", "double", True),
]
NAMES = [f[0] for f in FIELDS]
MISSING = object()


def rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def naive(ts):
    """A UTC datetime without tzinfo, as Spark collects timestamps here."""
    if ts is None:
        return None
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts


def text(b):
    if b is None:
        return None
    try:
        return bytes(b).decode("utf-8")
    except UnicodeDecodeError:
        return None


def obj(value):
    t = text(value) if isinstance(value, (bytes, bytearray)) else value
    if t is None:
        return None
    try:
        o = json.loads(t)
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


def kind(v):
    if v is MISSING:
        return None
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def strict(v, k):
    kd = kind(v)
    if k == "string":
        return v if kd == "string" else None
    if kd != "number":
        return None
    if k == "double":
        return float(v)
    if isinstance(v, int):
        return v if INT64[0] <= v <= INT64[1] else None
    if math.isfinite(v) and v.is_integer() and INT64[0] <= v <= INT64[1]:
        return int(v)
    return None


def lenient(v, k):
    got = strict(v, k)
    if got is not None or kind(v) != "string" or k == "string":
        return got
    if k == "double" and DECIMAL_TEXT.match(v):
        return float(v)
    if k == "bigint" and WHOLE_TEXT.match(v):
        n = int(v)
        return n if INT64[0] <= n <= INT64[1] else None
    return None


def city(value):
    o = obj(value)
    return strict(o.get("city_name", MISSING), "string") if o is not None else None


def decode(value):
    o = obj(value)
    return {n: (strict(o.get(n, MISSING), k) if o is not None else None) for n, _, k, _ in FIELDS}


def locate(o, path):
    cur = o
    for step in path.split("."):
        if step.isdigit():
            if not isinstance(cur, list) or len(cur) <= int(step):
                return MISSING
            cur = cur[int(step)]
        else:
            if not isinstance(cur, dict) or step not in cur:
                return MISSING
            cur = cur[step]
    return cur


def check(members):
    """(bad field names, typed values) for a dict name -> raw member."""
    bad, values = [], {}
    for name, _, k, required in FIELDS:
        v = members[name]
        missing = v is MISSING or v is None
        ok = lenient(v, k) if not missing else None
        values[name] = ok
        if (missing and required) or (not missing and ok is None):
            bad.append(name)
    return sorted(bad), values


def verdict(status, body):
    """(reason, bad_fields, values) of one stored answer."""
    if status != 200:
        return "status", [], None
    o = obj(body)
    if o is None:
        return "not_json", [], None
    bad, values = check({name: locate(o, path) for name, path, _, _ in FIELDS})
    return ("invalid", bad, None) if bad else (None, [], values)


def last_header(headers, name="city_name"):
    if not headers:
        return MISSING
    named = [h for h in headers if h["key"] == name]
    return named[-1]["value"] if named else MISSING


def minute(ts):
    return ts.replace(second=0, microsecond=0)
