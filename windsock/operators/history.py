"""The weather history: one observation per location and measurement, and what is read from it.

A location is polled more often than the service measures.  Which message is a
measurement's latest is found from narrow columns by hash aggregation; only that
message's value is then read in full.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windsock.functions.text import utf8_text
from windsock.functions.time import by_time
from windsock.operators.decode import decode_fields
from windsock.operators.observations import MEASURED
from windsock.operators.rows import where_derived
from windsock.schema import OBSERVATION_COLUMNS, OBSERVATION_FIELDS

HISTORY_COLUMNS = ("request_key", "measurement_time", *(name for name in OBSERVATION_COLUMNS if name != MEASURED), "polls")

EARTH_RADIUS_KM = 6371.0
NEIGHBOUR_KM = 25.0
NEIGHBOUR_SECONDS = 600
# Measurements of one cell and time span that are compared by one task.
CELL_ROWS = 2000


def latest_messages(messages: DataFrame) -> DataFrame:
    """``request_key, measurement_time, partition, offset, polls``: where each measurement's latest message lies.

    ``messages`` are those of one topic.
    """
    measured = [f for f in OBSERVATION_FIELDS if f.name == MEASURED]
    narrow = decode_fields(messages.withColumn("request_key", utf8_text("key")),
                           ["request_key", "partition", "offset", "timestamp"], measured)
    known = where_derived(narrow.withColumnRenamed(MEASURED, "measurement_time"),
                          F.col("request_key").isNotNull() & F.col("measurement_time").isNotNull())
    # All steps below work on the same division of the rows.
    keys = ["request_key", "measurement_time"]
    found = known.repartition(*keys).distinct()
    per_partition = found.groupBy(*keys, "partition").agg(
        F.count("*").alias("polls"), F.max("timestamp").alias("timestamp"),
        F.max_by("offset", by_time(F.col("timestamp"), F.col("offset"))).alias("offset"))
    order = by_time(F.col("timestamp"), F.col("partition"))
    return per_partition.groupBy(*keys).agg(
        F.max_by("partition", order).alias("partition"), F.max_by("offset", order).alias("offset"),
        F.sum("polls").alias("polls"))


def measurement_history(messages: DataFrame) -> DataFrame:
    """One observation per request key and measurement time: that of its latest message, with the number of polls.

    Messages without a readable key or measurement time are left out; copies count once.
    """
    latest = latest_messages(messages)
    rows = messages.select("partition", "offset", "value").join(latest, ["partition", "offset"])
    # Copies of a message are equal, its value included.  With its place they meet where the join has put them.
    rows = rows.select("partition", "offset", "request_key", "measurement_time", "polls", "value").distinct()
    fields = [f for f in OBSERVATION_FIELDS if f.name != MEASURED]
    return decode_fields(rows, ["request_key", "measurement_time", "polls"], fields).select(*HISTORY_COLUMNS)


def daily_weather(history: DataFrame) -> DataFrame:
    """Temperature range, strongest wind and rain and the prevailing weather per location and local date.

    The most frequent weather wins, the first in byte order among equals.  Dates
    beyond the years 1 to 9999 are left out.
    """
    days = F.floor((F.col("measurement_time") + F.coalesce("timezone_shift_in_seconds_from_utc", F.lit(0.0))) / 86400)
    dated = where_derived(history.withColumn("days", days), F.col("days").between(-719162, 2932896))
    return (dated.groupBy("request_key", F.date_from_unix_date(F.col("days").cast("int")).alias("day"))
            .agg(F.count("*").alias("measurements"),
                 F.min("temperature_in_celsius").alias("temperature_min"),
                 F.avg("temperature_in_celsius").alias("temperature_mean"),
                 F.max("temperature_in_celsius").alias("temperature_max"),
                 F.max("wind_speed_in_meter_per_second").alias("wind_max"),
                 F.max("rain_in_mm_per_h").alias("rain_max"),
                 F.mode("weather_group", deterministic=True).alias("weather_group")))


def distance_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle distance between two places given in degrees."""
    a, b, across = F.radians(latitude), F.radians(other_latitude), F.radians(other_longitude - longitude)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(across / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def within_reach(places: list[Column], cubes: list[Column], width: float, reach: float) -> Column:
    """Whether a cube holds a part of the Earth's surface and lies within ``reach`` of a place; all in km."""
    def squares(sizes: list[Column]) -> Column:
        return reduce(Column.__add__, [size * size for size in sizes])

    sides = [(cube * width, (cube + 1) * width) for cube in cubes]
    gaps = [F.greatest(low - place, place - high, F.lit(0.0)) for place, (low, high) in zip(places, sides)]
    nearest = [F.greatest(low, -high, F.lit(0.0)) for low, high in sides]
    farthest = [F.greatest(-low, high) for low, high in sides]
    surface = EARTH_RADIUS_KM ** 2
    return ((squares(gaps) <= reach ** 2) & (squares(nearest) <= surface * (1 + 1e-9)) & (squares(farthest) >= surface * (1 - 1e-9)))


def compare_neighbours(history: DataFrame, radius_km: float = NEIGHBOUR_KM, span_seconds: int = NEIGHBOUR_SECONDS,
                       cell_rows: int = CELL_ROWS) -> DataFrame:
    """Every measured temperature with the number and mean of those nearby in the same time span.

    Places are put into cubes in space, twice ``radius_km`` wide, so that poles and
    the 180th meridian need no care.  Each measurement is looked up in the cube that
    holds it by all that lie within reach of that cube, itself included.  Cubes above
    or below the ground hold none and are left out.  A crowded
    cube's measurements are divided into parts of about ``cell_rows``.
    """
    placed = history.where(
        F.col("temperature_in_celsius").isNotNull() & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    axes = [F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude)]
    width, reach = 2 * radius_km, radius_km * (1 + 1e-9)
    rows = placed.select(
        "request_key", "measurement_time", "temperature_in_celsius", "latitude", "longitude",
        F.floor(F.col("measurement_time") / span_seconds).alias("span"),
        *[(axis * EARTH_RADIUS_KM).alias(name) for axis, name in zip(axes, "xyz")])

    cell = ["span", "i", "j", "k"]
    own = rows.select("*", *[F.floor(F.col(axis) / width).alias(name) for axis, name in zip("xyz", cell[1:])]).drop(*"xyz")
    near = rows.select("span", *[F.col(name).alias(f"other_{name}") for name in ("request_key", "temperature_in_celsius", "latitude", "longitude")], *"xyz")
    for axis, name in zip("xyz", cell[1:]):
        reached = F.sequence(*[F.floor((F.col(axis) + side) / width) for side in (-reach, reach)])
        near = near.select("*", F.explode(reached).alias(name))
    near = near.where(within_reach([*map(F.col, "xyz")], [*map(F.col, cell[1:])], width, reach)).drop(*"xyz")
    crowded = own.groupBy(*cell).agg(F.ceil(F.count("*") / cell_rows).alias("parts")).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    own = own.join(crowded, cell, "left").withColumn("part", F.pmod(F.xxhash64("request_key", "measurement_time"), parts))
    near = near.join(crowded, cell, "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    met = own.drop("parts").join(near.drop("parts"), [*cell, "part"]).where(distance_km(
        *map(F.col, ("latitude", "longitude", "other_latitude", "other_longitude"))) <= radius_km)
    other = F.col("other_request_key") != F.col("request_key")
    return met.groupBy("request_key", "measurement_time").agg(
        F.max("temperature_in_celsius").alias("temperature_in_celsius"),
        F.count(F.when(other, 1)).alias("neighbours"),
        F.avg(F.when(other, F.col("other_temperature_in_celsius"))).alias("neighbour_temperature"))
