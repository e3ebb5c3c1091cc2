"""The one field table of the observation, and the envelope and point schemas.

Parsing, renaming, validation and the message schema are all derived from
``OBSERVATION_FIELDS``, so that the producer side and the consumer side can
never drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class ObservationField:
    """One column of the flat observation.

    ``path`` is where the value sits in the service's nested answer; the
    first element of the ``weather`` array is addressed as ``weather[0]``.
    ``kind`` is ``double``, ``bigint`` or ``string``.
    """

    name: str
    path: str
    kind: str
    required: bool = True

    @property
    def spark_type(self) -> T.DataType:
        return {"double": T.DoubleType(), "bigint": T.LongType(),
                "string": T.StringType()}[self.kind]


# The 23 observation columns in wire order, each with the answer member it
# is read from, its type, and whether the ingest requires it.
OBSERVATION_FIELDS: tuple[ObservationField, ...] = (
    ObservationField("atmospheric_pressure_on_ground_level_in_hpa", "main.grnd_level", "double"),
    ObservationField("atmospheric_pressure_on_sea_level_in_hpa", "main.pressure", "double"),
    ObservationField("city_name", "name", "string"),
    ObservationField("cloudiness_in_percentage", "clouds.all", "double"),
    ObservationField("country", "sys.country", "string"),
    ObservationField("humidity_in_percentage", "main.humidity", "double"),
    ObservationField("latitude", "coord.lat", "double"),
    ObservationField("longitude", "coord.lon", "double"),
    ObservationField("rain_in_mm_per_h", "rain.1h", "double", required=False),
    ObservationField("snow_in_mm_per_h", "snow.1h", "double", required=False),
    ObservationField("sunrise_as_unix_timestamp_in_utc", "sys.sunrise", "bigint"),
    ObservationField("sunset_as_unix_timestamp_in_utc", "sys.sunset", "bigint"),
    ObservationField("temperature_feels_like_in_celsius", "main.feels_like", "double"),
    ObservationField("temperature_in_celsius", "main.temp", "double"),
    ObservationField("temperature_max_in_celsius", "main.temp_max", "double"),
    ObservationField("temperature_min_in_celsius", "main.temp_min", "double"),
    ObservationField("time_of_data_calculation_as_unix_timestamp_in_utc", "dt", "bigint"),
    ObservationField("timezone_shift_in_seconds_from_utc", "timezone", "double"),
    ObservationField("visibility_in_meter", "visibility", "double"),
    ObservationField("weather_description", "weather[0].description", "string"),
    ObservationField("weather_group", "weather[0].main", "string"),
    ObservationField("wind_direction_in_degrees", "wind.deg", "double"),
    ObservationField("wind_speed_in_meter_per_second", "wind.speed", "double"),
)

OBSERVATION_COLUMNS: tuple[str, ...] = tuple(f.name for f in OBSERVATION_FIELDS)

OBSERVATION_SCHEMA = T.StructType(
    [T.StructField(f.name, f.spark_type, not f.required) for f in OBSERVATION_FIELDS])

HEADER_TYPE = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
]))

# The columns of a stored or streamed topic, as Spark's Kafka source gives
# them with headers switched on.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", HEADER_TYPE),
])

ENVELOPE_COLUMNS: tuple[str, ...] = tuple(ENVELOPE_SCHEMA.fieldNames())

# One row per written point of the time-series store.
POINT_SCHEMA = T.StructType([
    T.StructField("bucket", T.StringType()),
    T.StructField("measurement", T.StringType()),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
    T.StructField("fields", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("time", T.TimestampType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])

# Names of the two topics and the two buckets, and the point measurement.
RAW_TOPIC = "weather"
COUNT_TOPIC = "weather-processed"
RAW_BUCKET = "weather"
COUNT_BUCKET = "weather-processed"
MEASUREMENT = "kafka_consumer"
CITY_HEADER = "city_name"
# Names the raw-topic partitions that a count message covers, where it does not cover all.
PARTITIONS_HEADER = "partitions"
RAW_PARTITIONS = 6
# Largest message value the storage feeds accept, in bytes.
MAX_MESSAGE_BYTES = 1_000_000
