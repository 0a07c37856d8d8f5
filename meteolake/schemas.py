"""Declared schemas of the lake.

Bronze JSON is always read with a declared schema: inference would cost a full extra
read, and a leaf that no file carries (``dew_point`` in most runs) would fail the job
instead of reading as null. The Silver layout is generated from one field table so the
flattening ``select`` and the Silver schema cannot drift apart.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Bronze record as written by ingestion: lineage metadata, the provider's city object and
# the matched forecast item. Fields outside this schema are kept in the raw files and
# dropped on read.
def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


_S, _L, _D = T.StringType(), T.LongType(), T.DoubleType()

METADATA_TYPE = _struct(
    ("schema_version", _S), ("city_name", _S),
    ("source", _struct(("provider", _S), ("endpoint", _S))),
    ("ingestion_timestamp", _S), ("forecast_timestamp", _S))

CITY_TYPE = _struct(
    ("id", _L), ("name", _S), ("country", _S), ("coord", _struct(("lat", _D), ("lon", _D))),
    ("population", _L), ("timezone", _L))

PAYLOAD_TYPE = _struct(
    ("dt", _L),
    ("main", _struct(("temp", _D), ("feels_like", _D), ("temp_min", _D), ("temp_max", _D),
                     ("pressure", _L), ("humidity", _L), ("sea_level", _L), ("grnd_level", _L),
                     ("dew_point", _D))),
    ("wind", _struct(("speed", _D), ("deg", _L), ("gust", _D))),
    ("clouds", _struct(("all", _L))),
    ("visibility", _L),
    ("pop", _D),
    ("weather", T.ArrayType(_struct(("id", _L), ("main", _S), ("description", _S)))),
    ("rain", _struct(("3h", _D))),
    ("dt_txt", _S))

BRONZE_RECORD_SCHEMA = _struct(("metadata", METADATA_TYPE), ("city", CITY_TYPE),
                               ("payload", PAYLOAD_TYPE))

# Lineage columns that the Bronze table keeps beside each record.
BRONZE_FILE_FIELDS = [
    T.StructField("file_path", T.StringType()),
    T.StructField("file_written_at", T.TimestampType()),
]

BRONZE_TABLE_SCHEMA = T.StructType(BRONZE_FILE_FIELDS + list(BRONZE_RECORD_SCHEMA.fields))

# Silver analytical columns in output order: (column, Bronze path, type). The two
# timestamps are parsed from ISO text and the weather pair comes from the first element
# of payload.weather; see operators.silver.
SILVER_FIELDS: list[tuple[str, str, T.DataType]] = [
    ("city_name", "metadata.city_name", T.StringType()),
    ("provider", "metadata.source.provider", T.StringType()),
    ("endpoint", "metadata.source.endpoint", T.StringType()),
    ("ingestion_timestamp", "metadata.ingestion_timestamp", T.TimestampType()),
    ("forecast_timestamp", "metadata.forecast_timestamp", T.TimestampType()),
    ("city_id", "city.id", T.LongType()),
    ("country", "city.country", T.StringType()),
    ("latitude", "city.coord.lat", T.DoubleType()),
    ("longitude", "city.coord.lon", T.DoubleType()),
    ("population", "city.population", T.LongType()),
    ("timezone_offset_seconds", "city.timezone", T.LongType()),
    ("temp_celsius", "payload.main.temp", T.DoubleType()),
    ("feels_like_celsius", "payload.main.feels_like", T.DoubleType()),
    ("temp_min_celsius", "payload.main.temp_min", T.DoubleType()),
    ("temp_max_celsius", "payload.main.temp_max", T.DoubleType()),
    ("pressure_hpa", "payload.main.pressure", T.LongType()),
    ("humidity_percent", "payload.main.humidity", T.LongType()),
    ("sea_level_hpa", "payload.main.sea_level", T.LongType()),
    ("ground_level_hpa", "payload.main.grnd_level", T.LongType()),
    ("dew_point_celsius", "payload.main.dew_point", T.DoubleType()),
    ("wind_speed_m_s", "payload.wind.speed", T.DoubleType()),
    ("wind_direction_deg", "payload.wind.deg", T.LongType()),
    ("wind_gust_m_s", "payload.wind.gust", T.DoubleType()),
    ("cloud_cover_percent", "payload.clouds.all", T.LongType()),
    ("visibility_m", "payload.visibility", T.LongType()),
    ("precipitation_probability", "payload.pop", T.DoubleType()),
    ("weather_main", "payload.weather", T.StringType()),
    ("weather_description", "payload.weather", T.StringType()),
    ("forecast_epoch", "payload.dt", T.LongType()),
]

SILVER_COLUMNS = [name for name, _, _ in SILVER_FIELDS]

# Hive partition keys of Silver: zero-padded UTC strings of ingestion_timestamp.
PARTITION_COLUMNS = ["year", "month", "day", "hour"]

FLAT_SCHEMA = T.StructType([T.StructField(n, t) for n, _, t in SILVER_FIELDS])

SILVER_SCHEMA = T.StructType(
    list(FLAT_SCHEMA.fields) + [T.StructField(c, T.StringType()) for c in PARTITION_COLUMNS])



def with_fractions(schema: T.StructType) -> T.StructType:
    """The schema with every whole-number field as a double, at any depth.

    The API may send fractions where only whole numbers are expected; read as bigint they
    would be lost.
    """
    def widened(dtype: T.DataType) -> T.DataType:
        if isinstance(dtype, T.StructType):
            return with_fractions(dtype)
        if isinstance(dtype, T.ArrayType):
            return T.ArrayType(widened(dtype.elementType), dtype.containsNull)
        return T.DoubleType() if isinstance(dtype, T.LongType) else dtype

    return T.StructType([T.StructField(f.name, widened(f.dataType), f.nullable) for f in schema])


SILVER_TABLE_COLUMNS = SILVER_COLUMNS + PARTITION_COLUMNS

# Key of a Silver row: one row per requested city name and grid hour.
SILVER_KEY = ["city_name", "ingestion_timestamp"]

# Raw API response rows, as fetched or replayed.
RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("city_pos", T.LongType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])
