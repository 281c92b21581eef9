"""Schemas of messages, readings and the store's tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 23 fields of an observation message, in wire order: 21 provider fields
# followed by the two stamps the collector adds.  Names are case-sensitive.
# Lists such as weatherIconUrl stay JSON text; the station keeps its JSON type.
MESSAGE_FIELDS = [
    "observation_time", "temp_C", "temp_F", "weatherCode", "weatherIconUrl",
    "weatherDesc", "windspeedMiles", "windspeedKmph", "winddirDegree",
    "winddir16Point", "precipMM", "precipInches", "humidity", "visibility",
    "visibilityMiles", "pressure", "pressureInches", "cloudcover", "FeelsLikeC",
    "FeelsLikeF", "uvIndex", "station_id", "record_time",
]

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField(
            name,
            T.VariantType() if name == "station_id" else T.StringType(),
        )
        for name in MESSAGE_FIELDS
    ]
)

# Reading column -> (message field, cast kind).  Order is the reading's column order.
READING_SOURCES = [
    ("station_id", "station_id", "int_json"),
    ("record_time", "record_time", "record_time"),
    ("temp_c", "temp_C", "smallint"),
    ("temp_f", "temp_F", "smallint"),
    ("windspeed_kmph", "windspeedKmph", "float"),
    ("windspeed_mile", "windspeedMiles", "float"),
    ("winddir_degree", "winddirDegree", "smallint"),
    ("winddir16point", "winddir16Point", "text"),
    ("precipMM", "precipMM", "float"),
    ("pressure", "pressure", "float"),
    ("visibility", "visibility", "float"),
    ("cloud_cover", "cloudcover", "int"),
    ("uv_index", "uvIndex", "int"),
    ("icon_url", "weatherIconUrl", "first_value"),
]

READING_COLUMNS = [name for name, _, _ in READING_SOURCES]

# The narrower message schema the readings path needs: only the fields that
# feed a reading column, so the JSON parser skips the rest.
READING_MESSAGE_SCHEMA = T.StructType(
    [f for f in MESSAGE_SCHEMA.fields if f.name in {src for _, src, _ in READING_SOURCES}]
)

READING_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.IntegerType()),
        T.StructField("record_time", T.TimestampNTZType()),
        T.StructField("temp_c", T.ShortType()),
        T.StructField("temp_f", T.ShortType()),
        T.StructField("windspeed_kmph", T.FloatType()),
        T.StructField("windspeed_mile", T.FloatType()),
        T.StructField("winddir_degree", T.ShortType()),
        T.StructField("winddir16point", T.StringType()),
        T.StructField("precipMM", T.FloatType()),
        T.StructField("pressure", T.FloatType()),
        T.StructField("visibility", T.FloatType()),
        T.StructField("cloud_cover", T.IntegerType()),
        T.StructField("uv_index", T.IntegerType()),
        T.StructField("icon_url", T.StringType()),
    ]
)

# Measurement columns of a stored reading (everything but the id, station and time).
MEASURE_COLUMNS = READING_COLUMNS[2:]

# The store's tables.  Each entry lists (column, type, required) after the
# auto-increment id, then the table's length limits and foreign keys.
_S, _L = T.StringType(), T.LongType()
STORE_TABLES = {
    "continents": {
        "columns": [("continent", _S, True)],
        "lengths": {"continent": ("chars", 255)},
        "parents": {},
        "name": "continent",
    },
    "countries": {
        "columns": [("continent_id", _L, True), ("country_name", _S, True), ("iso_code", _S, True)],
        "lengths": {"country_name": ("chars", 255), "iso_code": ("chars", 10)},
        "parents": {"continent_id": "continents"},
        "name": "country_name",
    },
    "cities": {
        "columns": [("country_id", _L, True), ("city_name", _S, True)],
        "lengths": {"city_name": ("chars", 255)},
        "parents": {"country_id": "countries"},
        "name": "city_name",
    },
    "weather_stations": {
        "columns": [("station_name", _S, True), ("city_id", _L, True), ("station_type", _S, False)],
        "lengths": {"station_name": ("chars", 255), "station_type": ("chars", 50)},
        "parents": {"city_id": "cities"},
        "name": "station_name",
    },
    "station_operation": {
        "columns": [
            ("station_id", _L, True), ("operation_type", _S, True), ("operation_date", T.DateType(), True),
            ("provider_name", _S, False), ("note", _S, False),
        ],
        "lengths": {
            "operation_type": ("chars", 50), "provider_name": ("chars", 255), "note": ("bytes", 65535),
        },
        "parents": {"station_id": "weather_stations"},
        "name": None,
    },
    "weather_data": {
        "columns": [("station_id", _L, True), ("record_time", T.TimestampNTZType(), True)]
        + [(f.name, f.dataType, False) for f in READING_SCHEMA.fields[2:]],
        "lengths": {"winddir16point": ("chars", 5), "icon_url": ("chars", 255)},
        "parents": {"station_id": "weather_stations"},
        "name": None,
    },
}

# Dimension tables in parent-first order.
DIMENSION_TABLES = ["continents", "countries", "cities", "weather_stations", "station_operation"]
