"""Declared schemas of the input tables and the fixed layouts of the feeds.

Every table is read with its schema declared, never inferred, so a scan reads
only the columns a job needs and types are settled once, on read.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


TRAFFIC_READINGS = _schema(
    ("identif", StringType()),
    ("fecha", StringType()),
    ("tipo_elem", StringType()),
    ("intensidad", DoubleType()),
    ("ocupacion", DoubleType()),
    ("carga", LongType()),
    ("vmed", DoubleType()),
    ("error", StringType()),
    ("periodo_integracion", LongType()),
    ("archivo", StringType()),
)

TRAFFIC_SENSORS = _schema(
    ("id", LongType()),
    ("cod_cent", StringType()),
    ("nombre", StringType()),
    ("tipo_elem", StringType()),
    ("distrito", LongType()),
    ("utm_x", DoubleType()),
    ("utm_y", DoubleType()),
)

AIR_LINES = _schema(
    ("archivo", StringType()),
    ("num_linea", LongType()),
    ("linea", StringType()),
)

AIR_STATIONS = _schema(
    ("identif", StringType()),
    ("nombre", StringType()),
    ("distrito", LongType()),
    ("altitud", LongType()),
    ("latitud", DoubleType()),
    ("longitud", DoubleType()),
    ("fecha_alta", DateType()),
)

SOURCE_FILES = _schema(
    ("archivo", StringType()),
    ("tipo", StringType()),
    ("periodo", StringType()),
    ("separador", StringType()),
    ("cabecera", BooleanType()),
    ("recibido", TimestampNTZType()),
)

WEATHER_STATIONS = _schema(
    ("indicativo", StringType()),
    ("nombre", StringType()),
    ("provincia", StringType()),
    ("altitud", StringType()),
    ("latitud", StringType()),
    ("longitud", StringType()),
    ("indsinop", StringType()),
)

DISTRICT_WEATHER_STATION = _schema(
    ("zona", StringType()),
    ("distrito", LongType()),
    ("identificador", StringType()),
)

WEATHER_RESPONSES = _schema(
    ("indicativo", StringType()),
    ("fecha", DateType()),
    ("solicitado", TimestampNTZType()),
    ("envelope", StringType()),
    ("payload", StringType()),
)

POLLUTANT_CODES = _schema(
    ("codigo", LongType()),
    ("magnitud", StringType()),
    ("unidad", StringType()),
)

TABLES: dict[str, StructType] = {
    "traffic_readings": TRAFFIC_READINGS,
    "traffic_sensors": TRAFFIC_SENSORS,
    "air_lines": AIR_LINES,
    "air_stations": AIR_STATIONS,
    "source_files": SOURCE_FILES,
    "weather_stations": WEATHER_STATIONS,
    "district_weather_station": DISTRICT_WEATHER_STATION,
    "weather_responses": WEATHER_RESPONSES,
    "pollutant_codes": POLLUTANT_CODES,
}

# Pollutant codes of the air feed that the feature table uses, with the column
# name each one gets: 08 NO2, 09 PM2.5, 12 NOx, 14 O3.
POLLUTANTS: dict[int, str] = {8: "no2", 9: "pm25", 12: "nox", 14: "o3"}

# Fixed-width air line: widths of the nine header fields from position 1
# (province, municipality, station, pollutant, technique, period, year, month,
# day), then 24 hours of a 5-character value followed by a 1-character flag.
AIR_HEADER_WIDTHS = (2, 3, 3, 2, 2, 2, 2, 2, 2)
AIR_FIRST_VALUE_POSITION = 21
AIR_VALUE_WIDTH = 5
AIR_HOUR_STRIDE = 6
AIR_FIXED_LINE_LENGTH = 164
# A CSV air line holds the nine header fields and 24 value/flag pairs.
AIR_CSV_FIELDS = 57
AIR_HOURS = 24
# Flag of a valid air reading.
VALID_FLAG = "V"
# Air files of periods up to this year are not loaded.
AIR_LAST_EXCLUDED_YEAR = 2012

# Spanish month abbreviations used in file period labels such as ``dic_2012``,
# January to December.
MONTH_ABBREVIATIONS = ("ene", "feb", "mar", "abr", "may", "jun", "jul", "ago", "sep", "oct", "nov", "dic")

# Request path of the daily weather service for one station and day.
WEATHER_PATH_FORMAT = (
    "/api/valores/climatologicos/diarios/datos/fechaini/%sT00:00:00UTC/fechafin/%sT23:59:59UTC/estacion/%s/"
)

# Fields of a daily weather record that hold numbers written with a decimal comma.
WEATHER_VALUE_FIELDS = ("tmax", "tmed", "tmin", "velmedia", "prec")
