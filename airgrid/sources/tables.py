"""Readers for the input tables and for the raw delivered files.

A data folder holds one Parquet table per input, named ``<table>.parquet``.
The raw readers turn delivered text files into the same tables, so every job
downstream works the same whichever form the data arrives in.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from airgrid.operators.joins import broadcast_if_small
from airgrid.sources.schemas import TABLES, TRAFFIC_READINGS, WEATHER_VALUE_FIELDS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a stream of the files that land in its location.

    The location may be a folder of Parquet files or a single file; the path is
    given as a one-alternative glob so that both forms stream alike.
    """
    path = table_path(data_dir, name)
    parent, _, leaf = path.rpartition("/")
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{parent}/{{{leaf}}}")


def delivered_file() -> Column:
    """Name of the delivered file a row was read from.

    A delivery is a file, or a folder of part files named after it (also as
    ``archivo=<name>``, as a partitioned write lays it out).
    """
    name = F.regexp_extract(F.col("_metadata.file_path"), r"/(?:archivo=)?([^/]+?)(?:/part-[^/]*)?$", 1)
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files below ``folder``, without reading them: ``archivo, path, location, bytes, modified``.

    ``location`` is the path as a scan of the file reports it.

    A delivery of several part files has several rows.  Files without content
    are not listed.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    return found.select(
        delivered_file().alias("archivo"),
        "path",
        F.input_file_name().alias("location"),
        F.col("length").alias("bytes"),
        F.col("modificationTime").alias("modified"),
    )


def _with_file_names(rows: DataFrame, names: DataFrame | None) -> DataFrame:
    """Rows of text files with the name of their delivery as ``archivo``.

    ``names`` lists it for each ``location`` (see ``delivered_files``).  Without
    it the name is cut out of the path again for every row, which takes longer
    than reading the row.
    """
    if names is None:
        return rows.withColumn("archivo", delivered_file())
    located = rows.withColumn("location", F.input_file_name())
    return located.join(broadcast_if_small(names.select("location", "archivo")), "location").drop("location")


def exact_paths(paths: list[str]) -> list[str]:
    """Paths as a reader takes them: characters of file patterns stand for themselves."""
    return [re.sub(r"([\\{}\[\]*?])", r"\\\1", path) for path in paths]


def read_traffic_csv(
    spark: SparkSession, paths: list[str], sep: str = ";", header: bool = True, names: DataFrame | None = None
) -> DataFrame:
    """Raw traffic CSV files to the ``traffic_readings`` table.

    The schema is declared; the file name becomes ``archivo`` so that each row
    can be matched to its delivery in the manifest; ``names`` gives the names of
    many files faster.
    """
    reader = spark.read.schema(_traffic_csv_schema()).option("sep", sep).option("header", header).option("mode", "PERMISSIVE")
    return _with_file_names(reader.csv(paths), names)


def _traffic_csv_schema() -> StructType:
    return StructType([f for f in TRAFFIC_READINGS.fields if f.name != "archivo"])


def read_air_text(spark: SparkSession, paths: list[str], names: DataFrame | None = None) -> DataFrame:
    """Raw air-quality files (fixed width or CSV) to the ``air_lines`` table.

    Text files carry no line numbers that Spark can recover cheaply, so
    ``num_linea`` is null here; parsing does not depend on it.  ``names`` is as in
    ``read_traffic_csv``.
    """
    return _with_file_names(spark.read.text(paths), names).select(
        "archivo",
        F.lit(None).cast("bigint").alias("num_linea"),
        F.col("value").alias("linea"),
    )


def read_weather_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Daily weather records stored one JSON object per line, all fields as text."""
    names = ("fecha", "indicativo", "nombre", "provincia", "altitud", *WEATHER_VALUE_FIELDS)
    schema = StructType([StructField(n, StringType(), True) for n in names])
    return spark.read.schema(schema).json(path)


__all__ = [
    "read_table",
    "read_tables",
    "stream_table",
    "read_traffic_csv",
    "read_air_text",
    "read_weather_json_lines",
    "table_path",
]
