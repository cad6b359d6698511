"""Read the stored tables under their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table (a Parquet file or folder) with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def read_from(spark: SparkSession, name: str, format: str, options: Mapping[str, str]) -> DataFrame:
    """A table kept elsewhere, by format and options, with the fields that its schema declares.

    A database has its own types, which are cast; every other source is read under the schema.
    """
    reader = spark.read.format(format).options(**options)
    rows = reader.load() if format == "jdbc" else reader.schema(TABLES[name]).load()
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLES[name].fields])
