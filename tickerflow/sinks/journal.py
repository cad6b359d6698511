"""Tables that are written together, so that a run counts as a whole or not at all.

Every run writes its rows into folders of its own, one in each table. One small commit
record, written last, makes them all visible. A run that stops before that leaves
folders that no reader looks at, and the next run does the work again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow.sinks.tables import exists, read_or_empty

COMMITS = T.StructType([T.StructField("number", T.LongType()), T.StructField("run", T.StringType()),
                        T.StructField("position", T.LongType()), T.StructField("committed_at", T.TimestampType())])


class Journal:
    """One run over the tables under ``root``. Runs over the same tables follow one another, never side by side.

    The names of its folders begin with ``label``, so that a finished run can be found again.
    """

    def __init__(self, spark: SparkSession, root: str, label: str = ""):
        self.spark, self.root = spark, root.rstrip("/")
        self.run = label + uuid.uuid4().hex
        self.last: Row | None = self.commits().orderBy(F.desc("number")).limit(1).first()

    def commits(self) -> DataFrame:
        """One row per finished run: its ``number`` and folder name, and how far it has read its input."""
        return read_or_empty(self.spark, f"{self.root}/commits", COMMITS)

    def write(self, table: str, rows: DataFrame, partition_by: Iterable[str] = (), **options) -> DataFrame:
        """Store this run's rows of a table and return them as stored. Rows of other runs are not touched."""
        path = f"{self.root}/{table}/run={self.run}"
        form = options.pop("format", "parquet")
        rows.write.partitionBy(*partition_by).options(**options).format(form).save(path)
        return self.spark.read.schema(rows.schema).options(**options).format(form).load(path).select(*rows.columns)

    def read(self, table: str, schema: T.StructType | str, **options) -> DataFrame:
        """The rows of all finished runs; the commit records prune the folders of others."""
        schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
        if self.last is None:
            return self.spark.createDataFrame([], schema)
        form = options.pop("format", "parquet")
        rows = (self.spark.read.schema(T.StructType([*schema.fields, T.StructField("run", T.StringType())]))
                .options(**options).format(form).load(f"{self.root}/{table}"))
        return rows.join(F.broadcast(self.commits().select("run")), "run", "left_semi").select(*schema.names)

    def read_last(self, table: str, schema: str) -> DataFrame:
        """The rows of the last finished run that wrote ``table``, for tables that are written in full each time."""
        newest_first = self.commits().orderBy(F.desc("number")).toLocalIterator()
        paths = (f"{self.root}/{table}/run={commit['run']}" for commit in newest_first)
        path = next((p for p in paths if exists(self.spark, p)), None)
        return self.spark.read.schema(schema).parquet(path) if path else self.spark.createDataFrame([], schema)

    def commit(self, position: int | None) -> None:
        """Make all that this run wrote visible, with one file that appears at once."""
        number = self.last["number"] + 1 if self.last else 0
        (self.spark.range(1).select(F.lit(number).cast("bigint").alias("number"), F.lit(self.run).alias("run"),
                                    F.lit(position).cast("bigint").alias("position"), F.current_timestamp().alias("committed_at"))
         .coalesce(1).write.mode("append").parquet(f"{self.root}/commits"))
        self.last = self.commits().orderBy(F.desc("number")).limit(1).first()
