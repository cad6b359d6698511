"""Copies message topics from one broker or file store to another, message for message."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickerflow.sources.streams import MessageSource, message_stream

# Text formats would otherwise cut times to milliseconds.
EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
MIRRORED = "position bigint, ingested_at timestamp, key string, value string"


def to_records(messages: DataFrame, topic: str) -> DataFrame:
    """Messages as a broker takes them. It gives them new offsets, so the old place and time travel as headers."""
    headers = [F.struct(F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value"))
               for name, value in (("position", F.col("position")), ("ingested_at", F.unix_micros("ingested_at")))]
    return messages.select(F.lit(topic).alias("topic"), "key", "value", F.array(*headers).alias("headers"))


def from_records(records: DataFrame) -> DataFrame:
    """Mirrored messages read back from a broker with their headers.

    A broker may get a batch again after a failure; each message counts once by its old place.
    """
    header = F.map_from_entries(F.transform("headers", lambda h: F.struct(h["key"], h["value"].cast("string"))))
    return records.select(
        "topic", header["position"].cast("bigint").alias("position"),
        F.timestamp_micros(header["ingested_at"].cast("bigint")).alias("ingested_at"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")).dropDuplicates(["topic", "position"])


def start_mirror(spark: SparkSession, source: MessageSource, schema: T.StructType, topic: str, format: str,
                 options: Mapping[str, str], checkpoint: str) -> StreamingQuery:
    """Copy the messages of ``source`` to ``topic`` in the store that ``format`` and ``options`` name.

    The first column of ``schema`` is the place of a message in its topic. A file store keeps each topic
    in a folder under ``path`` and takes every batch once. It needs a format that tells null from
    empty text, such as Parquet, ORC or JSON.
    """
    source = MessageSource(source.format, EXACT_TIMES | dict(source.options), source.rate)
    messages = message_stream(spark, source, schema)
    key = F.col("key") if "key" in schema.names else F.lit(None).cast("string")
    rows = messages.select(F.col(schema.names[0]).alias("position"), "ingested_at", key.alias("key"), "value")
    options = EXACT_TIMES | dict(options)
    if format == "kafka":
        rows = to_records(rows, topic)
    else:
        options["path"] = f"{options['path']}/topic={topic}"
    return (rows.writeStream.format(format).options(**options).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_mirror(spark: SparkSession, topic: str, format: str, options: Mapping[str, str]) -> DataFrame:
    """The mirrored messages of one topic."""
    if format == "kafka":
        return from_records(spark.read.format(format).options(**options, subscribe=topic, includeHeaders="true").load())
    options = EXACT_TIMES | dict(options)
    options["path"] = f"{options['path']}/topic={topic}"
    rows = spark.read.schema(MIRRORED).format(format).options(**options).load()
    return rows.select(F.lit(topic).alias("topic"), "position", "ingested_at", "key", "value")
