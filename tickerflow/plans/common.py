"""Shared inputs of the jobs: tables, decoded ticks and parsed subscriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerflow.session import new_work_dir
from tickerflow.sinks.files import write_and_read
from tickerflow.sources.messages import decode_valid_ticks
from tickerflow.sources.tables import read_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def valid_ticks(spark: SparkSession, tables_dir: str, keep_value: bool = False) -> DataFrame:
    """Valid ticks decoded from the landed tick messages."""
    return decode_valid_ticks(table(spark, tables_dir, "tick_messages"), keep_value=keep_value)


def stored_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ticks as a table under the work root, for jobs that read them more than once.

    Their messages are parsed a single time, and later passes read only the columns they need.
    """
    return write_and_read(valid_ticks(spark, tables_dir), new_work_dir(spark, "decoded_ticks"))
