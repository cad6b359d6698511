"""Mirrored topics hold every message once, character for character, in any format and at any pace."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tickerflow.streaming import mirror as MI

AT = dt.datetime(2024, 3, 12, 14, 0, 0, 123456)
# Made-up messages: blanks, quotes, line breaks, other scripts, empty and missing texts, and a copy.
TEXTS = [(None, ""), ("", None), (" a ", '{"x": "\\n"}'), ("k", 'say "hi", \\'), ("k", "two\r\nlines and\ttabs"), ("ж", "日本 😀"),
         ("k", "{broken"), ("k", "{broken")]
ROWS = [(i, AT + dt.timedelta(microseconds=i), key, value) for i, (key, value) in enumerate(TEXTS)]


def test_broker_records_keep_place_and_time(spark):
    messages = spark.createDataFrame(ROWS, MI.MIRRORED)
    records = MI.to_records(messages, "alerts").withColumn("key", F.col("key").cast("binary")).withColumn(
        "value", F.col("value").cast("binary"))
    again = records.unionByName(records.limit(3))
    assert sorted(tuple(r) for r in MI.from_records(again).collect()) == [("alerts", *row) for row in ROWS]
