"""Large backlogs, busy tickers and long mails: what keeps their work spread out and in proportion."""

import datetime as dt
import glob
import os
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickerflow.operators import alerts as AL
from tickerflow.operators import news as N
from tickerflow.plans import alerts
from tickerflow.plans.news import append_digests

START = dt.datetime(2024, 3, 5, 15)
TICK = "seq bigint, stock_ticker string, current_price double, time timestamp"
REQUEST = ("_id string, stock_ticker string, threshold double, registered_at timestamp, first_name string, "
           "last_name string, email_address string")


def test_long_mails_are_stored_once_in_small_row_groups(spark, scratch):
    # Made-up readers and articles.
    readers = spark.range(3000).select(F.lit("ann").alias("first_name"), F.concat("id", F.lit("@example.com")).alias("email_address"),
                                       F.lit("T").alias("stock_ticker"))
    stored = spark.range(50).select(
        F.col("id").cast("string").alias("_id"), F.lit("d").alias("date"), F.lit("T").alias("ticker"), F.lit("2024-03-05T10:00:00Z").alias("published_at"),
        F.sha2(F.col("id").cast("string"), 512).alias("title"), *[F.lit("x").alias(c) for c in ("publisher", "author", "article")])
    headers = N.digest_headers(readers, stored, "d")
    assert append_digests(headers, stored, "d", f"{scratch}/outbox").count() == 3000
    assert append_digests(headers, stored, "d", f"{scratch}/outbox").count() == 0
    files = glob.glob(f"{scratch}/outbox/*.parquet")
    groups = [m.row_group(i).num_rows for m in (pq.ParquetFile(f).metadata for f in files) for i in range(m.num_row_groups)]
    assert sum(groups) == 3000 and max(groups) <= 200
    text = spark.read.parquet(f"{scratch}/outbox").agg(F.sum(F.length("body"))).first()[0]
    assert sum(os.path.getsize(f) for f in files) < text / 20


def test_pairs_of_a_busy_ticker_come_from_many_tasks(spark):
    ticks = spark.createDataFrame([(i, "T", float(i), START) for i in range(20)], TICK).coalesce(1)
    requests = spark.createDataFrame([(str(i), "T", 9.0, None, "a", "b", "c") for i in range(200)], REQUEST)
    pairs = AL.alert_pairs(ticks, requests).withColumn("task", F.spark_partition_id())
    assert pairs.count() == 2000 and pairs.select("_id", "seq").distinct().count() == 2000
    assert pairs.select("task").distinct().count() > 2


def test_published_matches_are_put_together_from_texts_rendered_once(spark):
    # Made-up ticks and requests; a missing name is left out of the message.
    ticks = spark.createDataFrame([(i, "T", i + 0.5, START) for i in range(20)], TICK)
    requests = spark.createDataFrame([(str(i), "T", 9.0, None, None if i % 2 else 'a"n', "b", "c") for i in range(30)], REQUEST)
    messages = AL.match_messages(ticks, requests, "yyyy-MM-dd'T'HH:mm:ssXXX")
    pairs = AL.alert_pairs(ticks, requests)
    want = pairs.select("_id", "seq", F.to_json(F.struct(*pairs.columns), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX"})).collect()
    assert len(want) == 270
    assert sorted((r.key, r.seq, r.value) for r in messages.collect()) == sorted(map(tuple, want))
    above_join = messages._jdf.queryExecution().optimizedPlan().toString().split("Join Inner")[0]
    assert "concat" in above_join and "Json" not in above_join


def test_false_alarms_parse_the_messages_once(spark):
    found = alerts.false_alarms(spark, data_dir("sf0.001"))
    assert not [f for f in found.inputFiles() if "tick_messages" in f]
