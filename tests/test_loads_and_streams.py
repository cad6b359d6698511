"""Loads are idempotent and streams equal their batch counterparts across restarts."""

import collections
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickerflow.operators import ticks as K
from tickerflow.plans import alerts, bars, news
from tickerflow.plans.common import table, valid_ticks
from tickerflow.schemas import ALERT_MESSAGES
from tickerflow.sources.messages import decode_alerts

SMALL = "sf0.001"


def rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_bar_load_twice_appends_nothing(spark, scratch):
    folder = data_dir(SMALL)
    target = f"{scratch}/daily_bars"
    table(spark, folder, "daily_bars").write.parquet(target)
    first = bars.daily_bar_load(spark, folder, bars_table=target, run_time="2024-03-30 00:00:00")
    inserted = first.collect()
    expected = bars.new_bars(spark, folder).select("ticker", "business_day").collect()
    assert sorted((r.ticker, r.business_day) for r in inserted) == sorted(tuple(r) for r in expected)
    ids = [r.id for r in sorted(inserted, key=lambda r: r.id)]
    assert ids and ids[0] > table(spark, folder, "daily_bars").agg(F.max("id")).first()[0]
    assert len(set(ids)) == len(ids)
    second = bars.daily_bar_load(spark, folder, bars_table=target, run_time="2024-03-30 00:00:00")
    assert second.count() == 0


def test_news_load_twice_appends_nothing(spark, scratch):
    folder = data_dir(SMALL)
    store = f"{scratch}/articles"
    table(spark, folder, "stored_articles").write.partitionBy("date").parquet(store)
    first = news.news_article_load(spark, folder, store=store).collect()
    assert len(first) == news.new_articles(spark, folder).count()
    assert all(len(r._id) == 24 for r in first)
    assert news.news_article_load(spark, folder, store=store).count() == 0


def test_new_plus_duplicate_rows_equal_incoming(spark):
    folder = data_dir("sf0.01")
    new = bars.new_bars(spark, folder).count()
    dup = bars.duplicate_bars(spark, folder).count()
    from tickerflow.operators import bars as B
    incoming = B.incoming_bars(bars.bar_extract(spark, folder), table(spark, folder, "tickers")).count()
    assert new + dup == incoming


@pytest.mark.parametrize("job", [alerts.subscription_deactivation])
def test_deactivation_rerun_changes_nothing(spark, job, scratch):
    folder = data_dir(SMALL)
    once = job(spark, folder, target=f"{scratch}/once")
    from tickerflow.operators import alerts as AL
    again = AL.deactivate(once, AL.first_alerts(valid_ticks(spark, folder), AL.alertable(once)))
    assert rows(again) == rows(once)


def test_digests_are_stored_and_logged_once(spark, scratch):
    for _ in range(2):
        sent = news.news_digest_send(spark, data_dir("sf0.01"), target=f"{scratch}/mail").count()
        assert spark.read.parquet(f"{scratch}/mail/outbox").count() == sent
        assert spark.read.parquet(f"{scratch}/mail/audit_log").count() == sent


def test_second_load_logs_that_nothing_was_inserted(spark, scratch):
    folder = data_dir(SMALL)
    stored = f"{scratch}/daily_bars"
    table(spark, folder, "daily_bars").write.parquet(stored)
    for run, log in enumerate((f"{scratch}/first", f"{scratch}/second")):
        loaded = bars.daily_bar_load(spark, folder, bars_table=stored, log_table=log).count()
        counts = spark.read.parquet(log).where("ticker is null").select(
            F.regexp_extract("message", r"inserted (\d+) bars", 1).cast("int").alias("n"))
        assert counts.agg(F.sum("n")).first()[0] == loaded
        assert (loaded > 0) == (run == 0)


def test_registrations_are_stored_and_logged_once(spark, scratch):
    for _ in range(2):
        valid = alerts.registration_intake(spark, data_dir(SMALL), target=f"{scratch}/intake").count()
        assert spark.read.parquet(f"{scratch}/intake/audit_log").count() == valid


def test_news_run_mails_from_the_updated_store_once(spark, scratch):
    folder = data_dir("sf0.01")
    first = news.daily_news_run(spark, folder, target=f"{scratch}/run").collect()
    again = news.daily_news_run(spark, folder, target=f"{scratch}/run").collect()
    assert first and all(0 <= r.added_count <= r.article_count for r in first)
    assert len(again) == len(first) and all(r.added_count == 0 for r in again)
    assert spark.read.parquet(f"{scratch}/run/outbox").count() == len(first)


def test_alert_messages_that_cannot_be_mailed_are_skipped(spark):
    # Invented messages: only the first one is complete.
    good = '{"_id": "a", "email_address": "x@example.com", "stock_ticker": "T", "price": " 12.50 "}'
    values = [good, None, "", "null", "{}", good[:-5], good + " x", good.replace(" 12.50 ", "NaN"),
              good.replace('"T"', "null"), f"[{good}]"]
    messages = spark.createDataFrame([(i, None, None, v) for i, v in enumerate(values)], ALERT_MESSAGES)
    assert [(r.alert_offset, r.threshold) for r in decode_alerts(messages).collect()] == [(0, 12.5)]


def test_heavy_hitters_reach_their_share(spark):
    ticks = spark.createDataFrame([(t,) for t in "a" * 60 + "b" * 30 + "c" * 10], "stock_ticker string")
    assert {tuple(r) for r in K.heavy_hitters(ticks, 0.3).collect()} == {("a", 60.0, 0.6), ("b", 30.0, 0.3)}
