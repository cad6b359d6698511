"""A whole trading day on made-up tables: who gets which mail, a second run, and a board that fails."""

import datetime as dt
import json

from tickerflow.operators import quotes as Q
from tickerflow.plans.trading_day import trading_day_run
from tickerflow.schemas import TABLES
from tickerflow.sinks.journal import Journal

DAY = dt.datetime(2024, 3, 12)


def quote(number, ticker, price, hour, day=0):
    body = json.dumps({"financialData": {"currentPrice": {"raw": price}}})
    return number, ticker, DAY + dt.timedelta(days=day, hours=hour), 200, body


def request(name, ticker, price, news="on", hour=None):
    return name, name, None, f"{name}@example.com", ticker, price, news, 1, None if hour is None else DAY + dt.timedelta(hours=hour)


STORY = {"published_utc": "2024-03-12T10:00:00Z", "title": "new", "publisher": {"name": "P"}, "author": "W", "article_url": "u"}
ROWS = {
    "tickers": [("A", "A Inc"), ("B", "B Inc")],
    "quote_responses": [quote(1, "A", 50.0, 14, -1), quote(2, "A", 40.0, 15), quote(3, "A", 30.0, 20), quote(4, "B", 9.0, 15)],
    "subscriptions": [request("yesterday", "A", "50"), request("today", "A", "40"), request("evening", "A", "30"),
                      request("reader", "A", None), request("silent", "A", None, news=None), request("late", "A", None, hour=19),
                      request("other", "B", "1")],
    "news_responses": [(1, "A", "2024-03-12", DAY, json.dumps({"results": [STORY]}))],
    "stored_articles": [("1", "2024-03-12", "A", "2024-03-12T09:00:00Z", "old", "P", "W", "u")],
    "bar_responses": [(1, "A", DAY.date(), DAY.date(), DAY + dt.timedelta(hours=20), json.dumps(
        {"results": [{"v": 1, "vw": 1.0, "o": 45.0, "c": 60.0, "h": 61.0, "l": 30.0, "n": 3, "t": 1710216000000}]}))],
    "daily_bars": [(1, "A", 1.0, 1.0, 50.0, 50.0, 50.0, 50.0, dt.date(2024, 3, 11), 1)],
}
MAILS = {("alert", "today", "today", "40.00", None), ("alert", "evening", "evening", "30.00", None),
         ("digest", None, "evening", None, 2), ("digest", None, "reader", None, 2)}


def tables(spark, folder):
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def stored(spark, target):
    service = Journal(spark, f"{target}/service")
    return (service.read("ticks", "seq bigint").count(), sorted(r[0] for r in service.read("outbox", "recipient string").collect()),
            spark.read.parquet(f"{target}/articles").count(), spark.read.parquet(f"{target}/daily_bars").count())


def test_a_second_run_adds_nothing(spark, scratch):
    folder, target = tables(spark, f"{scratch}/in"), f"{scratch}/out"
    spark.createDataFrame(ROWS["subscriptions"], TABLES["subscriptions"]).write.json(f"{scratch}/requests")
    for _ in range(2):
        mails = trading_day_run(spark, folder, "2024-03-12", target, "json", {"path": f"{scratch}/requests"}).collect()
        assert {(r.kind, r._id, r.first_name, r.threshold_text, r.article_count) for r in mails} == MAILS and len(mails) == 4
        names = ["evening", "evening", "reader", "today", "yesterday"]
        assert stored(spark, target) == (4, [f"{name}@example.com" for name in names], 2, 2)
        board = Journal(spark, f"{target}/boards").read_last("board", "stock_ticker string, current_price double, last_close double")
        assert {tuple(r) for r in board.collect()} == {("A", 30.0, 60.0), ("B", 9.0, None)}


def test_a_failed_board_leaves_a_critical_event(spark, scratch, monkeypatch):
    def fail(*args):
        raise ValueError("no board")

    monkeypatch.setattr(Q, "quote_board", fail)
    assert trading_day_run(spark, tables(spark, f"{scratch}/in"), "2024-03-12", f"{scratch}/out").count() == 4
    events = spark.read.parquet(f"{scratch}/out/audit_log").where("level = 'CRITICAL'").collect()
    assert [(r.topic, r.message) for r in events] == [("registration form", "quote board not rebuilt: ValueError")]
