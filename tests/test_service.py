"""The real-time process: runs follow one another, and a run that stops anywhere is done again."""

import datetime as dt
import json

import pytest

from tickerflow.plans.service import quote_alert_service
from tickerflow.schemas import QUOTE_RESPONSES, SUBSCRIPTIONS, TICKERS
from tickerflow.sinks.journal import Journal

TABLES = ("ticks", "archive", "alerts", "outbox", "audit_log")
OPEN = dt.datetime(2024, 3, 12, 14)


def quote(number, ticker, price, minute):
    return number, ticker, OPEN + dt.timedelta(minutes=minute), 200, json.dumps({"financialData": {"currentPrice": {"raw": price}}})


def request(name, ticker, price, minute=None, active=1):
    return (name, "ann", None, f"{name}@example.com", ticker, price, None, active,
            None if minute is None else OPEN + dt.timedelta(minutes=minute))


# Made-up polls: prices repeat, one ticker is not tracked, and one quote of the second poll comes too late.
FIRST = [quote(1, "AAA", 10.0, 0), quote(2, "AAA", 10.001, 1), quote(3, "BBB", 7.0, 1), quote(4, "AAA", 9.5, 2),
         quote(5, "ZZZ", 1.0, 2), (6, "AAA", OPEN, 503, "<html>"), quote(7, "AAA", 9.5, 4)]
SECOND = [quote(8, "AAA", 9.5, 5), quote(9, "AAA", 8.0, 3), quote(10, "AAA", 9.0, 6), quote(11, "BBB", 6.0, 6)]
REQUESTS = [request("early", "AAA", "9.5"), request("low", "AAA", "9"), request("late", "AAA", "20", 3),
            request("closed", "AAA", "50", active=0), request("other", "BBB", "6.5", 0), request("bad", "AAA", "$9")]


def tables(spark, folder, responses):
    spark.createDataFrame(responses, QUOTE_RESPONSES).write.parquet(f"{folder}/quote_responses.parquet")
    spark.createDataFrame(REQUESTS, SUBSCRIPTIONS).write.parquet(f"{folder}/subscriptions.parquet")
    spark.createDataFrame([("AAA", "A"), ("AAA", "A ADR"), ("BBB", "B")], TICKERS).write.parquet(f"{folder}/tickers.parquet")
    return folder


def seen(spark, target):
    """Number of visible rows of every table, and the state of the requests."""
    journal = Journal(spark, target)
    counts = {t: journal.read(t, "stock_ticker string", format="json" if t == "archive" else "parquet").count()
              for t in TABLES if t != "audit_log"}
    counts["audit_log"] = journal.read("audit_log", "message string").count()
    closed = {r[0] for r in journal.read_last("subscriptions", "_id string, is_active int").where("is_active = 0").collect()}
    return counts, closed


def test_each_run_takes_up_where_the_last_one_ended(spark, scratch):
    first, both = tables(spark, f"{scratch}/1", FIRST), tables(spark, f"{scratch}/2", FIRST + SECOND)
    fired = {r._id: (r.seq, r.recipient, r.greeting_name, r.threshold_text) for r in quote_alert_service(
        spark, first, f"{scratch}/out").collect()}
    assert fired == {"early": (4, "early@example.com", "Ann", "9.50")}
    assert seen(spark, f"{scratch}/out") == (
        {"ticks": 3, "archive": 3, "alerts": 1, "outbox": 1, "audit_log": 1}, {"closed", "early"})
    assert quote_alert_service(spark, first, f"{scratch}/out").count() == 0
    assert {r._id: r.seq for r in quote_alert_service(spark, both, f"{scratch}/out").collect()} == {
        "low": 10, "late": 10, "other": 11}
    ticks = Journal(spark, f"{scratch}/out").read("ticks", "seq bigint")
    assert sorted(r.seq for r in ticks.collect()) == [1, 3, 4, 10, 11]
    assert quote_alert_service(spark, both, f"{scratch}/out").count() == 0
    assert seen(spark, f"{scratch}/out")[0] == {"ticks": 5, "archive": 5, "alerts": 4, "outbox": 4, "audit_log": 4}


def test_a_run_that_stopped_anywhere_is_done_again(spark, scratch, monkeypatch):
    folder, target = tables(spark, f"{scratch}/in", FIRST), f"{scratch}/out"
    write = Journal.write

    def commit(self, position):
        raise RuntimeError("stopped")

    for writes in range(8):
        left = iter(range(writes))

        def stopping(self, *args, **options):
            if next(left, None) is None:
                raise RuntimeError("stopped")
            return write(self, *args, **options)

        with monkeypatch.context() as patch:
            patch.setattr(Journal, "write", stopping)
            patch.setattr(Journal, "commit", commit)
            with pytest.raises(RuntimeError, match="stopped"):
                quote_alert_service(spark, folder, target)
        assert Journal(spark, target).last is None
    assert quote_alert_service(spark, folder, target).count() == 1
    assert quote_alert_service(spark, folder, target).count() == 0
    assert seen(spark, target) == ({"ticks": 3, "archive": 3, "alerts": 1, "outbox": 1, "audit_log": 1}, {"closed", "early"})
