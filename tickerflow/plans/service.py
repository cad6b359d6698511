"""The real-time process as one job: polled quotes in, price changes stored and archived, alerts fired and mailed once.

The job is run after each poll, or over a backlog, with the same ``target``. It reads the
responses that came since its last run, so its work follows the new input and not the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.columns import NEW_YORK, local_date
from tickerflow.operators import alerts as AL
from tickerflow.operators import audit as A
from tickerflow.operators import ticks as K
from tickerflow.plans.common import table
from tickerflow.session import new_work_dir
from tickerflow.sinks.journal import Journal
from tickerflow.sources.responses import quote_extract

TICK = "seq bigint, stock_ticker string, current_price double, time timestamp"
ALERT = ("_id string, stock_ticker string, threshold double, seq bigint, current_price double, time timestamp, "
         "first_name string, last_name string, email_address string")
ARCHIVE_TIMES = {"format": "json", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def fresh_changes(quotes: DataFrame, newest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Price changes among new quotes, and the ``newest`` quote of every ticker after them.

    The newest known quote of a ticker stands before its new ones. A quote that is older than
    it came too late and is left out.
    """
    since = newest.select("stock_ticker", F.col("time").alias("_since"))
    on_time = (quotes.join(since, "stock_ticker", "left").where("_since is null or time >= _since")
               .select(*K.TICK_COLUMNS, F.lit(True).alias("_new")))
    both = on_time.unionByName(newest.select(*K.TICK_COLUMNS, F.lit(False).alias("_new")))
    changes = K.price_changes(both).join(newest.select("seq"), "seq", "left_anti")
    latest = K.latest_prices(both).withColumnRenamed("last_time", "time").select(*K.TICK_COLUMNS)
    return changes, latest


def quote_alert_service(spark: SparkSession, tables_dir: str, target: str | None = None, tz: str = NEW_YORK,
                        subscriptions: DataFrame | None = None) -> DataFrame:
    """Runs the whole process over the quote responses that came since its last run; returns the alerts it fired.

    Under ``target`` (a new folder by default) it adds to ``ticks``, ``archive`` (JSON lines by New York
    date and ticker), ``alerts``, ``outbox`` and ``audit_log``, and writes ``subscriptions`` with all fired requests
    inactive. One commit record makes a run's rows count together (see :class:`Journal`), so a run that
    stopped half-way is done again, and no tick, alert or mail comes twice. ``subscriptions`` are those of
    the tables folder unless given.
    """
    journal = Journal(spark, target or new_work_dir(spark, "quote_alert_service"))
    responses = table(spark, tables_dir, "quote_responses")
    if journal.last is not None and journal.last["position"] is not None:
        responses = responses.where(F.col("response_id") > journal.last["position"])
    position = responses.agg(F.max("response_id")).first()[0]
    if position is None and journal.last is not None:
        return _report(journal.read("alerts", ALERT).limit(0))

    universe = table(spark, tables_dir, "tickers").select(F.col("ticker").alias("stock_ticker")).distinct()
    quotes = quote_extract(responses).join(universe, "stock_ticker", "left_semi")
    changes, newest = fresh_changes(quotes, journal.read_last("newest", TICK))
    journal.write("newest", newest)
    ticks = journal.write("ticks", changes)
    dated = ticks.withColumn("ticker", F.col("stock_ticker")).withColumn("date", local_date("time", tz))
    journal.write("archive", dated.repartition("date", "ticker"), ["date", "ticker"], **ARCHIVE_TIMES)

    if subscriptions is None:
        subscriptions = table(spark, tables_dir, "subscriptions")
    earlier = journal.read("alerts", ALERT).select("_id")
    waiting = AL.alertable(subscriptions).join(earlier, "_id", "left_anti")
    fired = journal.write("alerts", AL.first_alerts(ticks, waiting).select(*AL.FIRST_ALERT_COLUMNS))
    journal.write("subscriptions", AL.deactivate(subscriptions, earlier.unionByName(fired.select("_id"))))
    mails = journal.write("outbox", AL.alert_messages(fired))
    journal.write("audit_log", A.event(mails, F.current_timestamp(), "INFO", A.EMAIL_TOPIC, "stock_ticker", F.col("message")))
    journal.commit(position)
    return _report(fired)


def _report(fired: DataFrame) -> DataFrame:
    mails = AL.alert_messages(fired).select("_id", "recipient", "greeting_name", "threshold_text")
    return fired.select("_id", "stock_ticker", "threshold", "seq", "current_price", "time").join(mails, "_id")
