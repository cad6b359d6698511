"""One trading day from the first quote to the evening's quote board, in the order in which its jobs are scheduled."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.columns import local_date
from tickerflow.operators import alerts as AL
from tickerflow.operators import audit as A
from tickerflow.operators import news as N
from tickerflow.operators import quotes as Q
from tickerflow.operators import ticks as K
from tickerflow.plans.bars import daily_bar_load
from tickerflow.plans.common import table
from tickerflow.plans.news import news_article_load
from tickerflow.plans.service import ALERT, TICK, quote_alert_service
from tickerflow.schemas import DAILY_BARS, STORED_ARTICLES
from tickerflow.session import new_work_dir
from tickerflow.sinks.journal import Journal
from tickerflow.sinks.tables import child, copy_once
from tickerflow.sources.tables import read_from

NEWS_TIME, BARS_TIME = "19:00:00", "20:45:00"


def send_digests(service: Journal, subscriptions: DataFrame, stored: DataFrame, run_date: str) -> DataFrame:
    """Add the day's digests to the outbox of the alert service, each once, and return all of them.

    They go to requests that were registered, active and not yet fired when the news run starts.
    """
    now = F.lit(f"{run_date} {NEWS_TIME}+00:00").cast("timestamp")
    fired = service.read("alerts", ALERT).where(F.col("time") < now).select("_id")
    readers = subscriptions.where(F.col("registered_at").isNull() | (F.col("registered_at") < now)).join(fired, "_id", "left_anti")
    digests = N.digest_headers(N.news_subscribers(readers), stored, run_date).checkpoint(eager=True)
    sent = service.read("outbox", "message_id string")
    unsent = N.side_by_side(digests.join(sent, "message_id", "left_anti")).checkpoint(eager=True)
    new = service.write("outbox", N.with_bodies(unsent, stored, run_date), **N.MAIL_FILES)
    if not new.isEmpty():
        service.write("audit_log", A.event(new, now, "INFO", A.EMAIL_TOPIC, "stock_ticker", F.col("message")))
        service.commit(service.last["position"])
    return digests


def rebuild_board(boards: Journal, ticks: DataFrame, bars: DataFrame, log_table: str, now) -> None:
    """Write a new quote board; if that fails, the last one stays in use and a CRITICAL event tells why."""
    try:
        boards.write("board", Q.quote_board(K.latest_prices(ticks), Q.last_closes(bars)))
        boards.commit(None)
    except Exception as error:
        reason = f"quote board not rebuilt: {type(error).__name__}"
        A.store(A.event(boards.spark.range(1), now, "CRITICAL", A.REGISTRATION_TOPIC, None, F.lit(reason)), log_table)


def trading_day_run(spark: SparkSession, tables_dir: str, run_date: str | None = None, target: str | None = None,
                    subscriptions_format: str | None = None,
                    subscriptions_options: Mapping[str, str] | None = None) -> DataFrame:
    """Runs alerts, news load, digests, bar load and quote board for ``run_date``; returns the day's mails.

    Under ``target`` (a new folder by default) lie the alert service with the outbox (``service``), the stores
    ``articles`` and ``daily_bars``, first filled from the stored tables, the ``boards`` and the ``audit_log``.
    Every step adds only what is missing there, so a day can be run again after a stop. The run date
    is the newest one with articles by default. Subscriptions come from the tables folder, or from
    any source that Spark reads by format and options.
    """
    target = target or new_work_dir(spark, "trading_day_run")
    articles, bars, log_table = (child(target, name) for name in ("articles", "daily_bars", "audit_log"))
    subscriptions = (table(spark, tables_dir, "subscriptions") if subscriptions_format is None
                     else read_from(spark, "subscriptions", subscriptions_format, subscriptions_options or {}))
    quote_alert_service(spark, tables_dir, child(target, "service"), subscriptions=subscriptions)
    service = Journal(spark, child(target, "service"))

    copy_once(table(spark, tables_dir, "stored_articles"), articles, ["date"])
    news_article_load(spark, tables_dir, articles, log_table)
    stored = spark.read.schema(STORED_ARTICLES).parquet(articles)
    run_date = run_date or stored.agg(F.max("date")).first()[0]
    digests = send_digests(service, subscriptions, stored, run_date)

    copy_once(table(spark, tables_dir, "daily_bars"), bars)
    daily_bar_load(spark, tables_dir, bars_table=bars, log_table=log_table)
    rebuild_board(Journal(spark, child(target, "boards")), service.read("ticks", TICK), spark.read.schema(DAILY_BARS).parquet(bars),
                  log_table, F.lit(f"{run_date} {BARS_TIME}+00:00").cast("timestamp"))

    fired = service.read("alerts", ALERT).where(local_date("time", "UTC") == F.lit(run_date).cast("date"))
    alerts = AL.alert_messages(fired).select("_id", "recipient", "threshold_text").join(
        fired.select("_id", "first_name", "stock_ticker"), "_id")
    columns = ["kind", "_id", "first_name", "recipient", "stock_ticker", "threshold_text", "article_count"]
    return (alerts.withColumn("kind", F.lit("alert")).unionByName(
        digests.select("kind", "first_name", "recipient", "stock_ticker", "article_count"), allowMissingColumns=True)
        .select(*columns))
