"""Alert jobs: matching ticks to thresholds, firing once, messages and request housekeeping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.columns import local_date
from tickerflow.operators import alerts as AL
from tickerflow.operators import audit as A
from tickerflow.operators import bars as B
from tickerflow.operators import quotes as Q
from tickerflow.operators import subscriptions as S
from tickerflow.operators import ticks as K
from tickerflow.plans.common import stored_ticks, table, valid_ticks
from tickerflow.schemas import SUBSCRIPTIONS
from tickerflow.session import new_work_dir
from tickerflow.sources.messages import decode_alerts
from tickerflow.sinks.tables import append_new, child, copy_once, write_once


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AL.alertable(table(spark, tables_dir, "subscriptions"))


def alert_pairs(spark: SparkSession, tables_dir: str, from_time=None, to_time=None) -> DataFrame:
    """Every (tick, active request) pair meeting the threshold, for ticks in [from_time, to_time).

    Without bounds the window is the last UTC day that has ticks.
    """
    if from_time is None or to_time is None:
        ticks = stored_ticks(spark, tables_dir)
        last_day = ticks.agg(F.date_trunc("day", F.max("time"))).scalar()
        start = F.lit(from_time).cast("timestamp") if from_time is not None else last_day
        end = F.lit(to_time).cast("timestamp") if to_time is not None else last_day + F.expr("INTERVAL 1 DAY")
    else:
        ticks = valid_ticks(spark, tables_dir)
        start, end = F.lit(from_time).cast("timestamp"), F.lit(to_time).cast("timestamp")
    window = ticks.where((F.col("time") >= start) & (F.col("time") < end))
    return AL.alert_pairs(window, _requests(spark, tables_dir))


def first_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each active request, the first tick at or below its threshold over the whole tick table."""
    return AL.first_alerts(stored_ticks(spark, tables_dir), _requests(spark, tables_dir))


def subscription_deactivation(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The subscriptions table rewritten with fired requests inactive."""
    subs = table(spark, tables_dir, "subscriptions")
    updated = AL.deactivate(subs, first_alerts(spark, tables_dir))
    return write_once(updated, target or new_work_dir(spark, "subscriptions"))


def subscription_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """invalid / inactive / fired / pending for every request."""
    return AL.status(table(spark, tables_dir, "subscriptions"), first_alerts(spark, tables_dir))


def alert_proximity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance in percent between each active request's threshold and its ticker's latest price."""
    return AL.proximity(_requests(spark, tables_dir), K.latest_prices(valid_ticks(spark, tables_dir)))


def alert_wait_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, seconds between registration and firing."""
    return AL.wait_times(first_alerts(spark, tables_dir), table(spark, tables_dir, "subscriptions"))


def false_alarms(spark: SparkSession, tables_dir: str, max_drop: float = 0.2) -> DataFrame:
    """Fired alerts set off by a single price far below the quotes around it."""
    ticks = stored_ticks(spark, tables_dir)
    return AL.false_alarms(AL.first_alerts(ticks, _requests(spark, tables_dir)), ticks, max_drop)


def alert_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the mail of each published alert was delivered, repeated or lost."""
    return AL.delivery_audit(decode_alerts(table(spark, tables_dir, "alert_messages")),
                             table(spark, tables_dir, "mail_deliveries"), table(spark, tables_dir, "subscriptions"))


def alert_odds(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """How often each active request's threshold would have been reached within ``n`` trading days."""
    bars = table(spark, tables_dir, "daily_bars")
    requests = AL.alertable(table(spark, tables_dir, "subscriptions"))
    return B.threshold_odds(requests, Q.last_closes(bars), B.lows_ahead(bars, n))


def alert_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each active request, the first stored day whose low reached its threshold."""
    bars = B.one_per_day(table(spark, tables_dir, "daily_bars"))
    return AL.backtest(bars, _requests(spark, tables_dir))


def alert_send(spark: SparkSession, tables_dir: str, target: str | None = None, run_time=None) -> DataFrame:
    """Fired alerts as outbox messages; fired requests are deactivated and each message is logged when it is first stored.

    Under ``target`` (a new folder by default) the job writes ``outbox``
    (appending only new message ids), ``subscriptions`` (the deactivated copy)
    and ``audit_log``.
    """
    target = target or new_work_dir(spark, "alert_send")
    fired = first_alerts(spark, tables_dir).checkpoint(eager=True)
    messages = AL.alert_messages(fired)
    subs = table(spark, tables_dir, "subscriptions")
    AL.deactivate(subs, fired).write.mode("overwrite").parquet(child(target, "subscriptions"))
    outbox_rows = messages.select("message_id", "kind", "recipient", "stock_ticker", "subject", "body", "message")
    sent = append_new(outbox_rows, child(target, "outbox"), ["message_id"])
    rt = F.lit(run_time).cast("timestamp") if run_time is not None else F.current_timestamp()
    events = A.event(sent, rt, "INFO", A.EMAIL_TOPIC, "stock_ticker", F.col("message"))
    events.withColumn("day", A.log_day()).write.mode("append").partitionBy("day").parquet(child(target, "audit_log"))
    return messages


def subscription_quarantine(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Requests that can never work, written to a quarantine table."""
    flagged = S.quarantine(table(spark, tables_dir, "subscriptions"), table(spark, tables_dir, "tickers"))
    return write_once(flagged, target or new_work_dir(spark, "subscription_quarantine"))


def subscriber_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per email address: requests, active ones, tickers, news and registration span."""
    return S.summary(table(spark, tables_dir, "subscriptions"))


def duplicate_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests submitted more than once, with the copy to keep."""
    return S.duplicates(table(spark, tables_dir, "subscriptions"))


def approx_recipients_per_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct addresses with an active request, per ticker."""
    return S.recipients_per_ticker(table(spark, tables_dir, "subscriptions"))


def registration_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required-field check of each posted registration form."""
    return S.validate_forms(table(spark, tables_dir, "registration_forms"))


def registration_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: forms posted and valid, and of the requests registered that day those stored, fired and closed."""
    forms = registration_validation(spark, tables_dir).select(
        local_date("submitted_at", "UTC").alias("day"), F.lit(1).alias("posted"), F.col("valid").cast("int").alias("valid"))
    fired = first_alerts(spark, tables_dir).select("_id", F.lit(1).alias("fired"))
    requests = (table(spark, tables_dir, "subscriptions").where("registered_at is not null").join(fired, "_id", "left")
                .select(local_date("registered_at", "UTC").alias("day"), F.lit(1).alias("stored"), "fired",
                        (F.col("is_active") == 0).cast("int").alias("closed")))
    counts = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
              for c in ("posted", "valid", "stored", "fired", "closed")]
    return forms.unionByName(requests, allowMissingColumns=True).groupBy("day").agg(*counts)


def registration_intake(spark: SparkSession, tables_dir: str, subscriptions_table: str | None = None,
                        target: str | None = None, run_time=None) -> DataFrame:
    """Valid forms stored as new active requests; invalid ones quarantined; each stored one logged.

    New requests are appended to ``subscriptions_table`` (by default a copy of
    the stored subscriptions under ``target``) without repeating an ``_id``.
    """
    target = target or new_work_dir(spark, "registration_intake")
    forms = table(spark, tables_dir, "registration_forms")
    S.invalid_forms(forms).write.mode("overwrite").parquet(child(target, "quarantine"))
    if subscriptions_table is None:
        subscriptions_table = child(target, "subscriptions")
        copy_once(table(spark, tables_dir, "subscriptions"), subscriptions_table)
    requests = S.forms_to_requests(forms)
    stored = append_new(requests.select(*[c.name for c in SUBSCRIPTIONS.fields]), subscriptions_table, ["_id"])
    rt = F.lit(run_time).cast("timestamp") if run_time is not None else F.current_timestamp()
    events = A.event(stored, rt, "INFO", A.REGISTRATION_TOPIC, "stock_ticker",
                     A.text("registered ", F.col("email_address"), " for ", F.col("stock_ticker"), " at ",
                            F.col("price")))
    events.withColumn("day", A.log_day()).write.mode("append").partitionBy("day").parquet(child(target, "audit_log"))
    return requests
