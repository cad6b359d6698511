"""Price alerts: matching ticks to subscription thresholds, firing once, messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.columns import (fixed2, greeting_name, html_escape, local_date, parse_threshold,
                                          percent_change, stable_id)
from tickerflow.operators.asof import newest_before
from tickerflow.operators.firsthit import first_hit

FIRST_ALERT_COLUMNS = ["_id", "stock_ticker", "threshold", "seq", "current_price", "time", "first_name",
                       "last_name", "email_address"]
DAY_BLOCKS = (1, 32)
REQUEST_PARTS = 16


def with_threshold(subs: DataFrame) -> DataFrame:
    return subs.withColumn("threshold", parse_threshold("price"))


def alertable(subs: DataFrame) -> DataFrame:
    """Active requests with a valid numeric threshold."""
    return with_threshold(subs).where((F.col("is_active") == 1) & F.col("threshold").isNotNull())


def alert_pairs(ticks: DataFrame, requests: DataFrame, parts: int = REQUEST_PARTS) -> DataFrame:
    """Every (tick, request) on the same ticker with price at or below the threshold."""
    return _paired(ticks, requests, parts).select(
        "_id", "seq", "stock_ticker", "current_price", "time", "threshold", "first_name", "email_address")


def _paired(ticks: DataFrame, requests: DataFrame, parts: int, tick_text: Column | None = None,
            request_text: Column | None = None) -> DataFrame:
    """The pairs of :func:`alert_pairs`, with a text of the tick and one of the request if these are given.

    The requests of a ticker are dealt out into ``parts``, each of which meets all its ticks, so
    the pairs of a busy ticker come from many tasks. A task's pairs then name few requests again and
    again, which Parquet stores as short references instead of repeated texts.
    """
    tasks = int(ticks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = ["stock_ticker", "_part"]
    r = requests.select("_id", "stock_ticker", "threshold", "first_name", "email_address",
                        F.pmod(F.hash("_id"), F.lit(parts)).alias("_part")).repartition(tasks, *key)
    t = ticks.select("seq", "stock_ticker", "current_price", "time",
                     F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_part")).repartition(tasks, *key)
    # Texts are made after the shuffle, which they would enlarge, and before the join, which repeats them.
    if tick_text is not None:
        t = t.select("seq", "current_price", *key, tick_text.alias("_tick"))
    if request_text is not None:
        r = r.select("_id", "threshold", *key, request_text.alias("_request"))
    return t.join(r.hint("merge"), key).where(F.col("current_price") <= F.col("threshold"))


def match_messages(ticks: DataFrame, requests: DataFrame, timestamp_format: str, parts: int = REQUEST_PARTS) -> DataFrame:
    """Every pair of :func:`alert_pairs` as a JSON message, keyed by the request's id.

    A tick and a request each appear in many messages, so their members are rendered once and then only put together.
    """
    def members(*columns: str) -> Column:
        text = F.to_json(F.struct(*columns), {"timestampFormat": timestamp_format})
        return F.substring(text, 2, F.length(text) - 2)

    request = F.struct(F.concat(F.lit("{"), F.when(F.col("_id").isNotNull(), F.concat(members("_id"), F.lit(","))).otherwise("")).alias("head"),
                       F.concat(F.lit(","), members("threshold", "first_name", "email_address"), F.lit("}")).alias("tail"))
    pairs = _paired(ticks, requests, parts, members("seq", "stock_ticker", "current_price", "time"), request)
    return pairs.select(F.col("_id").alias("key"), F.concat("_request.head", "_tick", "_request.tail").alias("value"), "_id", "seq")


def first_alerts(ticks: DataFrame, requests: DataFrame) -> DataFrame:
    """For each request, the first tick by (time, seq) at or below its threshold.

    Only ticks at or after ``registered_at`` count when it is set.
    """
    events = ticks.select(
        F.col("stock_ticker").alias("_key"), F.unix_micros("time").alias("_t"),
        F.struct("time", "seq").alias("_o"), F.col("current_price").alias("_v"),
        F.struct("seq", "current_price", "time").alias("_p"))
    probes = requests.select(
        "_id", F.col("stock_ticker").alias("_key"), F.col("threshold").alias("_thr"),
        F.unix_micros("registered_at").alias("_start"))
    hits = first_hit(events, probes)
    return (requests.join(hits, "_id")
            .select("_id", "stock_ticker", "threshold", F.col("_hit._p.seq").alias("seq"),
                    F.col("_hit._p.current_price").alias("current_price"), F.col("_hit._p.time").alias("time"),
                    "first_name", "last_name", "email_address"))


def backtest(bars_one_per_day: DataFrame, requests: DataFrame) -> DataFrame:
    """For each request, the first stored day (on or after its UTC registration date) whose low reached it."""
    day_start = local_date("registered_at", "UTC")
    events = (bars_one_per_day.where(F.col("lowest_price").isNotNull()).select(
        F.col("ticker").alias("_key"), F.unix_date("business_day").cast("bigint").alias("_t"),
        F.col("business_day").alias("_o"), F.col("lowest_price").alias("_v"),
        F.struct("business_day", "lowest_price").alias("_p")))
    probes = requests.select(
        "_id", F.col("stock_ticker").alias("_key"), F.col("threshold").alias("_thr"),
        F.unix_date(day_start).cast("bigint").alias("_start"))
    hits = first_hit(events, probes, DAY_BLOCKS)
    return (requests.join(hits, "_id", "left")
            .select("_id", "stock_ticker", "threshold", F.col("_hit._p.business_day").alias("hit_day"),
                    F.col("_hit._p.lowest_price").alias("hit_low")))


def deactivate(subs: DataFrame, fired: DataFrame) -> DataFrame:
    """Set is_active = 0 on requests whose _id fired; every other value is kept."""
    ids = fired.select("_id").distinct().withColumn("_fired", F.lit(True))
    return (subs.join(ids, "_id", "left")
            .withColumn("is_active", F.when(F.col("_fired"), F.lit(0)).otherwise(F.col("is_active")))
            .select(*subs.columns))


def status(subs: DataFrame, fired: DataFrame) -> DataFrame:
    """invalid, inactive, fired or pending, with the firing tick when fired."""
    f = fired.select("_id", F.col("time").alias("_ft"), F.col("current_price").alias("_fp"),
                     F.col("seq").alias("_fs"))
    s = with_threshold(subs).join(f, "_id", "left")
    st = (F.when(F.col("threshold").isNull(), F.lit("invalid"))
          .when(F.coalesce(F.col("is_active"), F.lit(0)) != 1, F.lit("inactive"))
          .when(F.col("_fs").isNotNull(), F.lit("fired"))
          .otherwise(F.lit("pending")))
    s = s.withColumn("status", st)
    is_fired = F.col("status") == "fired"
    return s.select("_id", "stock_ticker", "email_address", "threshold", "status",
                    F.when(is_fired, F.col("_ft")).alias("fired_time"),
                    F.when(is_fired, F.col("_fp")).alias("fired_price"),
                    F.when(is_fired, F.col("_fs")).alias("fired_seq"))


def proximity(requests: DataFrame, latest: DataFrame) -> DataFrame:
    """How far each request's ticker trades above its threshold, in percent."""
    l = latest.select("stock_ticker", F.col("current_price").alias("latest_price"), "last_time")
    return requests.join(l, "stock_ticker").select(
        "_id", "stock_ticker", "threshold", "latest_price", "last_time",
        percent_change("latest_price", "threshold").alias("gap_pct"))


def wait_times(fired: DataFrame, subs: DataFrame) -> DataFrame:
    """Per ticker: count, min, mean and max seconds between registration and firing."""
    reg = subs.where(F.col("registered_at").isNotNull()).select("_id", "registered_at")
    wait = (F.unix_micros("time") - F.unix_micros("registered_at")) / F.lit(1e6)
    return (fired.join(reg, "_id").withColumn("_w", wait).groupBy("stock_ticker")
            .agg(F.count("*").alias("fired"), F.min("_w").alias("min_wait"), F.avg("_w").alias("avg_wait"),
                 F.max("_w").alias("max_wait")))


def false_alarms(fired: DataFrame, ticks: DataFrame, max_drop: float = 0.2) -> DataFrame:
    """Alerts whose price lies more than ``max_drop`` below both the price before and the price after it.

    Only strictly earlier and later ticks are neighbours, so a redelivered copy cannot confirm a bad price.
    """
    at = F.unix_micros("time")
    price = F.struct("current_price").alias("_p")
    prices = ticks.select(F.col("stock_ticker").alias("_key"), at.alias("_at"), F.col("seq").alias("_o"), price)
    ahead = prices.withColumn("_at", -F.col("_at")).withColumn("_o", -F.col("_o"))
    found = newest_before(fired.withColumn("_key", F.col("stock_ticker")).withColumn("_at", at - 1), prices, "_before")
    found = newest_before(found.withColumn("_at", -at - 1), ahead, "_after")
    before, after = F.col("_before.current_price"), F.col("_after.current_price")
    return (found.where((F.col("current_price") < (1 - max_drop) * before)
                        & (F.col("current_price") < (1 - max_drop) * after))
            .select("_id", "stock_ticker", "threshold", "seq", "current_price", "time", "email_address",
                    before.alias("price_before"), after.alias("price_after")))


def delivery_audit(published: DataFrame, deliveries: DataFrame, subs: DataFrame) -> DataFrame:
    """Per request with a published alert: was its mail delivered, repeated, lost, or is it still waiting?"""
    first = F.struct("alert_offset", F.col("email_address").alias("recipient"), "stock_ticker")
    alerts = published.groupBy("_id").agg(F.min(first).alias("_f"), F.count("*").alias("messages"),
                                          F.min("ingested_at").alias("first_alert_at"))
    is_sent = F.col("status") == "sent"
    mails = deliveries.where("kind = 'alert'").groupBy(F.col("subscription_id").alias("_id")).agg(
        F.count("*").alias("attempts"), F.count_if(is_sent).alias("sent"),
        F.min(F.when(is_sent, F.col("attempted_at"))).alias("first_sent_at"))
    sent, zero = F.coalesce("sent", F.lit(0).cast("bigint")), F.lit(0).cast("bigint")
    outcome = (F.when(sent > 1, "repeated").when(sent == 1, "delivered")
               .when(F.col("is_active") == 0, "lost").otherwise("waiting"))
    delay = (F.unix_micros("first_sent_at") - F.unix_micros("first_alert_at")) / 1e6
    return (alerts.join(mails, "_id", "left").join(subs.select("_id", "is_active"), "_id", "left")
            .select("_id", "_f.recipient", "_f.stock_ticker", "messages", "first_alert_at",
                    F.coalesce("attempts", zero).alias("attempts"), sent.alias("sent"), "first_sent_at",
                    outcome.alias("outcome"), delay.alias("delay_seconds")))


def alert_messages(fired: DataFrame) -> DataFrame:
    """Outbox messages for fired alerts. The message quotes the threshold, not the traded price."""
    greet = greeting_name("first_name")
    thr = fixed2("threshold")
    body = F.concat(F.lit("<html><body><p>Hello "), html_escape(greet), F.lit(",</p><p>"),
                    html_escape("stock_ticker"), F.lit(" is now trading at or below your alert price of $"),
                    html_escape(thr), F.lit(".</p></body></html>"))
    return fired.select(
        stable_id("_id", prefix="alert:").alias("message_id"), F.lit("alert").alias("kind"), "_id",
        F.col("email_address").alias("recipient"), "stock_ticker", greet.alias("greeting_name"),
        thr.alias("threshold_text"),
        F.concat(F.lit("Price alert for "), F.coalesce("stock_ticker", F.lit(""))).alias("subject"),
        body.alias("body"),
        F.concat(F.lit("price alert on "), F.coalesce("stock_ticker", F.lit("")), F.lit(" sent to "),
                 F.coalesce("email_address", F.lit(""))).alias("message"))
