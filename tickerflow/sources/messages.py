"""Decode landed tick messages.

A tick message is the JSON text published on the tick topic::

    {"stock_ticker": "ABC", "current_price": 12.5,
     "time": "2024-03-05 10:31:02.123456-05:00", "size": 100}

Decoding never drops a row and never throws: anything that cannot be read
becomes null, and :func:`quarantine_reason` says why.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.columns import DECIMAL_TEXT, TICK_TIME_TEXT, finite, parse_threshold, whole_object

# The ticker is read as a variant so that a non-string ticker can be told apart
# from a string one; the other members are read as text and converted below.
MESSAGE_FIELDS = "stock_ticker variant, current_price string, time string, size string"


def _decoded(messages: DataFrame) -> DataFrame:
    """Parse each message once and derive the checked fields.

    The parsed struct and the derived fields each pass through a one-element
    ``inline``: predicates on them then stay above the parse, instead of
    being pushed below it with the JSON parse copied into every condition.
    """
    keep = [c for c in messages.columns]
    parsed = messages.select(*keep, F.inline(F.array(F.struct(whole_object("value", MESSAGE_FIELDS).alias("_j")))))
    staged = parsed.select(
        *keep, F.col("_j").isNotNull().alias("_parsed"),
        F.when(F.expr("schema_of_variant(_j.stock_ticker)") == "STRING",
               F.expr("variant_get(_j.stock_ticker, '$', 'string')")).alias("_ticker_raw"),
        F.when(F.col("_j.current_price").rlike(DECIMAL_TEXT), F.col("_j.current_price").try_cast("double"))
        .alias("_price_raw"),
        F.when(F.col("_j.time").rlike(TICK_TIME_TEXT), F.col("_j.time").try_cast("timestamp")).alias("_time_raw"),
        F.col("_j.size").try_cast("bigint").alias("_size_raw"))
    derived = F.struct(
        F.col("_parsed").alias("_parsed"),
        F.when(F.col("_parsed"), F.col("_ticker_raw")).alias("_ticker"),
        F.when(F.col("_parsed") & finite("_price_raw"), F.col("_price_raw")).alias("_price"),
        F.when(F.col("_parsed"), F.col("_time_raw")).alias("_time"),
        F.when(F.col("_parsed"), F.col("_size_raw")).alias("_size"))
    return staged.select(*keep, F.inline(F.array(derived)))


def decode_ticks(messages: DataFrame) -> DataFrame:
    """One decoded row per message: seq, ingested_at, stock_ticker, current_price, time, size."""
    return _decoded(messages).select(
        F.col("msg_offset").alias("seq"), "ingested_at",
        F.col("_ticker").alias("stock_ticker"), F.col("_price").alias("current_price"),
        F.col("_time").alias("time"), F.col("_size").alias("size"))


ALERT_FIELDS = ("_id string, first_name string, last_name string, email_address string, stock_ticker string, "
                "price string")


def decode_alerts(messages: DataFrame) -> DataFrame:
    """Published alert messages that can be mailed: the fired request with its threshold, address and ticker.

    Empty, truncated and incomplete messages give no row. A request that was published
    more than once gives a row for every message.
    """
    parsed = messages.select("alert_offset", "ingested_at", "value", F.inline(F.array(F.struct(
        whole_object("value", ALERT_FIELDS).alias("_j")))))
    return (parsed.where("_j is not null").select("alert_offset", "ingested_at", "_j.*")
            .withColumn("threshold", parse_threshold("price"))
            .where("_id is not null and email_address is not null and stock_ticker is not null "
                   "and threshold is not null").drop("price"))


def quarantine_reason() -> Column:
    """First failing check of a decoded message (needs the private columns of ``_decoded``)."""
    return (F.when(~F.col("_parsed"), F.lit("unparsable"))
            .when(F.col("_ticker").isNull(), F.lit("missing_ticker"))
            .when(F.col("_price").isNull(), F.lit("bad_price"))
            .when(F.col("_time").isNull(), F.lit("bad_time")))


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Messages that do not yield a valid tick, with the first reason."""
    return (_decoded(messages)
            .withColumn("reason", quarantine_reason())
            .where(F.col("reason").isNotNull())
            .select("msg_offset", "ingested_at", "value", "reason"))


def valid_ticks(ticks: DataFrame) -> DataFrame:
    """Decoded ticks with ticker, price and time all present."""
    return ticks.where(F.col("stock_ticker").isNotNull() & F.col("current_price").isNotNull()
                       & F.col("time").isNotNull())


def decode_valid_ticks(messages: DataFrame, keep_value: bool = False) -> DataFrame:
    """Valid ticks straight from messages; optionally keeps the raw value."""
    d = _decoded(messages).where(F.col("_ticker").isNotNull() & F.col("_price").isNotNull()
                                 & F.col("_time").isNotNull())
    cols = [F.col("msg_offset").alias("seq"), "ingested_at", F.col("_ticker").alias("stock_ticker"),
            F.col("_price").alias("current_price"), F.col("_time").alias("time"),
            F.col("_size").alias("size")]
    if keep_value:
        cols.append("value")
    return d.select(*cols)
