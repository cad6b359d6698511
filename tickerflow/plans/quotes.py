"""Jobs over ticks: decoding, change detection, latest prices and the quote board."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.columns import NEW_YORK, exchange_time_text
from tickerflow.operators import moves as M
from tickerflow.operators import quotes as Q
from tickerflow.operators import ticks as K
from tickerflow.plans.common import stored_ticks, table, valid_ticks
from tickerflow.sinks.files import write_and_read
from tickerflow.sources.messages import decode_ticks, decode_valid_ticks, quarantine_messages
from tickerflow.sources.responses import quote_extract as extract_quotes
from tickerflow.session import new_work_dir


def tick_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tick message decoded; undecodable messages become rows of nulls."""
    return decode_ticks(table(spark, tables_dir, "tick_messages"))


def tick_quarantine(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Messages that yield no valid tick, with the reason, written to their own table."""
    bad = quarantine_messages(table(spark, tables_dir, "tick_messages"))
    return write_and_read(bad, target or new_work_dir(spark, "tick_quarantine"))


def price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticker's cent-level price changes, as the quote producer publishes them."""
    return K.price_changes(stored_ticks(spark, tables_dir))


def latest_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest price of every quoted ticker, by event time."""
    return K.latest_prices(valid_ticks(spark, tables_dir))


def last_tick_lookup(spark: SparkSession, tables_dir: str, ticker: str | None = None) -> DataFrame:
    """Newest tick of one ticker. Without a ticker, the most-quoted one is looked up."""
    ticks = valid_ticks(spark, tables_dir)
    if ticker is None:
        ticker = (ticks.groupBy("stock_ticker").count()
                  .orderBy(F.col("count").desc(), "stock_ticker").first()["stock_ticker"])
    return K.last_tick(ticks, ticker)


def quote_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest price per ticker with its percent change from the last stored close."""
    latest = K.latest_prices(valid_ticks(spark, tables_dir))
    closes = Q.last_closes(table(spark, tables_dir, "daily_bars"))
    return Q.quote_board(latest, closes)


def quote_board_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote board rows with their display texts and colour."""
    return Q.board_display(quote_board(spark, tables_dir))


def top_movers(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k biggest gainers and losers on the quote board."""
    return Q.top_movers(quote_board(spark, tables_dir), k)


def market_hours_ticks(spark: SparkSession, tables_dir: str, tz: str = NEW_YORK) -> DataFrame:
    """Valid ticks stamped during regular trading hours in ``tz``."""
    return K.market_hours(valid_ticks(spark, tables_dir), tz)


def tick_gap_report(spark: SparkSession, tables_dir: str, gap_seconds: int = 15 * 60, tz: str = NEW_YORK) -> DataFrame:
    """Periods within trading hours in which a tracked ticker received no valid tick for too long."""
    return K.trading_gaps(valid_ticks(spark, tables_dir), table(spark, tables_dir, "tickers"), gap_seconds, tz)


def duplicate_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tick messages delivered more than once, grouped by their exact text."""
    return K.duplicate_messages(valid_ticks(spark, tables_dir, keep_value=True))


def late_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ticks that arrived after a newer tick of the same ticker."""
    return K.late_ticks(stored_ticks(spark, tables_dir))


def stale_quotes(spark: SparkSession, tables_dir: str, as_of=None, max_age_seconds: float = 3600.0) -> DataFrame:
    """Tracked tickers without a quote within ``max_age_seconds`` before ``as_of``.

    ``as_of`` defaults to the newest tick time in the data.
    """
    ticks = valid_ticks(spark, tables_dir)
    as_of_col = (F.lit(as_of).cast("timestamp") if as_of is not None
                 else ticks.agg(F.max("time")).scalar())
    return K.stale_quotes(table(spark, tables_dir, "tickers"), ticks, as_of_col, max_age_seconds)


def _unique_message_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ticks where byte-identical messages count once (earliest copy)."""
    messages = (table(spark, tables_dir, "tick_messages").groupBy("value")
                .agg(F.min("msg_offset").alias("msg_offset"), F.min("ingested_at").alias("ingested_at")))
    return decode_valid_ticks(messages)


def intraday_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute OHLC bars per ticker from the tick stream."""
    return K.minute_bars(_unique_message_ticks(spark, tables_dir))


def daily_bar_rollup(spark: SparkSession, tables_dir: str, tz: str = NEW_YORK) -> DataFrame:
    """Daily bars built from the ticks themselves."""
    return K.daily_rollup(_unique_message_ticks(spark, tables_dir), tz)


def price_change_counts(spark: SparkSession, tables_dir: str, tz: str = NEW_YORK) -> DataFrame:
    """Per ticker and day: valid ticks and published price changes."""
    ticks = stored_ticks(spark, tables_dir)
    return K.change_counts(ticks, K.price_changes(ticks), tz)


def tick_heavy_hitters(spark: SparkSession, tables_dir: str, phi: float = 0.01) -> DataFrame:
    """Tickers producing at least ``phi`` of all tick traffic."""
    return K.heavy_hitters(valid_ticks(spark, tables_dir), phi)


def quote_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current price from every landed quote response that carries one."""
    return extract_quotes(table(spark, tables_dir, "quote_responses"))


def quote_response_ingest(spark: SparkSession, tables_dir: str, target: str | None = None,
                          tz: str = NEW_YORK) -> DataFrame:
    """Polled quotes turned into the published tick stream, routed to store, archive and alert topics.

    Rows are written to ``target`` partitioned by topic (a new folder by
    default) and returned as stored.
    """
    universe = table(spark, tables_dir, "tickers").select(F.col("ticker").alias("stock_ticker")).distinct()
    ticks = extract_quotes(table(spark, tables_dir, "quote_responses")).join(universe, "stock_ticker", "left_semi")
    changes = K.price_changes(ticks)
    subs = table(spark, tables_dir, "subscriptions")
    any_active = subs.where(F.col("is_active") == 1).limit(1).agg((F.count("*") > 0).alias("a")).scalar()
    topics = F.when(any_active, F.array(F.lit("store"), F.lit("archive"), F.lit("alert"))).otherwise(
        F.array(F.lit("store"), F.lit("archive")))
    value = F.to_json(F.named_struct(F.lit("stock_ticker"), F.col("stock_ticker"), F.lit("current_price"),
                                     F.col("current_price"), F.lit("time"), exchange_time_text("time", tz)))
    routed = changes.select(F.explode(topics).alias("topic"), "seq", "stock_ticker", "current_price", "time",
                            value.alias("value"))
    path = target or new_work_dir(spark, "quote_topics")
    routed.write.mode("errorifexists").partitionBy("topic").parquet(path)
    return spark.read.schema(routed.schema).parquet(path).select(*routed.columns)


def sharp_moves(spark: SparkSession, tables_dir: str, span_seconds: int = 3600, min_move: float = 0.01) -> DataFrame:
    """Spells in which a price had fallen or risen by ``min_move`` or more within ``span_seconds``.

    The marked ticks are stored first, since finding their spells takes two passes.
    """
    span = span_seconds * 1_000_000
    marked = write_and_read(M.marked_moves(valid_ticks(spark, tables_dir), span, min_move), new_work_dir(spark, "sharp_moves"))
    return M.move_spells(marked, span)
