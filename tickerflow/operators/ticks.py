"""Operators over decoded ticks (seq, stock_ticker, current_price, time, size).

Per-ticker ordered work (change detection, lateness) is split into bounded
blocks: a window runs per (ticker, block) and a small per-block summary carries
the state across block edges. A ticker that holds a large share of all ticks is
thus spread over many tasks instead of being sorted in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.columns import NEW_YORK, instant, local_date, round_half_up, wallclock

TICK_COLUMNS = ["seq", "stock_ticker", "current_price", "time"]

# Rows per arrival block for arrival-ordered windows: bounds the rows any one
# window partition can hold.
ARRIVAL_BLOCK = 100_000


def _order(*prefix) -> list[Column]:
    return [F.col(c) for c in prefix] + [F.col("time"), F.col("seq")]


def price_changes(ticks: DataFrame, block_unit: str = "hour", digits: int = 2) -> DataFrame:
    """Keep each ticker's first tick and every tick whose rounded price differs
    from that of the tick just before it in (time, seq) order.

    The comparison is done per (ticker, time block); the previous block's last
    rounded price is carried in from a per-block summary, so the result equals a
    single ordered pass per ticker.
    """
    t = (ticks.select(*TICK_COLUMNS)
         .withColumn("_r", round_half_up("current_price", digits))
         .withColumn("_blk", F.date_trunc(block_unit, "time")))
    in_block = Window.partitionBy("stock_ticker", "_blk").orderBy("time", "seq")
    t = t.withColumn("_prev", F.lag("_r").over(in_block))
    carry = (t.groupBy("stock_ticker", "_blk")
             .agg(F.max_by("_r", F.struct("time", "seq")).alias("_last"))
             .withColumn("_carry", F.lag("_last").over(Window.partitionBy("stock_ticker").orderBy("_blk")))
             .select("stock_ticker", "_blk", "_carry"))
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return (t.join(carry, ["stock_ticker", "_blk"])
            .where(prev.isNull() | (prev != F.col("_r")))
            .select(*TICK_COLUMNS))


def latest_prices(ticks: DataFrame) -> DataFrame:
    """Newest tick per ticker by (time, seq): stock_ticker, current_price, last_time, seq."""
    newest = F.max(F.struct("time", "seq", "current_price")).alias("_n")
    return (ticks.groupBy("stock_ticker").agg(newest)
            .select("stock_ticker", F.col("_n.current_price").alias("current_price"),
                    F.col("_n.time").alias("last_time"), F.col("_n.seq").alias("seq")))


def last_tick(ticks: DataFrame, ticker: str) -> DataFrame:
    """Zero or one row: the newest tick of one ticker."""
    return (ticks.where(F.col("stock_ticker") == F.lit(ticker))
            .orderBy(F.col("time").desc(), F.col("seq").desc()).limit(1)
            .select(*TICK_COLUMNS))


def market_hours(ticks: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """Ticks stamped Monday to Friday, 09:30:00 up to but excluding 16:00:00 in ``tz``."""
    local = wallclock("time", tz)
    clock = F.date_format(local, "HH:mm:ss.SSSSSS")
    weekday = F.dayofweek(local).between(2, 6)
    return ticks.where(weekday & (clock >= "09:30:00.000000") & (clock < "16:00:00.000000")).select(*TICK_COLUMNS)


def trading_gaps(ticks: DataFrame, tickers: DataFrame, gap_seconds: int = 15 * 60, tz: str = NEW_YORK) -> DataFrame:
    """Periods of more than ``gap_seconds`` within trading hours without a tick of a tracked ticker.

    Ticks within a slot of that length cannot be further apart, so each slot is
    first reduced to its earliest and latest tick, and a busy ticker's day is a few rows.
    """
    universe = tickers.select("ticker").distinct()
    day = local_date("time", tz)
    quoted = ticks.select(F.col("stock_ticker").alias("ticker"), "time", day.alias("day")).join(universe, "ticker", "left_semi")

    def at(clock: str):
        return instant(F.concat(F.col("day").cast("string"), F.lit(f" {clock}")), tz)

    weekday = F.dayofweek("day").between(2, 6)
    slot = F.floor(F.unix_seconds("time") / gap_seconds)
    seen = (quoted.where(weekday & F.col("time").between(at("09:30:00"), at("16:00:00")))
            .groupBy("ticker", "day", slot.alias("_slot")).agg(F.min("time").alias("_from"), F.max("time").alias("_to"))
            .drop("_slot"))
    first, last = quoted.agg(F.min("day"), F.max("day")).first()
    days = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    borders = (universe.select("ticker", F.explode(days).alias("day")).where(weekday)
               .select("ticker", "day", F.explode(F.array(at("09:30:00"), at("16:00:00"))).alias("_from"))
               .withColumn("_to", F.col("_from")))
    before = F.lag("_to").over(Window.partitionBy("ticker", "day").orderBy("_from", "_to"))
    gap = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / 1e6
    return (seen.unionByName(borders).select("ticker", "day", before.alias("gap_start"), F.col("_from").alias("gap_end"))
            .withColumn("gap_seconds", gap).where(F.col("gap_seconds") > gap_seconds))


def late_ticks(ticks: DataFrame, block_rows: int = ARRIVAL_BLOCK) -> DataFrame:
    """Ticks that arrived after a tick of the same ticker with a strictly later time.

    lateness_seconds is the greatest earlier-arrived time minus the tick's time.
    Arrival order is ``seq``; it is cut into blocks of ``block_rows`` offsets,
    and the greatest time of all earlier blocks is carried in.
    """
    t = ticks.select("seq", "stock_ticker", "time", "ingested_at").withColumn(
        "_blk", F.floor(F.col("seq") / F.lit(block_rows)))
    before = Window.partitionBy("stock_ticker", "_blk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    t = t.withColumn("_prior", F.max("time").over(before))
    earlier_blocks = Window.partitionBy("stock_ticker").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = (t.groupBy("stock_ticker", "_blk").agg(F.max("time").alias("_bmax"))
             .withColumn("_carry", F.max("_bmax").over(earlier_blocks))
             .select("stock_ticker", "_blk", "_carry"))
    prior = F.greatest(F.col("_prior"), F.col("_carry"))
    return (t.join(carry, ["stock_ticker", "_blk"])
            .withColumn("_p", prior)
            .where(F.col("_p") > F.col("time"))
            .select("seq", "stock_ticker", "time", "ingested_at",
                    ((F.unix_micros("_p") - F.unix_micros("time")) / F.lit(1e6)).alias("lateness_seconds")))


def in_order_changes(ticks: DataFrame, digits: int = 2, block_rows: int = ARRIVAL_BLOCK) -> DataFrame:
    """What an ordered stream publishes: drop late ticks (see :func:`late_ticks`),
    then keep cent-level price changes among the rest."""
    late = late_ticks(ticks, block_rows).select("seq")
    on_time = ticks.join(late, "seq", "left_anti")
    return price_changes(on_time, digits=digits)


def duplicate_messages(valid_with_value: DataFrame) -> DataFrame:
    """Values delivered two or more times, with offsets and arrival range."""
    return (valid_with_value.groupBy("value")
            .agg(F.count("*").alias("copies"), F.min("seq").alias("first_offset"),
                 F.max("seq").alias("last_offset"), F.min("ingested_at").alias("first_ingested"),
                 F.max("ingested_at").alias("last_ingested"))
            .where(F.col("copies") >= 2))


def stale_quotes(tickers: DataFrame, ticks: DataFrame, as_of: Column, max_age_seconds: float) -> DataFrame:
    """Tracked tickers whose newest tick at or before ``as_of`` is missing or too old."""
    universe = tickers.select("ticker").distinct()
    newest = (ticks.where(F.col("time") <= as_of).groupBy("stock_ticker")
              .agg(F.max("time").alias("last_time")))
    joined = universe.join(newest, universe["ticker"] == newest["stock_ticker"], "left")
    age = (F.unix_micros(as_of) - F.unix_micros("last_time")) / F.lit(1e6)
    return (joined.withColumn("age_seconds", age)
            .where(F.col("last_time").isNull() | (F.col("age_seconds") > F.lit(float(max_age_seconds))))
            .select("ticker", "last_time", "age_seconds"))


def _ohlc(group_cols: list, volume_type: str) -> list[Column]:
    order = F.struct("time", "seq")
    sized = F.col("size").isNotNull()
    return [
        F.min_by("current_price", order).alias("open"),
        F.max("current_price").alias("high"),
        F.min("current_price").alias("low"),
        F.max_by("current_price", order).alias("close"),
        F.sum(F.col("size").cast(volume_type)).alias("volume"),
        F.sum(F.when(sized, F.col("current_price") * F.col("size"))).alias("_pv"),
        F.count("*").alias("ticks"),
    ]


def minute_bars(ticks: DataFrame) -> DataFrame:
    """One-minute OHLC bars per ticker; volume sums known sizes."""
    return (ticks.withColumn("minute_start", F.date_trunc("minute", "time"))
            .groupBy("stock_ticker", "minute_start").agg(*_ohlc([], "bigint"))
            .select("stock_ticker", "minute_start", "open", "high", "low", "close", "volume", "ticks"))


def daily_rollup(ticks: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """Daily bars from ticks, one per (ticker, calendar day in ``tz``)."""
    b = (ticks.withColumn("business_day", local_date("time", tz))
         .groupBy("stock_ticker", "business_day").agg(*_ohlc([], "double")))
    vwap = F.when(F.col("volume") != 0, F.try_divide(F.col("_pv"), F.col("volume")))
    return b.select(F.col("stock_ticker").alias("ticker"), "business_day", "volume",
                    vwap.alias("volume_weighted"), F.col("open").alias("open_price"),
                    F.col("close").alias("close_price"), F.col("high").alias("highest_price"),
                    F.col("low").alias("lowest_price"), F.col("ticks").alias("transactions_number"))


def change_counts(ticks: DataFrame, changes: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """Per (ticker, day in ``tz``): valid ticks, published changes, first and last time."""
    day = local_date("time", tz).alias("day")
    all_ticks = (ticks.groupBy("stock_ticker", day)
                 .agg(F.count("*").alias("ticks"), F.min("time").alias("first_time"),
                      F.max("time").alias("last_time")))
    kept = changes.groupBy("stock_ticker", day).agg(F.count("*").alias("changes"))
    return (all_ticks.join(kept, ["stock_ticker", "day"], "left")
            .select("stock_ticker", "day", "ticks", F.coalesce("changes", F.lit(0)).alias("changes"),
                    "first_time", "last_time"))


def heavy_hitters(ticks: DataFrame, phi: float = 0.01) -> DataFrame:
    """Tickers with at least ``phi`` of all ticks, with their tick count and share.

    Counts are combined map-side, so each task sends one small record per ticker
    it saw, and the total is the sum of the tickers' counts. Counts are exact,
    which meets any error allowance.
    """
    counts = ticks.groupBy("stock_ticker").agg(F.count("*").cast("double").alias("est_ticks"))
    total = F.sum("est_ticks").over(Window.partitionBy(F.lit(0)))  # one row per ticker
    return counts.withColumn("share", F.col("est_ticks") / total).where(F.col("share") >= phi)
