"""Operators over stored daily bars and incoming vendor bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.columns import round_half_up
from tickerflow.operators import loads

BAR_VALUES = ["volume", "volume_weighted", "open_price", "close_price", "highest_price", "lowest_price",
              "transactions_number"]
BAR_KEY = ["ticker", "business_day"]
FETCH_ORDER = ["fetched_at", "request_id", "pos"]


def one_per_day(bars: DataFrame) -> DataFrame:
    """One stored bar per (ticker, business_day): the row with the smallest id."""
    cols = [c for c in bars.columns if c not in BAR_KEY]
    first = F.min_by(F.struct(*cols), F.col("id")).alias("_b")
    return bars.groupBy(*BAR_KEY).agg(first).select(*BAR_KEY, *[F.col(f"_b.{c}").alias(c) for c in cols])


def incoming_bars(extracted: DataFrame, tickers: DataFrame) -> DataFrame:
    """Extracted bars of tracked tickers inside their request's date range."""
    universe = tickers.select("ticker").distinct()
    return (extracted.join(universe, "ticker", "left_semi")
            .where(F.col("business_day").between(F.col("date_from"), F.col("date_to"))))


def rank_bars(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    return loads.rank_incoming(incoming, stored, BAR_KEY, FETCH_ORDER)


def new_bars(ranked: DataFrame) -> DataFrame:
    return loads.inserted(ranked).select(*BAR_KEY, *BAR_VALUES, "request_id")


def duplicate_bars(ranked: DataFrame) -> DataFrame:
    return loads.rejected(ranked).select("request_id", "pos", "ticker", "business_day", "reason")


def revisions(ranked: DataFrame, stored: DataFrame) -> DataFrame:
    """Rejected incoming bars with values other than the kept bar's, and which values those are.

    The kept bar is the stored one, or the incoming one that the load inserts.
    """
    kept = (one_per_day(stored).select(*BAR_KEY, F.struct(*BAR_VALUES).alias("_kept"))
            .unionByName(loads.inserted(ranked).select(*BAR_KEY, F.struct(*BAR_VALUES).alias("_kept"))))
    changes = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_kept.{c}")),
               F.struct(F.lit(c).alias("field"), F.col(f"_kept.{c}").cast("double").alias("kept"),
                        F.col(c).cast("double").alias("incoming"))) for c in BAR_VALUES]))
    return (loads.rejected(ranked).join(kept, BAR_KEY)
            .select("request_id", "pos", *BAR_KEY, "fetched_at", "reason", changes.alias("changes"))
            .where(F.size("changes") > 0))


def return_correlations(bars: DataFrame, min_days: int = 20) -> DataFrame:
    """Pearson correlation of the daily returns of each two tickers with ``min_days`` common days or more.

    It is null where one ticker's returns are all equal. Returns meet by day, so the work
    grows with the days and with the square of the tickers listed on one, as the result does.
    """
    r = with_returns(one_per_day(bars)).where("daily_return is not null").select("ticker", "business_day", "daily_return")
    a = r.select("business_day", F.col("ticker").alias("ticker_a"), F.col("daily_return").alias("_a"))
    b = r.select("business_day", F.col("ticker").alias("ticker_b"), F.col("daily_return").alias("_b"))
    varies = (F.min("_a") < F.max("_a")) & (F.min("_b") < F.max("_b"))
    # corr() fails on constant returns, where its denominator is zero.
    correlation = F.try_divide(F.covar_pop("_a", "_b"), F.stddev_pop("_a") * F.stddev_pop("_b"))
    return (a.join(b, "business_day").where("ticker_a < ticker_b").groupBy("ticker_a", "ticker_b")
            .agg(F.count("*").alias("days"), F.when(varies, correlation).alias("correlation"))
            .where(F.col("days") >= min_days))


def with_returns(bars: DataFrame) -> DataFrame:
    """Add daily_return = close / previous close - 1 per ticker in business_day order."""
    w = Window.partitionBy("ticker").orderBy("business_day")
    prev = F.lag("close_price").over(w)
    ret = F.when(prev != 0, F.col("close_price") / prev - 1)
    return bars.withColumn("daily_return", ret)


def daily_trends(bars: DataFrame, n: int = 20) -> DataFrame:
    """Daily return, n-bar mean close and volume, n-bar sample deviation of returns.

    Bars are one row per trading day, so each ticker's window partition is
    bounded by its history length.
    """
    b = with_returns(one_per_day(bars))
    frame = Window.partitionBy("ticker").orderBy("business_day").rowsBetween(1 - n, 0)
    return b.select("ticker", "business_day", "close_price", "daily_return",
                    F.avg("close_price").over(frame).alias("mean_close"),
                    F.avg("volume").over(frame).alias("mean_volume"),
                    F.stddev_samp("daily_return").over(frame).alias("return_stddev"))


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Largest fall from a running peak of the close, with the peak and trough days."""
    b = one_per_day(bars).where(F.col("close_price") > 0).select("ticker", "business_day", "close_price")
    upto = Window.partitionBy("ticker").orderBy("business_day").rowsBetween(Window.unboundedPreceding, 0)
    b = b.withColumn("_peak", F.max("close_price").over(upto))
    b = b.withColumn("_dd", 1 - F.col("close_price") / F.col("_peak"))
    # Trough: greatest drawdown, first day on ties. Its running peak identifies the peak day.
    trough = (b.groupBy("ticker")
              .agg(F.min_by(F.struct("_dd", "business_day", "_peak"),
                            F.struct((-F.col("_dd")).alias("_k"), "business_day")).alias("_t")))
    t = trough.select("ticker", F.col("_t._dd").alias("max_drawdown"), F.col("_t.business_day").alias("trough_day"),
                      F.col("_t._peak").alias("_peak_close"))
    peaks = (b.join(t, "ticker")
             .where((F.col("business_day") <= F.col("trough_day")) & (F.col("close_price") == F.col("_peak_close")))
             .groupBy("ticker").agg(F.min("business_day").alias("peak_day")))
    return t.join(peaks, "ticker").select("ticker", "max_drawdown", "peak_day", "trough_day")


def volatility_ranking(bars: DataFrame, start_day=None, end_day=None, k: int = 10) -> DataFrame:
    """The k tickers with the largest sample deviation of daily returns in a date range."""
    r = with_returns(one_per_day(bars))
    if start_day is not None:
        r = r.where(F.col("business_day") >= F.lit(start_day).cast("date"))
    if end_day is not None:
        r = r.where(F.col("business_day") <= F.lit(end_day).cast("date"))
    vol = (r.where(F.col("daily_return").isNotNull()).groupBy("ticker")
           .agg(F.stddev_samp("daily_return").alias("volatility"), F.count("*").alias("returns"))
           .where(F.col("returns") >= 2))
    order = [F.col("volatility").desc(), F.col("ticker").asc()]
    top = vol.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "ticker", "volatility", "returns")


def missing_days(bars: DataFrame) -> DataFrame:
    """Weekdays between a ticker's first and last stored day without a stored bar."""
    span = bars.groupBy("ticker").agg(F.min("business_day").alias("_a"), F.max("business_day").alias("_b"))
    days = span.select("ticker", F.explode(F.sequence("_a", "_b")).alias("business_day"))
    weekdays = days.where(F.dayofweek("business_day").between(2, 6))
    stored = bars.select(*BAR_KEY).distinct()
    return weekdays.join(stored, BAR_KEY, "left_anti")


def return_quantiles(bars: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each ticker's daily returns."""
    r = with_returns(one_per_day(bars)).where(F.col("daily_return").isNotNull())
    q = F.percentile_approx("daily_return", [0.05, 0.5, 0.95], accuracy)
    return (r.groupBy("ticker").agg(F.count("*").alias("returns"), q.alias("_q"))
            .select("ticker", "returns", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p95")))


def quality_check(bars: DataFrame) -> DataFrame:
    """Stored bars that break price laws, lack prices or repeat a day, with the reasons."""
    o, c, h, lo, v = (F.col(x) for x in ("open_price", "close_price", "highest_price", "lowest_price", "volume"))
    repeated = F.count("*").over(Window.partitionBy(*BAR_KEY)) > 1
    checks = [
        F.when(o.isNull() | c.isNull() | h.isNull() | lo.isNull(), F.lit("null_price")),
        F.when(lo > h, F.lit("low_above_high")),
        F.when((o < lo) | (o > h), F.lit("open_outside_range")),
        F.when((c < lo) | (c > h), F.lit("close_outside_range")),
        F.when(c <= 0, F.lit("nonpositive_close")),
        F.when(v < 0, F.lit("negative_volume")),
        F.when(repeated, F.lit("repeated_day")),
    ]
    return (bars.select("id", "ticker", "business_day", F.array_compact(F.array(*checks)).alias("reasons"))
            .where(F.size("reasons") > 0))


def reconcile(stored: DataFrame, rolled: DataFrame) -> DataFrame:
    """Stored close versus the close rolled up from ticks, per (ticker, day) on both sides."""
    s = one_per_day(stored).select(*BAR_KEY, F.col("close_price").alias("stored_close"))
    t = rolled.select(*BAR_KEY, F.col("close_price").alias("tick_close"),
                      F.col("transactions_number").alias("tick_count"))
    diff = F.when(F.col("stored_close") != 0,
                  round_half_up((F.col("tick_close") - F.col("stored_close")) / F.col("stored_close") * 100, 4))
    return s.join(t, BAR_KEY).select(*BAR_KEY, "stored_close", "tick_close", diff.alias("close_diff_pct"),
                                     "tick_count")


def _finite(price: str) -> Column:
    """The price, or null if it is NaN or infinite."""
    return F.when(F.abs(price) < F.lit(float("inf")), F.col(price))


def lows_ahead(bars: DataFrame, n: int) -> DataFrame:
    """Per ticker the sorted ``ratios`` of the lowest price in the next ``n`` bars to the close before them.

    Only bars that ``n`` others follow count. A ticker has one ratio per trading day at most.
    """
    days = Window.partitionBy("ticker").orderBy("business_day")
    b = one_per_day(bars).select("ticker", "business_day", _finite("close_price").alias("_close"), _finite("lowest_price").alias("_low"))
    b = b.select("ticker", "_close", F.min("_low").over(days.rowsBetween(1, n)).alias("_ahead"),
                 F.lead(F.lit(True), n).over(days).alias("_whole"))
    return (b.where("_whole and _close > 0 and _ahead is not null").groupBy("ticker")
            .agg(F.array_sort(F.collect_list(F.col("_ahead") / F.col("_close"))).alias("ratios")))


def count_up_to(values, limit) -> Column:
    """How many of the ascending ``values`` are at most ``limit``, found by halving steps."""
    steps = F.array(*[F.lit(1 << i) for i in range(30, -1, -1)])

    def step(found: Column, width: Column) -> Column:
        # get() gives null past the end, which keeps the count where it is.
        return F.when(F.get(values, found + width - 1) <= limit, found + width).otherwise(found)

    return F.aggregate(steps, F.lit(0), step)


def threshold_odds(requests: DataFrame, closes: DataFrame, ahead: DataFrame) -> DataFrame:
    """How often a price as far from the close as each request's threshold is now came within the next bars."""
    last = closes.select(F.col("ticker").alias("stock_ticker"), _finite("close_price").alias("last_close")).where("last_close > 0")
    seen = ahead.withColumnRenamed("ticker", "stock_ticker")
    both = requests.select("_id", "stock_ticker", "threshold").join(last.join(seen, "stock_ticker", "left"), "stock_ticker")
    hits = count_up_to(F.col("ratios"), F.col("threshold") / F.col("last_close"))
    trials = F.when(F.col("ratios").isNull(), 0).otherwise(F.size("ratios"))
    return (both.select("_id", "stock_ticker", "threshold", "last_close", trials.cast("bigint").alias("trials"),
                        hits.cast("bigint").alias("hits"))
            .withColumn("hit_share", F.try_divide("hits", "trials")))
