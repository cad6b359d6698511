"""Daily bar jobs: the nightly load, its reports, and trend metrics over stored bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.columns import NEW_YORK, local_date
from tickerflow.operators import audit as A
from tickerflow.operators import bars as B
from tickerflow.operators import quotes as Q
from tickerflow.operators import ticks as K
from tickerflow.operators import loads
from tickerflow.operators.loads import assign_increasing_ids
from tickerflow.plans.common import table
from tickerflow.plans.quotes import _unique_message_ticks
from tickerflow.session import new_work_dir, work_root
from tickerflow.sinks.tables import append_new, child, read_or_empty
from tickerflow.schemas import DAILY_BARS
from tickerflow.sources import responses as R


def bar_extract(spark: SparkSession, tables_dir: str, tz: str = NEW_YORK) -> DataFrame:
    """Landed day-bar responses flattened to one bar per result item."""
    return R.bar_extract(table(spark, tables_dir, "bar_responses"), tz)


def _ranked(spark: SparkSession, tables_dir: str, tz: str = NEW_YORK) -> DataFrame:
    incoming = B.incoming_bars(bar_extract(spark, tables_dir, tz), table(spark, tables_dir, "tickers"))
    return B.rank_bars(incoming, table(spark, tables_dir, "daily_bars"))


def new_bars(spark: SparkSession, tables_dir: str, tz: str = NEW_YORK) -> DataFrame:
    """Incoming bars whose (ticker, business_day) is not stored yet; first fetched copy wins."""
    return B.new_bars(_ranked(spark, tables_dir, tz))


def duplicate_bars(spark: SparkSession, tables_dir: str, tz: str = NEW_YORK) -> DataFrame:
    """Incoming bars the load rejects, with 'stored' or 'repeat' as the reason."""
    return B.duplicate_bars(_ranked(spark, tables_dir, tz))


def bar_requests_without_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-bar requests for which the vendor returned no bars."""
    return R.bar_requests_without_results(table(spark, tables_dir, "bar_responses"))


def _run_day(col="fetched_at", tz: str = NEW_YORK):
    return local_date(col, tz)


def _counts(spark: SparkSession, tables_dir: str, ranked: DataFrame, tz: str) -> DataFrame:
    """Counts per run day; ``ranked`` says which incoming bars the load inserts."""
    inserts = F.col("_first") & ~F.col("_stored")
    landed = (R.bars_received(table(spark, tables_dir, "bar_responses")).groupBy(_run_day(tz=tz).alias("run_day"))
              .agg(F.count("*").alias("requests"), F.sum("received").cast("bigint").alias("received")))
    loaded = ranked.groupBy(_run_day(tz=tz).alias("run_day")).agg(
        F.count_if(inserts).alias("inserted"), F.count_if(~inserts).alias("rejected"))
    zero = F.lit(0).cast("bigint")
    return landed.join(loaded, "run_day", "left").select(
        "run_day", "requests", "received", F.coalesce("inserted", zero).alias("inserted"),
        F.coalesce("rejected", zero).alias("rejected"))


def bar_load_counts(spark: SparkSession, tables_dir: str, tz: str = NEW_YORK) -> DataFrame:
    """Per nightly run: bars requested, received, inserted and rejected."""
    return _counts(spark, tables_dir, _ranked(spark, tables_dir, tz), tz)


def load_events(spark: SparkSession, tables_dir: str, run_time, tz: str = NEW_YORK, ranked: DataFrame | None = None,
                per_ticker: bool = False) -> DataFrame:
    """Audit events of a bar load: results, empty requests, rejects and run counts.

    ``ranked`` holds the incoming bars as the load ranked them; without it they are ranked
    against the stored bars. Results are reported per request, or once ``per_ticker``.
    """
    rt = F.lit(run_time).cast("timestamp")
    ranked = _ranked(spark, tables_dir, tz) if ranked is None else ranked
    grain = ["ticker"] if per_ticker else ["request_id", "ticker"]
    with_results = bar_extract(spark, tables_dir, tz).groupBy(*grain).agg(
        F.max("business_day").alias("_day"), F.count("*").alias("_n"))
    empty = bar_requests_without_results(spark, tables_dir)
    return A.union_events(
        A.event(with_results, rt, "INFO", A.BARS_TOPIC, "ticker",
                A.text("loaded ", F.col("_n"), " bars for ", F.col("ticker"), " up to ", F.col("_day"))),
        A.event(empty, rt, "WARNING", A.BARS_TOPIC, "ticker",
                A.text("no bars for ", F.col("ticker"), " from ", F.col("date_from"), " to ", F.col("date_to"),
                       " (", F.col("cause"), ")")),
        A.event(B.duplicate_bars(ranked), rt, "WARNING", A.BARS_TOPIC, "ticker",
                A.text("bar for ", F.col("ticker"), " on ", F.col("business_day"), " not inserted (",
                       F.col("reason"), ")")),
        A.event(_counts(spark, tables_dir, ranked, tz), rt, "INFO", A.BARS_TOPIC, None,
                A.text("run ", F.col("run_day"), ": inserted ", F.col("inserted"), " bars")))


def daily_bar_load(spark: SparkSession, tables_dir: str, tz: str = NEW_YORK, bars_table: str | None = None,
                   log_table: str | None = None, run_time=None) -> DataFrame:
    """The nightly load end to end: append new bars with fresh ids and log the outcomes.

    ``bars_table`` is the bar table to load into. Without one, the stored bars
    are first copied to a new folder under the work root, so that a trial run
    leaves the stored input untouched. Audit events are appended to
    ``log_table`` (next to the bars by default), partitioned by day. Returns
    the appended bars; a second run appends nothing and logs that.
    """
    if bars_table is None:
        bars_table = child(new_work_dir(spark, "daily_bar_load"), "daily_bars")
        table(spark, tables_dir, "daily_bars").write.mode("errorifexists").parquet(bars_table)
    log_table = log_table or child(bars_table.rstrip("/") + "_log", "audit_log")
    current = read_or_empty(spark, bars_table, DAILY_BARS)
    incoming = B.incoming_bars(bar_extract(spark, tables_dir, tz), table(spark, tables_dir, "tickers"))
    work_root(spark)
    ranked = B.rank_bars(incoming, current).checkpoint(eager=True)
    top = current.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    with_ids = assign_increasing_ids(loads.inserted(ranked), B.FETCH_ORDER, top)
    loaded = append_new(with_ids.select(*[c.name for c in DAILY_BARS.fields]), bars_table, B.BAR_KEY)
    rt = run_time if run_time is not None else F.current_timestamp()
    A.store(load_events(spark, tables_dir, rt, tz, ranked, per_ticker=True), log_table)
    return loaded.select("id", "ticker", "business_day", "volume", "volume_weighted", "open_price", "close_price",
                         "highest_price", "lowest_price", "transactions_number")


def bar_revisions(spark: SparkSession, tables_dir: str, tz: str = NEW_YORK) -> DataFrame:
    """Incoming bars that differ from the bar kept for their ticker and day, with the changed fields."""
    return B.revisions(_ranked(spark, tables_dir, tz), table(spark, tables_dir, "daily_bars"))


def return_correlations(spark: SparkSession, tables_dir: str, min_days: int = 20) -> DataFrame:
    """How closely the daily returns of each two tickers move together."""
    return B.return_correlations(table(spark, tables_dir, "daily_bars"), min_days)


def last_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stored business day and its close per ticker."""
    return Q.last_closes(table(spark, tables_dir, "daily_bars"))


def bar_reconciliation(spark: SparkSession, tables_dir: str, tz: str = NEW_YORK) -> DataFrame:
    """Stored vendor closes against closes rolled up from ticks."""
    rolled = K.daily_rollup(_unique_message_ticks(spark, tables_dir), tz)
    return B.reconcile(table(spark, tables_dir, "daily_bars"), rolled)


def bar_quality_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bars that break price laws, lack prices or are stored twice."""
    return B.quality_check(table(spark, tables_dir, "daily_bars"))


def daily_trends(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Daily return, rolling means and rolling return deviation per stored bar."""
    return B.daily_trends(table(spark, tables_dir, "daily_bars"), n)


def max_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest peak-to-trough fall of each ticker's stored close."""
    return B.max_drawdown(table(spark, tables_dir, "daily_bars"))


def volatility_ranking(spark: SparkSession, tables_dir: str, start_day=None, end_day=None, k: int = 10) -> DataFrame:
    """The k tickers whose daily returns varied most; the whole history by default."""
    return B.volatility_ranking(table(spark, tables_dir, "daily_bars"), start_day, end_day, k)


def missing_bar_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekdays without a stored bar inside each ticker's stored span."""
    return B.missing_days(table(spark, tables_dir, "daily_bars"))


def daily_return_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of daily returns per ticker."""
    return B.return_quantiles(table(spark, tables_dir, "daily_bars"))
