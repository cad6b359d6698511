"""News jobs: the daily article load, its reports, subscriber digests and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators import audit as A
from tickerflow.operators import loads
from tickerflow.operators import news as N
from tickerflow.plans.common import table, valid_ticks
from tickerflow.schemas import STORED_ARTICLES
from tickerflow.session import new_work_dir, work_root
from tickerflow.sinks.tables import append_new, child, copy_once, read_or_empty
from tickerflow.sources import responses as R


def article_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed news responses flattened to one article per result item."""
    return R.article_extract(table(spark, tables_dir, "news_responses"))


def _ranked(spark: SparkSession, tables_dir: str, stored: DataFrame | None = None) -> DataFrame:
    incoming = N.incoming_articles(article_extract(spark, tables_dir), table(spark, tables_dir, "tickers"))
    return N.rank_articles(incoming, stored if stored is not None else table(spark, tables_dir, "stored_articles"))


def new_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched articles whose (title, published_at) is not stored yet; first occurrence wins."""
    return N.new_articles(_ranked(spark, tables_dir))


def duplicate_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched articles the load rejects, with 'stored' or 'repeat' as the reason."""
    return N.duplicate_articles(_ranked(spark, tables_dir))


def _counts(spark: SparkSession, tables_dir: str, ranked: DataFrame) -> DataFrame:
    """Counts per run date and requested ticker; ``ranked`` says which articles the load inserts."""
    key = ["run_date", "ticker"]
    requests = table(spark, tables_dir, "news_responses").groupBy(*key).agg(F.count("*").alias("requests"))
    fetched = (article_extract(spark, tables_dir).groupBy(F.col("date").alias("run_date"), "ticker")
               .agg(F.count("*").alias("fetched")))
    inserted = (N.new_articles(ranked).groupBy(F.col("date").alias("run_date"), "ticker")
                .agg(F.count("*").alias("inserted")))
    zero = F.lit(0).cast("bigint")
    return requests.join(fetched, key, "left").join(inserted, key, "left").select(
        *key, "requests", F.coalesce("fetched", zero).alias("fetched"), F.coalesce("inserted", zero).alias("inserted"))


def article_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (run_date, ticker): requests, fetched articles and inserted articles."""
    return _counts(spark, tables_dir, _ranked(spark, tables_dir))


def load_events(spark: SparkSession, tables_dir: str, run_time, ranked: DataFrame | None = None) -> DataFrame:
    """Audit events of a news load: rejected articles and per-ticker counts.

    ``ranked`` holds the fetched articles as the load ranked them; without it they are
    ranked against the stored articles.
    """
    rt = F.lit(run_time).cast("timestamp")
    ranked = _ranked(spark, tables_dir) if ranked is None else ranked
    counts = _counts(spark, tables_dir, ranked)
    return A.union_events(
        A.event(N.duplicate_articles(ranked), rt, "WARNING", A.NEWS_TOPIC, "ticker",
                A.text("article '", F.col("title"), "' published ", F.col("published_at"), " for ",
                       F.col("ticker"), " not inserted (", F.col("reason"), ")")),
        A.event(counts.where(F.col("inserted") > 0), rt, "INFO", A.NEWS_TOPIC, "ticker",
                A.text(F.col("run_date"), " ", F.col("ticker"), ": fetched ", F.col("fetched"), ", inserted ",
                       F.col("inserted"), " articles")),
        A.event(counts.where((F.col("fetched") > 0) & (F.col("inserted") == 0)), rt, "INFO", A.NEWS_TOPIC,
                "ticker", A.text(F.col("run_date"), " ", F.col("ticker"), ": no new articles, all ",
                                 F.col("fetched"), " already known")))


def news_article_load(spark: SparkSession, tables_dir: str, store: str | None = None,
                      log_table: str | None = None, run_time=None) -> DataFrame:
    """The daily news load end to end: append unseen articles with stable ids and log outcomes.

    ``store`` is the article table (partitioned by date). Without one, the
    stored articles are copied to a new folder under the work root first.
    Returns the appended articles; a second run appends nothing and logs that.
    """
    if store is None:
        store = child(new_work_dir(spark, "news_article_load"), "articles")
        table(spark, tables_dir, "stored_articles").write.mode("errorifexists").partitionBy("date").parquet(store)
    log_table = log_table or child(store.rstrip("/") + "_log", "audit_log")
    work_root(spark)
    ranked = _ranked(spark, tables_dir, read_or_empty(spark, store, STORED_ARTICLES)).checkpoint(eager=True)
    rows = N.new_articles(ranked).withColumn("_id", N.article_id()).select(*[c.name for c in STORED_ARTICLES.fields])
    loaded = append_new(rows, store, N.ARTICLE_KEY, partition_by=["date"])
    A.store(load_events(spark, tables_dir, run_time if run_time is not None else F.current_timestamp(), ranked),
            log_table)
    return loaded.select("_id", "date", "ticker", "published_at", "title", "publisher", "author", "article")


def daily_news_run(spark: SparkSession, tables_dir: str, run_date: str | None = None, target: str | None = None,
                   run_time=None) -> DataFrame:
    """Load the fetched articles, then mail every subscriber a digest from the updated store.

    Under ``target`` (a new folder by default) lie the article store ``articles``, first
    filled from the stored articles, the ``outbox`` and the ``audit_log``. A second run
    on the same target adds no article and no mail. The run date is the newest one by default.
    """
    target = target or new_work_dir(spark, "daily_news_run")
    store, log_table = child(target, "articles"), child(target, "audit_log")
    copy_once(table(spark, tables_dir, "stored_articles"), store, ["date"])
    loaded = news_article_load(spark, tables_dir, store, log_table, run_time)
    stored = spark.read.schema(STORED_ARTICLES).parquet(store)
    run_date = default_run_date(stored, run_date)
    added = (loaded.where(F.col("date") == F.lit(run_date)).groupBy(F.col("ticker").alias("stock_ticker"))
             .agg(F.count("*").alias("added_count")))
    messages = _send(N.digest_headers(news_subscribers(spark, tables_dir), stored, run_date), stored, run_date, target, run_time)
    return messages.join(F.broadcast(added), "stock_ticker", "left").select(
        "first_name", "recipient", "stock_ticker", "greeting_name", "article_count",
        F.coalesce("added_count", F.lit(0).cast("bigint")).alias("added_count"), "subject", "body")


def news_price_reaction(spark: SparkSession, tables_dir: str, horizon_seconds: int = 3600) -> DataFrame:
    """How each ticker's price moved from a story's publication to the first quote after the horizon."""
    return N.price_reaction(table(spark, tables_dir, "stored_articles"), valid_ticks(spark, tables_dir), horizon_seconds)


def digest_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date and ticker, how long after publication the digests carried the articles."""
    return N.delivery_lag(table(spark, tables_dir, "mail_deliveries"), table(spark, tables_dir, "stored_articles"))


def append_digests(headers: DataFrame, stored: DataFrame, run_date, outbox: str, columns: list[str] | None = None) -> DataFrame:
    """Append the digests with new message ids to the outbox, and return their headers.

    Only the headers are compared with the outbox and kept; the texts are written once.
    """
    spark = headers.sparkSession
    work_root(spark)
    known = read_or_empty(spark, outbox, headers.select("message_id").schema)
    new = N.side_by_side(headers.join(known, "message_id", "left_anti")).checkpoint(eager=True)
    messages = N.with_bodies(new, stored, run_date)
    messages.select(*columns or messages.columns).write.mode("append").options(**N.MAIL_FILES).parquet(outbox)
    return new


def _send(headers: DataFrame, stored: DataFrame, run_date, target: str, run_time) -> DataFrame:
    """Append digests with new ids to the outbox, and one event for each of them to the log; returns all digests."""
    work_root(headers.sparkSession)
    headers = N.side_by_side(headers).checkpoint(eager=True)
    sent = append_digests(headers, stored, run_date, child(target, "outbox"))
    rt = F.lit(run_time).cast("timestamp") if run_time is not None else F.current_timestamp()
    A.store(A.event(sent, rt, "INFO", A.EMAIL_TOPIC, "stock_ticker", F.col("message")), child(target, "audit_log"))
    return N.with_bodies(headers, stored, run_date)


def default_run_date(stored: DataFrame, run_date):
    """The given run date, or the latest date in the article store."""
    if run_date is not None:
        return run_date
    return stored.agg(F.max("date")).first()[0]


def news_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct recipients of daily news digests."""
    return N.news_subscribers(table(spark, tables_dir, "subscriptions"))


def subscriber_articles(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Each news subscriber with the stored articles of the run date on their ticker."""
    stored = table(spark, tables_dir, "stored_articles")
    return N.subscriber_articles(news_subscribers(spark, tables_dir), stored, default_run_date(stored, run_date))


def news_digests(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """One digest per subscriber: the day's articles on their ticker in publication order."""
    stored = table(spark, tables_dir, "stored_articles")
    return N.news_digests(news_subscribers(spark, tables_dir), stored, default_run_date(stored, run_date))


def news_digest_send(spark: SparkSession, tables_dir: str, run_date: str | None = None,
                     target: str | None = None, run_time=None) -> DataFrame:
    """Digests rendered as outbox messages, stored and logged once each.

    Under ``target`` (a new folder by default) the job appends messages with new ids
    to ``outbox`` and one event for each of them to ``audit_log``.
    """
    target = target or new_work_dir(spark, "news_digest_send")
    stored = table(spark, tables_dir, "stored_articles")
    run_date = default_run_date(stored, run_date)
    return _send(N.digest_headers(news_subscribers(spark, tables_dir), stored, run_date), stored, run_date, target, run_time)


def shared_stories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stories the vendor returns under more than one ticker."""
    return N.shared_stories(article_extract(spark, tables_dir))


def news_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored news per (date, ticker): rows, stories, publishers."""
    return N.coverage(table(spark, tables_dir, "stored_articles"))
