"""News load, subscriber digests and coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.columns import greeting_name, html_escape, published_instant, stable_id
from tickerflow.operators import loads
from tickerflow.operators.asof import newest_before

ARTICLE_KEY = ["title", "published_at"]
ARTICLE_ORDER = ["date", "ticker", "fetched_at", "request_id", "pos"]
ARTICLE_COLUMNS = ["date", "ticker", "published_at", "title", "publisher", "author", "article"]
SUBSCRIBER_KEY = ["first_name", "email_address", "stock_ticker"]
# Mails of one ticker repeat its article table. Zstandard finds such long repeats, and small row groups
# bound what a reader holds at once.
MAIL_FILES = {"compression": "zstd", "parquet.block.row.count.limit": "200"}


def incoming_articles(extracted: DataFrame, tickers: DataFrame) -> DataFrame:
    """Extracted articles of tracked tickers."""
    return extracted.join(tickers.select("ticker").distinct(), "ticker", "left_semi")


def rank_articles(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    return loads.rank_incoming(incoming, stored, ARTICLE_KEY, ARTICLE_ORDER)


def new_articles(ranked: DataFrame) -> DataFrame:
    return loads.inserted(ranked).select(*ARTICLE_COLUMNS, "request_id", "pos")


def duplicate_articles(ranked: DataFrame) -> DataFrame:
    return loads.rejected(ranked).select("request_id", "pos", "ticker", "title", "published_at", "reason")


def article_id() -> Column:
    """Store id of an article: 24 hex digits derived from its (title, published_at) key."""
    return stable_id("title", "published_at", prefix="article:")


def news_subscribers(subs: DataFrame) -> DataFrame:
    """Active requests with news = 'on', one row per (first_name, email_address, stock_ticker)."""
    return (subs.where((F.col("news") == "on") & (F.col("is_active") == 1))
            .groupBy(*SUBSCRIBER_KEY).agg(F.count("*").alias("requests")))


def subscriber_articles(subscribers: DataFrame, stored: DataFrame, run_date) -> DataFrame:
    """Each subscriber paired with the stored articles of ``run_date`` on their ticker."""
    day = stored.where(F.col("date") == F.lit(run_date)).select(
        F.col("ticker").alias("stock_ticker"), F.col("_id").alias("article_id"), "published_at", "title",
        "publisher", "author", "article")
    return subscribers.select(*SUBSCRIBER_KEY).join(day, "stock_ticker").select(
        *SUBSCRIBER_KEY, "article_id", "published_at", "title", "publisher", "author", "article")


def published_time(published_at) -> Column:
    """Text after the first 'T' of an ISO time, zone suffix included; null without a 'T'."""
    c = F.col(published_at) if isinstance(published_at, str) else published_at
    pos = F.instr(c, "T")
    return F.when(pos > 0, F.substring(c, pos + 1, 1 << 30))


def ticker_digests(stored: DataFrame, run_date) -> DataFrame:
    """One ordered article list per ticker for ``run_date``.

    Digests are assembled once per ticker and then joined to subscribers, so a
    popular ticker's articles are never multiplied by its subscriber count.
    """
    day = stored.where(F.col("date") == F.lit(run_date))
    item = F.struct(F.col("published_at").alias("_k1"), F.col("title").alias("_k2"), F.col("_id").alias("_k3"),
                    published_time("published_at").alias("published_time"), "title", "article", "publisher",
                    "author")
    ordered = F.array_sort(F.collect_list(item))
    articles = F.transform(ordered, lambda a: F.struct(
        a["published_time"].alias("published_time"), a["title"].alias("title"), a["article"].alias("article"),
        a["publisher"].alias("publisher"), a["author"].alias("author")))
    return (day.groupBy(F.col("ticker").alias("stock_ticker"))
            .agg(F.count("*").alias("article_count"), articles.alias("articles")))


def news_digests(subscribers: DataFrame, stored: DataFrame, run_date) -> DataFrame:
    """One digest per subscriber with at least one article on their ticker that day."""
    return subscribers.select(*SUBSCRIBER_KEY).join(ticker_digests(stored, run_date), "stock_ticker").select(
        *SUBSCRIBER_KEY, "article_count", "articles")


def digest_table_html(articles) -> Column:
    """HTML rows for a digest: time, linked title, publisher, author; all text escaped."""
    rows = F.transform(articles, lambda a: F.concat(
        F.lit("<tr><td>"), html_escape(a["published_time"]), F.lit("</td><td><a href=\""),
        html_escape(a["article"]), F.lit("\">"), html_escape(a["title"]), F.lit("</a></td><td>"),
        html_escape(a["publisher"]), F.lit("</td><td>"), html_escape(a["author"]), F.lit("</td></tr>")))
    return F.concat(F.lit("<table><tr><th>Time</th><th>Title</th><th>Publisher</th><th>Author</th></tr>"),
                    F.array_join(rows, ""), F.lit("</table>"))


def digest_messages(subscribers: DataFrame, stored: DataFrame, run_date) -> DataFrame:
    """Render digests into outbox messages, one per subscriber and ticker."""
    return with_bodies(digest_headers(subscribers, stored, run_date), stored, run_date)


def with_bodies(headers: DataFrame, stored: DataFrame, run_date) -> DataFrame:
    """Digest messages with their text, which is put together where the messages lie.

    The article table is rendered once per ticker; only the greeting is per-subscriber. The day's
    tables go to every task, so the far longer texts never have to be sorted or sent.
    """
    tables = ticker_digests(stored, run_date).select("stock_ticker", digest_table_html("articles").alias("_table"))
    body = F.concat(F.lit("<html><body><p>Hello "), html_escape("greeting_name"),
                    F.lit(",</p><p>Today's news about "), html_escape("stock_ticker"), F.lit(":</p>"),
                    F.col("_table"), F.lit("</body></html>"))
    return headers.join(F.broadcast(tables), "stock_ticker").select(
        "message_id", "kind", "first_name", "recipient", "stock_ticker", "greeting_name", "article_count", "subject",
        body.alias("body"), "message")


def side_by_side(headers: DataFrame) -> DataFrame:
    """Messages dealt out evenly, with those of a ticker next to each other in every task."""
    tasks = int(headers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return headers.repartition(tasks, "message_id").sortWithinPartitions("stock_ticker", "greeting_name")


def digest_headers(subscribers: DataFrame, stored: DataFrame, run_date) -> DataFrame:
    """The digest messages of :func:`digest_messages` without their text."""
    counts = (stored.where(F.col("date") == F.lit(run_date)).groupBy(F.col("ticker").alias("stock_ticker"))
              .agg(F.count("*").alias("article_count")))
    greet = greeting_name("first_name")
    return subscribers.select(*SUBSCRIBER_KEY).join(F.broadcast(counts), "stock_ticker").select(
        stable_id(F.lit(run_date), "first_name", "email_address", "stock_ticker", prefix="digest:")
        .alias("message_id"),
        F.lit("digest").alias("kind"), "first_name", F.col("email_address").alias("recipient"), "stock_ticker",
        greet.alias("greeting_name"), "article_count",
        F.concat(F.lit("Daily news for "), F.coalesce("stock_ticker", F.lit(""))).alias("subject"),
        F.concat(F.lit("news digest on "), F.coalesce("stock_ticker", F.lit("")), F.lit(" sent to "),
                 F.coalesce("email_address", F.lit(""))).alias("message"))


def price_reaction(stored: DataFrame, ticks: DataFrame, horizon_seconds: int = 3600) -> DataFrame:
    """Each story with the last price at its publication and the first one ``horizon_seconds`` later or after."""
    published = F.unix_micros(published_instant("published_at"))
    stories = (stored.select("ticker", "title", "published_at").distinct()
               .where(F.col("ticker").isNotNull() & published.isNotNull()))
    prices = ticks.select(F.col("stock_ticker").alias("_key"), F.unix_micros("time").alias("_at"),
                          F.col("seq").alias("_o"), F.struct("current_price", "time").alias("_p"))
    found = newest_before(stories.withColumn("_key", F.col("ticker")).withColumn("_at", published), prices, "_before")
    found = newest_before(found.withColumn("_at", -(published + horizon_seconds * 1_000_000)),
                          prices.withColumn("_at", -F.col("_at")), "_after")
    before, after = F.col("_before.current_price"), F.col("_after.current_price")
    return found.select("ticker", "title", "published_at", before.alias("price_before"),
                        F.col("_before.time").alias("time_before"), after.alias("price_after"),
                        F.col("_after.time").alias("time_after"), (F.try_divide(after, before) - 1).alias("price_move"))


def delivery_lag(deliveries: DataFrame, stored: DataFrame) -> DataFrame:
    """Seconds from publication to the first digest that brought an article to a recipient, per run date and ticker."""
    sent = (deliveries.where("kind = 'digest' and status = 'sent'")
            .select("run_date", "stock_ticker", "recipient", "attempted_at", F.explode("article_ids").alias("_id"))
            .groupBy("run_date", "stock_ticker", "recipient", "_id").agg(F.min("attempted_at").alias("_sent")))
    published = stored.select("_id", F.unix_micros(published_instant("published_at")).alias("_published"))
    lags = sent.join(published.where("_published is not null"), "_id").withColumn(
        "_lag", (F.unix_micros("_sent") - F.col("_published")) / 1e6)
    return lags.groupBy("run_date", "stock_ticker").agg(
        F.count_distinct("recipient").alias("recipients"), F.count_distinct("_id").alias("articles"),
        F.min("_lag").alias("min_lag"), F.avg("_lag").alias("avg_lag"), F.max("_lag").alias("max_lag"))


def shared_stories(extracted: DataFrame) -> DataFrame:
    """Stories returned under two or more distinct tickers."""
    return (extracted.groupBy(*ARTICLE_KEY)
            .agg(F.array_sort(F.collect_set("ticker")).alias("tickers"), F.count("*").alias("occurrences"))
            .withColumn("ticker_count", F.size("tickers"))
            .where(F.col("ticker_count") >= 2)
            .select(*ARTICLE_KEY, "tickers", "ticker_count", "occurrences"))


def coverage(stored: DataFrame) -> DataFrame:
    """Per (date, ticker): stored rows, distinct stories and distinct publishers."""
    story = F.struct("title", "published_at")  # a struct with null fields is itself non-null, so it counts
    return (stored.groupBy("date", "ticker")
            .agg(F.count("*").alias("articles"), F.count_distinct(story).alias("stories"),
                 F.count_distinct("publisher").alias("publishers")))
