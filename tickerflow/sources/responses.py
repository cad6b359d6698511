"""Flatten landed vendor responses (quotes, day bars, news) into rows.

Each response row carries the requested ticker, the fetch time and the raw JSON body.
Bodies are read as variants, one member at a time: a member of an unexpected type is
null and leaves its neighbours alone. Error pages, quota messages, truncated text and
text after the body's object yield no rows instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.columns import NEW_YORK, finite, local_date, whole_object

# Instants beyond the year 5138 are taken for mistakes.
MOST_MILLIS = 10 ** 14


def _parsed(responses: DataFrame, member: str) -> DataFrame:
    """``responses`` with ``_ok``, whether the body is a JSON object, and one of its members as a variant.

    ``inline`` keeps the parse from being copied into every filter on its result.
    """
    parsed = responses.select("*", F.inline(F.array(F.struct(whole_object("body", f"{member} variant").alias("_j")))))
    return parsed.select(*responses.columns, F.col("_j").isNotNull().alias("_ok"), F.col(f"_j.{member}").alias(member))


def _text(variant: str, path: str) -> Column:
    return F.try_variant_get(F.col(variant), path, "string")


def _number(variant: str, path: str) -> Column:
    """A number, or a text that spells one, as a double."""
    value = _text(variant, path).try_cast("double")
    return F.when(finite(value), value)


def _whole(variant: str, path: str) -> Column:
    """A whole number, however it is written (3, 3.0, 3e0)."""
    value = _number(variant, path)
    return F.coalesce(_text(variant, path).try_cast("bigint"), F.when(value == F.floor(value), value.try_cast("bigint")))


def _results(responses: DataFrame) -> DataFrame:
    """``responses`` with the elements of the body's results; null where that is not an array."""
    return _parsed(responses, "results").withColumn("results", F.try_variant_get("results", "$", "array<variant>"))


def quote_extract(responses: DataFrame) -> DataFrame:
    """One tick per response with a finite number financialData.currentPrice.raw.

    stock_ticker is the requested symbol, time the fetch time, seq the response id.
    """
    raw = F.try_variant_get("financialData", "$.currentPrice.raw", "variant")
    numeric = F.schema_of_variant(raw).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")
    return (_parsed(responses, "financialData").withColumn("price", F.when(numeric, _number("financialData", "$.currentPrice.raw")))
            .where(F.col("price").isNotNull())
            .select(F.col("response_id").alias("seq"), F.col("ticker").alias("stock_ticker"),
                    F.col("price").alias("current_price"), F.col("fetched_at").alias("time")))


def bar_extract(responses: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """One bar per element of ``results``, with its position and the business day in ``tz``."""
    bars = _results(responses).select("request_id", "fetched_at", "date_from", "date_to", "ticker",
                                      F.posexplode("results").alias("pos", "b")).withColumn("t", _whole("b", "$.t"))
    return bars.select(
        "request_id", F.col("pos").cast("int").alias("pos"), "fetched_at", "date_from", "date_to", "ticker",
        _number("b", "$.v").alias("volume"), _number("b", "$.vw").alias("volume_weighted"),
        _number("b", "$.o").alias("open_price"), _number("b", "$.c").alias("close_price"),
        _number("b", "$.h").alias("highest_price"), _number("b", "$.l").alias("lowest_price"),
        local_date(F.timestamp_millis(F.when(F.col("t").between(-MOST_MILLIS, MOST_MILLIS), F.col("t"))), tz)
        .alias("business_day"), _whole("b", "$.n").alias("transactions_number"))


def bars_received(responses: DataFrame) -> DataFrame:
    """``responses`` with ``received``, the number of bars in each body."""
    return _results(responses).select(*responses.columns, F.coalesce(F.size("results"), F.lit(0)).alias("received"))


def bar_requests_without_results(responses: DataFrame) -> DataFrame:
    """Requests that produced no bars, with the cause: unparsable, no_results or empty."""
    cause = (F.when(~F.col("_ok"), F.lit("unparsable"))
             .when(F.col("results").isNull(), F.lit("no_results"))
             .when(F.size("results") == 0, F.lit("empty")))
    return (_results(responses).withColumn("cause", cause).where(F.col("cause").isNotNull())
            .select("request_id", "ticker", "date_from", "date_to", "fetched_at", "cause"))


def article_extract(responses: DataFrame) -> DataFrame:
    """One article per element of ``results``, tagged with the requested ticker and run date."""
    articles = _results(responses).select("request_id", "fetched_at", "run_date", "ticker",
                                          F.posexplode("results").alias("pos", "a"))
    return articles.select(
        "request_id", F.col("pos").cast("int").alias("pos"), "fetched_at", F.col("run_date").alias("date"),
        "ticker", _text("a", "$.published_utc").alias("published_at"), _text("a", "$.title").alias("title"),
        _text("a", "$.publisher.name").alias("publisher"), _text("a", "$.author").alias("author"),
        _text("a", "$.article_url").alias("article"))
