"""Subscription (alert request) housekeeping: summaries, duplicates, quarantine, registration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.columns import parse_threshold, stable_id, strip

REQUIRED_FIELDS = ["first_name", "last_name", "email_address", "stock_ticker", "price"]
REQUEST_FIELDS = ["first_name", "last_name", "email_address", "stock_ticker", "price", "news", "is_active"]


def summary(subs: DataFrame) -> DataFrame:
    """Per email address: requests, active ones, distinct tickers, news opt-in and registration span."""
    return subs.groupBy("email_address").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("is_active") == 1).alias("active"),
        F.count_distinct("stock_ticker").alias("tickers"),
        F.coalesce(F.max(F.col("news") == "on"), F.lit(False)).alias("news"),
        F.min("registered_at").alias("first_registered"),
        F.max("registered_at").alias("last_registered"))


def duplicates(subs: DataFrame) -> DataFrame:
    """Requests submitted more than once, identical but for _id and registration time.

    keep_id is the copy registered first (nulls last), then the smallest _id.
    """
    keep_order = F.struct(F.col("registered_at").isNull().alias("_n"), "registered_at", "_id")
    return (subs.groupBy(*REQUEST_FIELDS)
            .agg(F.count("*").alias("copies"), F.sort_array(F.collect_list("_id")).alias("ids"),
                 F.min_by("_id", keep_order).alias("keep_id"))
            .where(F.col("copies") >= 2))


def recipients_per_ticker(subs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct addresses with an active request, per ticker (HyperLogLog++)."""
    return (subs.where((F.col("is_active") == 1) & F.col("stock_ticker").isNotNull()
                       & F.col("email_address").isNotNull())
            .groupBy("stock_ticker")
            .agg(F.approx_count_distinct("email_address", rsd).cast("double").alias("recipients")))


def quarantine(subs: DataFrame, tickers: DataFrame) -> DataFrame:
    """Requests that can never work: bad threshold, unknown ticker or missing address."""
    known = tickers.select(F.col("ticker").alias("stock_ticker")).distinct().withColumn("_known", F.lit(True))
    s = subs.join(known, "stock_ticker", "left")
    checks = [
        F.when(parse_threshold("price").isNull(), F.lit("bad_threshold")),
        F.when(F.col("_known").isNull(), F.lit("unknown_ticker")),
        F.when(F.col("email_address").isNull() | (strip("email_address") == ""), F.lit("missing_email")),
    ]
    return (s.select("_id", "stock_ticker", "price", "email_address", F.array_compact(F.array(*checks)).alias("reasons"))
            .where(F.size("reasons") > 0))


def form_value(name: str):
    """Value of the first posted field called ``name``; null when it was not posted."""
    return F.get(F.filter("fields", lambda f: f["name"] == F.lit(name)), 0)["value"]


def _with_checks(forms: DataFrame) -> DataFrame:
    missing = F.array_compact(F.array(*[
        F.when(form_value(n).isNull() | (form_value(n) == ""), F.lit(n)) for n in REQUIRED_FIELDS]))
    field_count = F.coalesce(F.size(F.array_distinct(F.transform("fields", lambda f: f["name"]))), F.lit(0))
    return (forms.withColumn("field_count", field_count.cast("int"))
            .withColumn("missing", missing)
            .withColumn("valid", (F.size("missing") == 0) & (F.col("field_count") > 1)))


def validate_forms(forms: DataFrame) -> DataFrame:
    """Required-field check of posted registration forms, as the browser form does it."""
    return _with_checks(forms).select("submission_id", "submitted_at", "field_count", "missing", "valid")


def invalid_forms(forms: DataFrame) -> DataFrame:
    """Forms that fail the check, kept whole for the quarantine table."""
    return _with_checks(forms).where(~F.col("valid")).select("submission_id", "submitted_at", "fields",
                                                              "field_count", "missing")


def forms_to_requests(forms: DataFrame) -> DataFrame:
    """Valid forms as new active alert requests; stray fields are dropped, nothing is deduplicated."""
    valid = _with_checks(forms).where(F.col("valid"))
    return valid.select(
        stable_id("submission_id", prefix="registration:").alias("_id"), "submission_id",
        *[form_value(n).alias(n) for n in REQUIRED_FIELDS], form_value("news").alias("news"),
        F.lit(1).alias("is_active"), F.col("submitted_at").alias("registered_at"))
