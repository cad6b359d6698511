"""Declared schemas of the stored tables. Nothing is ever inferred."""

from pyspark.sql import types as T

S, D, L, I, TS, DT = (T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(),
                      T.TimestampType(), T.DateType())


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TICKERS = _struct(("ticker", S), ("name", S))

DAILY_BARS = _struct(
    ("id", L), ("ticker", S), ("volume", D), ("volume_weighted", D), ("open_price", D),
    ("close_price", D), ("highest_price", D), ("lowest_price", D), ("business_day", DT),
    ("transactions_number", L))

TICK_MESSAGES = _struct(("msg_offset", L), ("ingested_at", TS), ("value", S))

QUOTE_RESPONSES = _struct(("response_id", L), ("ticker", S), ("fetched_at", TS),
                          ("http_status", I), ("body", S))

BAR_RESPONSES = _struct(("request_id", L), ("ticker", S), ("date_from", DT), ("date_to", DT),
                        ("fetched_at", TS), ("body", S))

NEWS_RESPONSES = _struct(("request_id", L), ("ticker", S), ("run_date", S), ("fetched_at", TS),
                         ("body", S))

STORED_ARTICLES = _struct(("_id", S), ("date", S), ("ticker", S), ("published_at", S), ("title", S),
                          ("publisher", S), ("author", S), ("article", S))

SUBSCRIPTIONS = _struct(("_id", S), ("first_name", S), ("last_name", S), ("email_address", S),
                        ("stock_ticker", S), ("price", S), ("news", S), ("is_active", I),
                        ("registered_at", TS))

FORM_FIELD = _struct(("name", S), ("value", S))
REGISTRATION_FORMS = _struct(("submission_id", S), ("submitted_at", TS),
                             ("fields", T.ArrayType(FORM_FIELD)))

AUDIT_LOGS = _struct(("timestamp", TS), ("level", S), ("topic", S), ("message", S))

ALERT_MESSAGES = _struct(("alert_offset", L), ("ingested_at", TS), ("key", S), ("value", S))

MAIL_DELIVERIES = _struct(("delivery_id", L), ("attempted_at", TS), ("kind", S), ("recipient", S),
                          ("stock_ticker", S), ("subscription_id", S), ("run_date", S),
                          ("article_ids", T.ArrayType(S)), ("status", S))

# Decoded ticks, as the tick table stores them.
TICKS = _struct(("seq", L), ("ingested_at", TS), ("stock_ticker", S), ("current_price", D),
                ("time", TS), ("size", L))

TABLES = {
    "tickers": TICKERS,
    "daily_bars": DAILY_BARS,
    "tick_messages": TICK_MESSAGES,
    "quote_responses": QUOTE_RESPONSES,
    "bar_responses": BAR_RESPONSES,
    "news_responses": NEWS_RESPONSES,
    "stored_articles": STORED_ARTICLES,
    "subscriptions": SUBSCRIPTIONS,
    "registration_forms": REGISTRATION_FORMS,
    "audit_logs": AUDIT_LOGS,
    "alert_messages": ALERT_MESSAGES,
    "mail_deliveries": MAIL_DELIVERIES,
}
