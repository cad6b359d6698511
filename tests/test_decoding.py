"""Tick message decoding, quarantine reasons, and vendor response flattening on hand-made rows."""

import datetime as dt

from tickerflow.sources.messages import decode_ticks, quarantine_messages
from tickerflow.sources.responses import (article_extract, bar_extract, bar_requests_without_results,
                                          quote_extract)

T0 = dt.datetime(2023, 3, 28, 13, 0, 0)

MESSAGES = [
    (1, '{"stock_ticker":"AAA","current_price":150.1,"time":"2023-03-28 09:30:01.123456-04:00"}'),
    (2, '{"stock_ticker": "AAA", "current_price": "12.5", "time": "2023-03-28 09:30:01-04:00", "size": 7}'),
    (3, 'not json'),
    (4, '{"stock_ticker": "AAA", "current_pr'),
    (5, '{}'),
    (6, 'null'),
    (7, None),
    (8, '{"stock_ticker": 12, "current_price": 1.0, "time": "2023-03-28 09:30:01-04:00"}'),
    (9, '{"stock_ticker": "AAA", "current_price": NaN, "time": "2023-03-28 09:30:01-04:00"}'),
    (10, '{"stock_ticker": "AAA", "current_price": 1.0, "time": "Mar 28 09:30:01 2023"}'),
    (11, '{"stock_ticker": " aaa ", "current_price": 0.0, "time": "2023-03-28 09:30:01.5+00:00", "size": 2.5}'),
    (12, ''),
    (13, '[{"stock_ticker": "AAA"}]'),
    (14, '{"stock_ticker": "AAA", "current_price": "Infinity", "time": "2023-03-28 09:30:01-04:00"}'),
]


def _messages(spark):
    return spark.createDataFrame([(o, T0, v) for o, v in MESSAGES], "msg_offset bigint, ingested_at timestamp, value string")


def test_decode_keeps_every_row_and_reads_fields(spark):
    rows = {r.seq: r for r in decode_ticks(_messages(spark)).collect()}
    assert len(rows) == len(MESSAGES)
    assert rows[1].stock_ticker == "AAA" and rows[1].current_price == 150.1
    assert rows[1].time == dt.datetime(2023, 3, 28, 13, 30, 1, 123456)
    assert rows[2].current_price == 12.5 and rows[2].size == 7 and rows[2].time == dt.datetime(2023, 3, 28, 13, 30, 1)
    for bad in (3, 4, 6, 7, 12, 13):
        assert (rows[bad].stock_ticker, rows[bad].current_price, rows[bad].time) == (None, None, None)
    assert rows[8].stock_ticker is None
    assert rows[9].current_price is None and rows[9].stock_ticker == "AAA"
    assert rows[10].time is None
    assert rows[11].stock_ticker == " aaa " and rows[11].current_price == 0.0 and rows[11].size is None
    assert rows[14].current_price is None


def test_quarantine_reasons_in_order(spark):
    reasons = {r.msg_offset: r.reason for r in quarantine_messages(_messages(spark)).collect()}
    assert reasons == {3: "unparsable", 4: "unparsable", 5: "missing_ticker", 6: "unparsable", 7: "unparsable",
                       8: "missing_ticker", 9: "bad_price", 10: "bad_time", 12: "unparsable", 13: "unparsable",
                       14: "bad_price"}


def test_bar_extract_day_and_causes(spark):
    body_ok = ('{"results": [{"v": 7.0790813e+07, "vw": 1.5, "o": 1, "c": 2, "h": 3, "l": 0.5, '
               '"t": 1679976000000, "n": 9}, {"c": 4, "t": 1679976000000}]}')
    rows = [(1, "AAA", dt.date(2023, 3, 28), dt.date(2023, 3, 28), T0, body_ok),
            (2, "AAA", dt.date(2023, 3, 28), dt.date(2023, 3, 28), T0, '{"status": "ERROR"}'),
            (3, "AAA", dt.date(2023, 3, 28), dt.date(2023, 3, 28), T0, '{"results": []}'),
            (4, "AAA", dt.date(2023, 3, 28), dt.date(2023, 3, 28), T0, '<html>503</html>'),
            (5, "AAA", dt.date(2023, 3, 28), dt.date(2023, 3, 28), T0, None)]
    df = spark.createDataFrame(rows, "request_id bigint, ticker string, date_from date, date_to date, "
                                     "fetched_at timestamp, body string")
    bars = bar_extract(df).orderBy("pos").collect()
    assert [b.pos for b in bars] == [0, 1]
    assert bars[0].volume == 70790813.0 and bars[0].business_day == dt.date(2023, 3, 28)
    assert bars[1].open_price is None and bars[1].close_price == 4.0
    assert bar_extract(df, "America/Los_Angeles").first().business_day == dt.date(2023, 3, 27)
    causes = {r.request_id: r.cause for r in bar_requests_without_results(df).collect()}
    assert causes == {2: "no_results", 3: "empty", 4: "unparsable", 5: "unparsable"}


def test_quote_extract_skips_responses_without_price(spark):
    rows = [(1, "AAA", T0, 200, '{"financialData": {"currentPrice": {"raw": 12.5}}}'),
            (2, "AAA", T0, 200, '{"financialData": {"currentPrice": {}}}'),
            (3, "AAA", T0, 200, '{"financialData": {"currentPrice": {"raw": null}}}'),
            (4, "AAA", T0, 429, '{"message": "quota"}'),
            (5, "AAA", T0, 502, None),
            (6, "AAA", T0, 200, '{"meta": {}}')]
    df = spark.createDataFrame(rows, "response_id bigint, ticker string, fetched_at timestamp, http_status int, body string")
    out = quote_extract(df).collect()
    assert [(r.seq, r.current_price) for r in out] == [(1, 12.5)]


def test_article_extract_decodes_escapes(spark):
    body = ('{"results": [{"title": "Caf\\u00e9 <b>A&B</b> ", "published_utc": "2024-03-12T14:05:00Z", '
            '"publisher": {"name": "Wire"}, "author": null, "article_url": "https://x/1"}]}')
    df = spark.createDataFrame([(1, "AAA", "2024-03-12", T0, body), (2, "AAA", "2024-03-12", T0, '{"status":"ERROR"}')],
                               "request_id bigint, ticker string, run_date string, fetched_at timestamp, body string")
    out = article_extract(df).collect()
    assert len(out) == 1
    assert out[0].title == "Café <b>A&B</b> " and out[0].publisher == "Wire" and out[0].author is None


def test_an_odd_member_leaves_the_rest_of_a_response_alone(spark):
    # Made-up bodies with members of unexpected types.
    body = ('{"results": [{"v": "x", "c": 2, "n": 3.0, "t": 1.7096472e12}, {"c": 5, "n": 4, "t": 1709647200000}, 7, null, '
            '{"c": true, "n": 2.5, "t": 99999999999999999}]}')
    bodies = [body, body.replace('"', "'"), body + " oops", body + "}", '{"results": 7}', '{"results": null}', "[]"]
    df = spark.createDataFrame([(i, "AAA", None, None, T0, b) for i, b in enumerate(bodies)],
                               "request_id bigint, ticker string, date_from date, date_to date, fetched_at timestamp, body string")
    day = dt.date(2024, 3, 5)
    assert [(r.request_id, r.pos, r.volume, r.close_price, r.transactions_number, r.business_day)
            for r in bar_extract(df).orderBy("request_id", "pos").collect()] == [
        (0, 0, None, 2.0, 3, day), (0, 1, None, 5.0, 4, day), *[(0, k, None, None, None, None) for k in (2, 3, 4)]]
    assert {r.request_id: r.cause for r in bar_requests_without_results(df).collect()} == {
        1: "unparsable", 2: "unparsable", 3: "unparsable", 4: "no_results", 5: "no_results", 6: "unparsable"}


def test_prices_must_be_numbers_and_bodies_whole(spark):
    price = '{"financialData": {"currentPrice": {"raw": %s}}}'
    bodies = [price % 1.5, price % '"1.5"', price % "true", price % "NaN", price % 2 + " x", '{"financialData": 5}']
    df = spark.createDataFrame([(i, "AAA", T0, 200, b) for i, b in enumerate(bodies)],
                               "response_id bigint, ticker string, fetched_at timestamp, http_status int, body string")
    assert [(r.seq, r.current_price) for r in quote_extract(df).collect()] == [(0, 1.5)]


def test_text_after_a_message_makes_it_unparsable(spark):
    good = '{"stock_ticker": "AAA", "current_price": 1.0, "time": "2023-03-28 09:30:01-04:00"}'
    values = [good, f" {good}\n", good + good, good + " junk}", good + "]", f"[{good}]"]
    df = spark.createDataFrame([(i, T0, v) for i, v in enumerate(values)],
                               "msg_offset bigint, ingested_at timestamp, value string")
    assert {r.msg_offset: r.reason for r in quarantine_messages(df).collect()} == dict.fromkeys(range(2, 6), "unparsable")
