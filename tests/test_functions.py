"""Column functions: thresholds, rounding, text rendering, time zones, labels."""

import datetime as dt

from tickerflow.functions.columns import (exchange_time_text, fixed2, greeting_name, html_escape, parse_threshold,
                                          percent_change, round_half_up)


def test_threshold_parsing(spark):
    texts = [" 12.50 ", "$40", "1,020", "abc", "", "NaN", "inf", "-5", "4.1e+01", "12O", None, "100"]
    df = spark.createDataFrame([(t,) for t in texts], "price string")
    got = [r.t for r in df.select(parse_threshold("price").alias("t")).collect()]
    assert got == [12.5, None, None, None, None, None, None, -5.0, 41.0, None, None, 100.0]


def test_rounding_is_half_away_from_zero_on_shortest_decimal(spark):
    df = spark.createDataFrame([(2.675,), (1.005,), (-2.675,), (None,)], "x double")
    got = df.select(round_half_up("x", 2).alias("r"), fixed2("x").alias("t")).collect()
    assert [r.r for r in got] == [2.68, 1.01, -2.68, None]
    assert [r.t for r in got] == ["2.68", "1.01", "-2.68", None]


def test_percent_change_is_null_without_a_close(spark):
    df = spark.createDataFrame([(101.0, 100.0), (49.0, 50.0), (10.0, 0.0), (5.0, None)], "p double, c double")
    assert [r.x for r in df.select(percent_change("p", "c").alias("x")).collect()] == [1.0, -2.0, None, None]


def test_greeting_and_escaping(spark):
    df = spark.createDataFrame([("mcKay",), ("élise",), ("",), (None,)], "n string")
    assert [r.g for r in df.select(greeting_name("n").alias("g")).collect()] == ["McKay", "Élise", "", ""]
    e = spark.createDataFrame([("<b>A&B</b> \"q\" 'x'",), (None,)], "s string")
    assert [r.h for r in e.select(html_escape("s").alias("h")).collect()] == [
        "&lt;b&gt;A&amp;B&lt;/b&gt; &quot;q&quot; &#x27;x&#x27;", ""]


def test_exchange_time_text_keeps_offset_and_fraction(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 5, 15, 31, 2, 123456),), (dt.datetime(2024, 3, 12, 14, 0, 0),)],
                               "t timestamp")
    got = [r.x for r in df.select(exchange_time_text("t").alias("x")).collect()]
    assert got == ["2024-03-05 10:31:02.123456-05:00", "2024-03-12 10:00:00-04:00"]


def test_thresholds_may_have_any_white_space_around_them(spark):
    df = spark.createDataFrame([("\t12.5\n",), ("\r 7 ",), ("1 2",)], "p string")
    assert [r[0] for r in df.select(parse_threshold("p")).collect()] == [12.5, 7.0, None]
