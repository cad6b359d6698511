"""Operators on a small hand-made market: ticks, closes, requests and articles."""

import datetime as dt

from pyspark.sql import functions as F

from tickerflow.operators import alerts as AL
from tickerflow.operators import bars as B
from tickerflow.operators import news as N
from tickerflow.operators import quotes as Q
from tickerflow.operators import subscriptions as S
from tickerflow.operators import ticks as K
from tickerflow.schemas import MAIL_DELIVERIES

BASE = dt.datetime(2023, 3, 28, 13, 30, 0)
TICKS = [(1, "AAA", 101.0), (2, "AAA", 101.004), (3, "AAA", 100.0), (4, "AAA", 99.5), (5, "AAA", 101.0),
         (6, "BBB", 49.0), (7, "CCC", 10.0), (8, "DDD", 5.0)]
SUBS = [("u1", "ann", "Lee", "ann@example.com", "AAA", "100", "on", 1, None),
        ("u2", "ann", "Lee", "ann@example.com", "AAA", "90", "on", 1, None),
        ("u3", "mcKay", "Ode", "mk@example.com", "BBB", "50", "on", 1, None),
        ("u4", "cy", "Ode", "cy@example.com", "AAA", "200", "on", 0, None),
        ("u5", "di", "Ode", "di@example.com", "AAA", "abc", None, 1, None),
        ("u6", "ed", "Ode", "ed@example.com", "ZZZ", "10", "on", 1, None)]
SUB_SCHEMA = ("_id string, first_name string, last_name string, email_address string, stock_ticker string, "
              "price string, news string, is_active int, registered_at timestamp")
BAR_SCHEMA = ("id bigint, ticker string, volume double, volume_weighted double, open_price double, close_price double, "
              "highest_price double, lowest_price double, business_day date, transactions_number bigint")


def ticks(spark, rows=TICKS):
    return spark.createDataFrame(
        [(s, t, p, BASE + dt.timedelta(seconds=s), None) for s, t, p in rows],
        "seq bigint, stock_ticker string, current_price double, time timestamp, size bigint")


def subs(spark, rows=SUBS):
    return spark.createDataFrame(rows, SUB_SCHEMA)


def closes(spark):
    rows = [(1, "AAA", 95.0, dt.date(2023, 3, 24)), (2, "AAA", 100.0, dt.date(2023, 3, 27)),
            (3, "BBB", 50.0, dt.date(2023, 3, 27))]
    return spark.createDataFrame([(i, t, None, None, c, c, c, c, d, None) for i, t, c, d in rows], BAR_SCHEMA)


def test_price_changes_keep_first_and_changed(spark):
    assert sorted(r.seq for r in K.price_changes(ticks(spark)).collect()) == [1, 3, 4, 5, 6, 7, 8]


def test_price_changes_a_b_a_and_idempotent(spark):
    t = ticks(spark, [(1, "X", 1.0), (2, "X", 2.0), (3, "X", 1.0), (4, "X", 1.001), (5, "x", 1.0)])
    once = K.price_changes(t)
    assert sorted(r.seq for r in once.collect()) == [1, 2, 3, 5]
    again = K.price_changes(once.withColumn("size", F.lit(None).cast("bigint")))
    assert sorted(r.seq for r in again.collect()) == [1, 2, 3, 5]


def test_price_changes_across_hour_blocks(spark):
    rows = [(1, "X", 1.0), (2, "X", 1.0), (3, "X", 2.0)]
    t = spark.createDataFrame([(s, tk, p, BASE + dt.timedelta(hours=s), None) for s, tk, p in rows],
                              "seq bigint, stock_ticker string, current_price double, time timestamp, size bigint")
    assert sorted(r.seq for r in K.price_changes(t).collect()) == [1, 3]


def test_quote_board_changes_and_nulls(spark):
    board = Q.quote_board(K.latest_prices(ticks(spark)), Q.last_closes(closes(spark))).collect()
    assert [(r.stock_ticker, r.price_change) for r in board] == [
        ("AAA", 1.0), ("BBB", -2.0), ("CCC", None), ("DDD", None)]
    display = Q.board_display(Q.quote_board(K.latest_prices(ticks(spark)), Q.last_closes(closes(spark)))).collect()
    assert [(r.price_text, r.change_text, r.colour) for r in display] == [
        ("101.00", "1.00%", "green"), ("49.00", "-2.00%", "red"), ("10.00", None, None), ("5.00", None, None)]


def test_latest_price_ties_go_to_higher_seq(spark):
    t = spark.createDataFrame([(1, "X", 1.0, BASE, None), (2, "X", 2.0, BASE, None)],
                              "seq bigint, stock_ticker string, current_price double, time timestamp, size bigint")
    assert K.latest_prices(t).first().current_price == 2.0
    assert K.last_tick(t, "X").first().seq == 2
    assert K.last_tick(t, "Y").count() == 0


def test_first_alerts_fire_once_on_earliest_tick(spark):
    fired = AL.first_alerts(ticks(spark), AL.alertable(subs(spark))).collect()
    assert sorted((r._id, r.seq) for r in fired) == [("u1", 3), ("u3", 6)]
    pairs = AL.alert_pairs(ticks(spark), AL.alertable(subs(spark))).collect()
    assert sorted((r._id, r.seq) for r in pairs) == [("u1", 3), ("u1", 4), ("u3", 6)]


def test_first_alert_respects_registration_time(spark):
    s = subs(spark, [("u1", "ann", "Lee", "a@x", "AAA", "100", "on", 1, BASE + dt.timedelta(seconds=3.5))])
    fired = AL.first_alerts(ticks(spark), AL.alertable(s)).collect()
    assert [(r._id, r.seq) for r in fired] == [("u1", 4)]


def test_first_alerts_equal_brute_force_on_many_blocks(spark):
    import random
    rnd = random.Random(7)
    rows, price = [], 100.0
    for seq in range(1, 600):
        price += rnd.choice([-1.0, -0.5, 0.0, 0.5, 1.0])
        rows.append((seq, rnd.choice(["A", "B"]), price, BASE + dt.timedelta(minutes=seq * 7)))
    t = spark.createDataFrame([(*r, None) for r in rows],
                              "seq bigint, stock_ticker string, current_price double, time timestamp, size bigint")
    reqs = []
    for i in range(80):
        reg = None if i % 3 == 0 else BASE + dt.timedelta(minutes=rnd.randint(0, 4000))
        reqs.append((f"r{i}", "n", "l", "e", rnd.choice(["A", "B", "C"]), str(rnd.randint(80, 110)), None, 1, reg))
    requests = AL.alertable(subs(spark, reqs))
    got = {r._id: r.seq for r in AL.first_alerts(t, requests).collect()}
    expected = {}
    for rid, _, _, _, tk, thr, _, _, reg in reqs:
        hits = [r for r in rows if r[1] == tk and r[2] <= float(thr) and (reg is None or r[3] >= reg)]
        if hits:
            expected[rid] = min(hits, key=lambda r: (r[3], r[0]))[0]
    assert got == expected


def test_deactivation_and_status(spark):
    s = subs(spark)
    fired = AL.first_alerts(ticks(spark), AL.alertable(s))
    after = {r._id: r.is_active for r in AL.deactivate(s, fired).collect()}
    assert after == {"u1": 0, "u2": 1, "u3": 0, "u4": 0, "u5": 1, "u6": 1}
    status = {r._id: r.status for r in AL.status(s, fired).collect()}
    assert status == {"u1": "fired", "u2": "pending", "u3": "fired", "u4": "inactive", "u5": "invalid",
                      "u6": "pending"}
    news_after = N.news_subscribers(AL.deactivate(s, fired)).collect()
    assert sorted((r.first_name, r.stock_ticker) for r in news_after) == [("ann", "AAA"), ("ed", "ZZZ")]


def test_alert_message_quotes_threshold(spark):
    fired = AL.first_alerts(ticks(spark), AL.alertable(subs(spark)))
    msg = {r._id: r for r in AL.alert_messages(fired).collect()}
    assert msg["u3"].greeting_name == "McKay" and msg["u3"].threshold_text == "50.00"
    assert "50.00" in msg["u3"].body and "49.00" not in msg["u3"].body and "BBB" in msg["u3"].subject
    again = {r._id: r.message_id for r in AL.alert_messages(fired).collect()}
    assert again == {k: v.message_id for k, v in msg.items()}


def test_market_hours_boundaries(spark):
    # 09:29:59, 09:30:00, 15:59:59, 16:00:00 New York on a January and a July weekday.
    times = []
    for day, offset in ((dt.date(2024, 1, 10), 5), (dt.date(2024, 7, 10), 4)):
        for h, m, s in ((9, 29, 59), (9, 30, 0), (15, 59, 59), (16, 0, 0)):
            times.append(dt.datetime.combine(day, dt.time(h, m, s)) + dt.timedelta(hours=offset))
    t = spark.createDataFrame([(i, "X", 1.0, ts, None) for i, ts in enumerate(times)],
                              "seq bigint, stock_ticker string, current_price double, time timestamp, size bigint")
    assert sorted(r.seq for r in K.market_hours(t).collect()) == [1, 2, 5, 6]


def test_late_ticks_and_in_order_changes(spark):
    rows = [(1, "X", 1.0, 10), (2, "X", 2.0, 20), (3, "X", 3.0, 15), (4, "X", 2.0, 20), (5, "X", 4.0, 30)]
    t = spark.createDataFrame([(s, tk, p, BASE + dt.timedelta(seconds=sec), BASE, None) for s, tk, p, sec in rows],
                              "seq bigint, stock_ticker string, current_price double, time timestamp, "
                              "ingested_at timestamp, size bigint")
    late = K.late_ticks(t, block_rows=2).collect()
    assert [(r.seq, r.lateness_seconds) for r in late] == [(3, 5.0)]
    assert sorted(r.seq for r in K.in_order_changes(t, block_rows=2).collect()) == [1, 2, 5]


def test_new_bars_first_copy_wins_and_stored_never_updated(spark):
    day = dt.date(2023, 3, 28)
    incoming = spark.createDataFrame(
        [(1, 0, BASE, "AAA", day, 10.0), (2, 0, BASE + dt.timedelta(hours=1), "AAA", day, 11.0),
         (1, 1, BASE, "BBB", dt.date(2023, 3, 27), 5.0)],
        "request_id bigint, pos int, fetched_at timestamp, ticker string, business_day date, close_price double")
    for c in ("volume", "volume_weighted", "open_price", "highest_price", "lowest_price"):
        incoming = incoming.withColumn(c, F.lit(None).cast("double"))
    incoming = incoming.withColumn("transactions_number", F.lit(None).cast("bigint"))
    ranked = B.rank_bars(incoming, closes(spark))
    assert [(r.ticker, r.close_price, r.request_id) for r in B.new_bars(ranked).collect()] == [("AAA", 10.0, 1)]
    dups = sorted((r.request_id, r.pos, r.reason) for r in B.duplicate_bars(ranked).collect())
    assert dups == [(1, 1, "stored"), (2, 0, "repeat")]


def test_news_load_and_digest(spark):
    run = "2023-03-28"
    arts = spark.createDataFrame(
        [(1, 0, BASE, run, "AAA", "2023-03-28T10:00:00Z", "Merger", "Wire", None, "https://x/m"),
         (1, 1, BASE, run, "AAA", "2023-03-28T09:00:00Z", "<b>A&B</b>", "Wire", "Kim", "https://x/r"),
         (1, 2, BASE, run, "AAA", "2023-03-28T09:00:00Z", "<b>A&B</b>", "Wire", "Kim", "https://x/r"),
         (2, 0, BASE, run, "BBB", "2023-03-28T10:00:00Z", "Merger", "Wire", None, "https://x/m")],
        "request_id bigint, pos int, fetched_at timestamp, date string, ticker string, published_at string, "
        "title string, publisher string, author string, article string")
    empty = spark.createDataFrame([], "title string, published_at string")
    ranked = N.rank_articles(arts, empty)
    new = N.new_articles(ranked).collect()
    assert sorted((r.ticker, r.title) for r in new) == [("AAA", "<b>A&B</b>"), ("AAA", "Merger")]
    stored = N.new_articles(ranked).withColumn("_id", N.article_id())
    digests = N.news_digests(N.news_subscribers(subs(spark)), stored, run).collect()
    assert [(d.first_name, d.stock_ticker, d.article_count) for d in digests] == [("ann", "AAA", 2)]
    assert [a.title for a in digests[0].articles] == ["<b>A&B</b>", "Merger"]
    assert digests[0].articles[0].published_time == "09:00:00Z"
    msg = N.digest_messages(N.news_subscribers(subs(spark)), stored, run).first()
    assert "&lt;b&gt;A&amp;B&lt;/b&gt;" in msg.body and "<td></td>" in msg.body and msg.greeting_name == "Ann"


def test_registration_validation_and_intake(spark):
    def f(*kv):
        return [{"name": k, "value": v} for k, v in kv]

    full = [("first_name", "ann"), ("last_name", "Lee"), ("email_address", "a@x"), ("stock_ticker", "AAA"),
            ("price", "10")]
    forms = [("s1", BASE, f(*full)), ("s2", BASE, f(("first_name", "ann"))),
             ("s3", BASE, f(*full, ("news", "on"), ("is_active", "0"))),
             ("s4", BASE, f(("first_name", "x"), *full[1:4], ("price", ""))),
             ("s5", BASE, f(("first_name", " "), ("first_name", "bob"), *full[1:]))]
    df = spark.createDataFrame(forms, "submission_id string, submitted_at timestamp, "
                                      "fields array<struct<name:string,value:string>>")
    checks = {r.submission_id: (r.valid, r.missing, r.field_count) for r in S.validate_forms(df).collect()}
    assert checks["s1"] == (True, [], 5) and checks["s2"][0] is False and checks["s3"] == (True, [], 7)
    assert checks["s4"] == (False, ["price"], 5) and checks["s5"] == (True, [], 5)
    stored = {r.submission_id: r for r in S.forms_to_requests(df).collect()}
    assert set(stored) == {"s1", "s3", "s5"}
    assert stored["s3"].is_active == 1 and stored["s3"].news == "on" and stored["s1"].news is None
    assert stored["s5"].first_name == " " and len(stored["s1"]._id) == 24


def test_duplicate_subscriptions_keep_earliest(spark):
    rows = [("b", "ann", "Lee", "a@x", "AAA", "10", None, 1, BASE + dt.timedelta(seconds=5)),
            ("a", "ann", "Lee", "a@x", "AAA", "10", None, 1, None),
            ("c", "ann", "Lee", "a@x", "AAA", "10", None, 1, BASE),
            ("d", "ann", "Lee", "A@x", "AAA", "10", None, 1, BASE)]
    d = S.duplicates(subs(spark, rows)).collect()
    assert [(r.copies, r.ids, r.keep_id) for r in d] == [(3, ["a", "b", "c"], "c")]


def test_drawdown_and_trends(spark):
    rows = [(i + 1, "X", float(c), dt.date(2024, 1, 1) + dt.timedelta(days=i)) for i, c in enumerate([10, 12, 9, 11, 6, 13])]
    bars = spark.createDataFrame([(i, t, 1.0, None, c, c, c, c, d, None) for i, t, c, d in rows], BAR_SCHEMA)
    dd = B.max_drawdown(bars).first()
    assert dd.max_drawdown == 0.5 and dd.peak_day == dt.date(2024, 1, 2) and dd.trough_day == dt.date(2024, 1, 5)
    tr = B.daily_trends(bars, n=2).orderBy("business_day").collect()
    assert tr[0].daily_return is None and tr[1].daily_return == 12 / 10 - 1 and tr[1].mean_close == 11.0
    assert tr[1].return_stddev is None and tr[2].return_stddev is not None


def test_return_correlations_equal_numpy_over_common_days(spark):
    import numpy as np
    start = dt.date(2024, 1, 1)
    rng = np.random.default_rng(5)
    closes = {t: np.exp(rng.normal(0, 0.02, 30).cumsum()) * 50 for t in ("A", "B", "b")} | {"FLAT": np.full(30, 7.0)}
    rows = [(i, t, float(c), start + dt.timedelta(d)) for i, (t, d, c) in enumerate(
        (t, d, c) for t, cs in closes.items() for d, c in enumerate(cs))]
    bars = spark.createDataFrame(rows, "id bigint, ticker string, close_price double, business_day date")
    got = {(r.ticker_a, r.ticker_b): (r.days, r.correlation) for r in B.return_correlations(bars).collect()}
    returns = {t: c[1:] / c[:-1] - 1 for t, c in closes.items()}
    assert set(got) == {("A", "B"), ("A", "b"), ("B", "b"), ("A", "FLAT"), ("B", "FLAT"), ("FLAT", "b")}
    for (a, b), (days, value) in got.items():
        assert days == 29
        if "FLAT" in (a, b):
            assert value is None
        else:
            assert abs(value - np.corrcoef(returns[a], returns[b])[0, 1]) < 1e-9


def test_digest_lag_counts_each_article_once_per_recipient(spark):
    def at(hour):
        return dt.datetime(2024, 3, 5, hour, tzinfo=dt.timezone.utc)
    # Invented deliveries: the second one repeats article a and brings b and an unknown one; the third one failed.
    mails = spark.createDataFrame(
        [(1, at(12), "digest", "x", "T", None, "2024-03-05", ["a"], "sent"),
         (2, at(14), "digest", "x", "T", None, "2024-03-05", ["a", "b", "gone"], "sent"),
         (3, at(11), "digest", "y", "T", None, "2024-03-05", ["a"], "failed")], MAIL_DELIVERIES)
    stored = spark.createDataFrame([("a", "2024-03-05T10:00:00Z"), ("b", "2024-03-05T15:00:00Z")],
                                   "_id string, published_at string")
    assert [tuple(r) for r in N.delivery_lag(mails, stored).collect()] == [
        ("2024-03-05", "T", 1, 2, -3600.0, 1800.0, 7200.0)]
