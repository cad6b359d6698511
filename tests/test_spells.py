"""Spells, sharp moves, incidents and threshold odds against plain Python on made-up rows."""

import datetime as dt
import random
from tickerflow.operators import bars as B
from tickerflow.operators import moves as M
from tickerflow.operators.spells import spell_starts

START = dt.datetime(2024, 3, 12, 14)
HOUR = 3_600_000_000


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def test_spells_reach_over_any_number_of_blocks(spark):
    rng = random.Random(3)
    rows = [(key, at(rng.choice((600, 60, 5000)) * rng.randrange(40))) for key in ("a", "b", None) for _ in range(60)]
    rows += [("long", at(1800 * i)) for i in range(30)] + [("a", None)]
    want = []
    for key in {k for k, _ in rows}:
        last = start = None
        for time in sorted(t for k, t in rows if k == key and t is not None):
            start = time if last is None or time - last > dt.timedelta(minutes=30) else start
            last = time
            want.append((str(key), time, start))
    events = spark.createDataFrame(rows, "key string, time timestamp")
    for width in (HOUR, HOUR // 6, HOUR * 24 * 365):
        got = [(str(r.key), r.time, r.started_at) for r in spell_starts(events, ["key"], "time", HOUR // 2, width).collect()]
        assert sorted(got) == sorted(want)


def test_sharp_moves_equal_a_look_back_from_every_tick(spark):
    rng = random.Random(5)
    rows = [(t, 100 * (1 + rng.uniform(-0.02, 0.02)), at(rng.randrange(0, 40_000, 600))) for t in ("x", "y") for _ in range(80)]
    rows += [("x", 0.0, at(600)), ("x", 100.0, at(0)), ("x", 99.0, at(3600)), ("z", 100.0, at(0)), ("z", 50.0, at(3601))]
    want = set()
    for ticker, price, time in rows:
        near = [p for t, p, s in rows if t == ticker and p > 0 and dt.timedelta(0) <= time - s <= dt.timedelta(hours=1)]
        if price > 0 and price / max(near) - 1 <= -0.01:
            want.add((ticker, time, "fall", price / max(near) - 1))
        if price > 0 and price / min(near) - 1 >= 0.01:
            want.add((ticker, time, "rise", price / min(near) - 1))
    ticks = spark.createDataFrame(rows, "stock_ticker string, current_price double, time timestamp")
    marked = M.marked_moves(ticks, HOUR, 0.01)
    assert {(r.stock_ticker, r.time, r.direction, r.move) for r in marked.collect()} == want
    spells = M.move_spells(marked, HOUR).collect()
    assert {r.stock_ticker for r in spells} == {"x", "y"}
    for r in spells:
        inside = [w[3] for w in want if w[0] == r.stock_ticker and w[2] == r.direction and r.started_at <= w[1] <= r.ended_at]
        assert r.largest_move == max(inside, key=abs)


def test_threshold_odds_count_past_falls(spark):
    day = dt.date(2024, 1, 1)
    # Lows after each close of 100: 90, 80, none, 95; the third bar's low is not a number.
    lows = [99.0, 90.0, 80.0, float("nan"), 95.0]
    rows = [(i, "A", 100.0, low, day + dt.timedelta(days=i)) for i, low in enumerate(lows)]
    rows += [(9, "A", 1.0, 1.0, day), (10, "B", 10.0, 9.0, day), (11, "C", float("nan"), 9.0, day)]
    bars = spark.createDataFrame(rows, "id bigint, ticker string, close_price double, lowest_price double, business_day date")
    asked = [("low", "A", 79.0), ("mid", "A", 90.0), ("high", "A", 500.0), ("new", "B", 5.0), ("none", "C", 5.0)]
    requests = spark.createDataFrame(asked, "_id string, stock_ticker string, threshold double")
    closes = spark.createDataFrame([("A", 100.0), ("B", 10.0), ("C", float("nan"))], "ticker string, close_price double")
    got = {r._id: (r.trials, r.hits, r.hit_share) for r in B.threshold_odds(requests, closes, B.lows_ahead(bars, 1)).collect()}
    assert got == {"low": (3, 0, 0.0), "mid": (3, 2, 2 / 3), "high": (3, 3, 1.0), "new": (0, 0, None)}
