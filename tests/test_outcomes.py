"""Barrier labels and trading costs on small cases made up for the tests."""

import datetime as dt
import math

import pytest

from tidemark.operators import outcomes

DAY = dt.datetime(2026, 3, 2, 23, 50, tzinfo=dt.timezone.utc)
TRADE = "sym string, tradeID long, time timestamp, price double, qty double, buyerMaker boolean"
QUOTE = "sym string, updateID long, time timestamp, bid double, bidSize double, ask double, askSize double"


def at(seconds):
    return DAY + dt.timedelta(seconds=seconds)


def labels_of(spark, ticks, **parameters):
    rows = [("A", i, at(s), float(p), 1.0, False) for i, (s, p) in enumerate(ticks)]
    found = outcomes.barrier_labels(spark.createDataFrame(rows, TRADE), **parameters)
    return {int((r.bar.astimezone(dt.timezone.utc) - DAY).total_seconds()): r for r in found.collect()}


def test_first_barrier_wins_within_one_minute(spark):
    # The minute ahead holds both a fall and a rise; trades of one instant go by id, across midnight too.
    got = labels_of(spark, [(0, 100), (900, 100.1), (901, 98), (901, 103), (902, 97)], barrier=0.01)
    assert (got[0].label, got[0].ret) == (-1, pytest.approx(math.log(0.98)))
    assert got[0].exit_time.astimezone(dt.timezone.utc) == at(901)


def test_limit_and_unknown_outcomes(spark):
    ticks = [(0, 100), (60, 100.5), (179, 100.2), (180, 150), (400, float("nan")), (600, -1)]
    got = labels_of(spark, ticks, barrier=0.01, limit_minutes=2)
    assert (got[0].label, got[0].ret) == (0, pytest.approx(math.log(1.002)))    # the trade at the limit itself doesn't count
    assert (got[60].label, got[120].label) == (1, 1)
    assert (got[180].label, got[180].exit_time, got[180].ret) == (0, None, 0)    # nothing traded before the limit, but after it
    assert got[360].label is None and got[600].label is None                     # no usable close
    assert all(r.label is None for r in labels_of(spark, ticks[:2], barrier=0.01).values())


def test_no_trades(spark):
    assert labels_of(spark, []) == {}


def test_costs_of_one_trade(spark):
    trades = spark.createDataFrame([("A", 1, at(10), 101.0, 2.0, False), ("A", 2, at(11), 1.0, 0.0, True), ("B", 1, at(0), 5.0, 1.0, True)], TRADE)
    quotes = spark.createDataFrame([("A", 1, at(10), 99.0, 1.0, 101.0, 1.0), ("A", 2, at(70), 101.0, 1.0, 103.0, 1.0),
                                    ("A", 3, at(72), 1.0, 1.0, 2.0, 1.0)], QUOTE)
    a, b = sorted(outcomes.trade_cost_report(trades, quotes).collect(), key=lambda r: r.sym)
    assert (a.trades, a.matched) == (2, 2)
    assert [a.quoted_spread, a.effective_spread, a.realized_spread, a.price_impact] == pytest.approx([0.02, 0.02, -0.02, 0.04])
    assert (b.trades, b.matched, b.quoted_spread) == (1, 0, None)


def test_minutes_look_ahead_across_slices(spark):
    # Minutes made up for the test: around midnight, one without a real price, and one out of reach.
    start = dt.datetime(2026, 7, 15, 23, 58)
    rows = [("AB", start + dt.timedelta(minutes=m), None if m == 2 else float(m), 0.0, start, 1.0) for m in (0, 1, 2, 3, 9)]
    found = outcomes.minutes_ahead(spark.createDataFrame(rows, "sym string, bar timestamp, high double, low double, last_time timestamp, last_price double"), 3)
    got = {(r.bar - start).seconds // 60: [m.high for m in r.ahead] for r in found.collect()}
    assert got == {0: [1.0, 3.0], 1: [3.0], 2: [3.0], 3: [], 9: []}
