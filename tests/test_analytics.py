"""Bars, quote bars, as-of join and features on hand-built ticks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import bars, features, sliced
from tests.helpers import BAR_SCHEMA, at, quotes, trades


def test_quote_bar_values_come_from_one_quote_even_with_nulls(spark):
    # The last quote has a null size: it is reported as null, not filled from an earlier quote.
    q = quotes(spark, [(at(0, 0, 10), "X", 1, 1.0, 5.0, 2.0, 5.0),
                       (at(0, 0, 20), "X", 2, 1.5, None, 2.5, 0.0)])
    r = bars.quote_bars(q, 60).collect()[0]
    assert (r.bid, r.bidSize, r.askSize) == (1.5, None, 0.0)
    assert r.micro is None and r.qimb is None


def test_labels_are_strict_and_null_without_forward_quote(spark):
    df = spark.createDataFrame([(0.002,), (-0.002,), (0.0021,), (-0.0021,), (None,)], "fwdRet double")
    got = [r.label for r in features.with_label(df, 0.002).collect()]
    assert got == [0, 0, 1, -1, None]


def test_rolling_windows_count_existing_bars_and_ignore_nulls(spark):
    rows = [("X", dt.date(2026, 1, 1), at(0, m), r, imb) for m, r, imb in
            [(0, None, 1.0), (1, 0.1, None), (5, 0.3, 0.5), (6, None, 0.0)]]
    df = spark.createDataFrame(rows, "sym string, day date, bar timestamp, ret double, imbalance double")
    out = features.with_rolling_imbalance(features.with_rolling_volatility(df, 2), 2).orderBy("bar").collect()
    assert out[0].rvol is None and out[1].rvol == 0.0
    assert out[2].rvol == pytest.approx(0.1) and out[3].rvol == 0.0
    assert [r.imbAvg for r in out] == [1.0, 1.0, 0.5, 0.25]


def test_warmup_and_tail_trim(spark):
    rows = [("X", dt.date(2026, 1, 1), at(0, m)) for m in range(5)]
    df = spark.createDataFrame(rows, "sym string, day date, bar timestamp")
    kept = features.trim_warmup_tail(df, 2, 1).orderBy("bar").collect()
    assert [(r.position, r.n) for r in kept] == [(3, 5), (4, 5)]
    assert features.trim_warmup_tail(df, 4, 1).count() == 0


def test_future_ticks_never_change_past_features(spark):
    trows = [(at(0, i, 1), "X", i + 1, 100.0 + (i % 3), 1.0, i % 2 == 0) for i in range(30)]
    later = trows + [(at(0, 40, 0), "X", 99, 500.0, 9.0, True)]
    qb = bars.quote_bars(quotes(spark, [(at(0, 0, 0), "X", 1, 1.0, 1.0, 2.0, 1.0)]), 60)

    def table(rows):
        ft = features.feature_table(bars.trade_bars(trades(spark, rows), 60), qb, h=1, w=5, cost=0.0)
        return {r.bar: (r.ret, r.rvol, r.imbAvg) for r in ft.collect()}

    before, after = table(trows), table(later)
    for k, v in before.items():
        assert after[k] == v


def test_rebucket_at_60_seconds_keeps_stored_bars(spark, small_root):
    from tidemark.sources.store import TickStore
    s = TickStore(spark, small_root).bars_1m()
    from tidemark.operators.dedup import unique_stored_bars
    u = unique_stored_bars(s).select("sym", F.col("time").alias("bar"), "open", "high", "low", "close", "vol", "trades")
    r = bars.rebucket_bars(s, 60).select("sym", "bar", "open", "high", "low", "close", "vol", "trades")
    assert u.exceptAll(r).count() == 0 and r.exceptAll(u).count() == 0


def test_rebucketing_direct_bars_equals_direct_wider_bars(spark, small_root):
    from tidemark.schemas import with_date
    from tidemark.sources.store import TickStore
    t = TickStore(spark, small_root).trades()
    one = bars.trade_bars(t, 60).select(F.col("bar").alias("time"), "sym", "open", "high", "low", "close",
                                        "vwap", "vol", "trades", "buyVol", "sellVol", "imbalance",
                                        F.col("day").alias("date"))
    coarse = bars.rebucket_bars(spark.createDataFrame(one.rdd, with_date(BAR_SCHEMA)), 300)
    direct = bars.trade_bars(t, 300)
    a = {(r.sym, r.bar): r for r in coarse.collect()}
    b = {(r.sym, r.bar): r for r in direct.collect()}
    assert a.keys() == b.keys()
    for k in a:
        for f in ("open", "high", "low", "close", "vol", "trades", "buyVol", "sellVol"):
            assert getattr(a[k], f) == pytest.approx(getattr(b[k], f), rel=1e-12)
        assert a[k].vwap == pytest.approx(b[k].vwap, rel=1e-9)


def test_input_order_does_not_change_bars(spark, small_root):
    from tidemark.sources.store import TickStore
    t = TickStore(spark, small_root).trades()
    a = bars.trade_bars(t, 60)
    b = bars.trade_bars(t.orderBy(F.rand(3)).repartition(7), 60)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_max_before_and_numbering_match_unsliced(spark):
    import random
    rnd = random.Random(3)
    rows = [(rnd.choice("ab"), i, rnd.randrange(100), rnd.randrange(4)) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, seq long, v long, part long")
    got = {r.seq: r.m for r in sliced.max_before(df, ["k"], "seq", "v", "m", 16).collect()}
    for k, seq, v, part in rows:
        earlier = [x[2] for x in rows if x[0] == k and x[1] < seq]
        assert got[seq] == (max(earlier) if earlier else None)
    num = {r.seq: r.idx for r in sliced.number_rows(df, ["k"], ["part"], ["seq"]).collect()}
    for k in "ab":
        ordered = sorted((x for x in rows if x[0] == k), key=lambda x: (x[3], x[1]))
        assert [num[x[1]] for x in ordered] == list(range(len(ordered)))


def test_trailing_windows_across_days_and_slices(spark):
    from tidemark.plans import views
    rows = []
    for m in range(90):
        day = dt.date(2026, 1, 1 + m // 30)
        rows.append(("X", day, dt.datetime(day.year, day.month, day.day, 0, m % 30), float(m % 7), float(m)))
    df = spark.createDataFrame(rows, "sym string, day date, bar timestamp, open double, close double")
    sma = {r.bar: r.sma for r in views.close_sma(df, 5, slice_rows=8).collect()}
    flags = {r.bar: r.hollow_up for r in views.candle_direction(df, slice_rows=8).collect()}
    ordered = sorted(rows, key=lambda r: r[2])
    for i, r in enumerate(ordered):
        want = None if i < 4 else sum(x[4] for x in ordered[i - 4:i + 1]) / 5
        assert sma[r[2]] == (pytest.approx(want) if want is not None else None)
        prev = ordered[i - 1][4] if i else r[3]
        assert flags[r[2]] == (r[4] >= prev)
