"""Bars, folds and metrics against plain Python versions on random rows."""

import datetime as dt
import math
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import at, quotes, trades
from tests.test_evaluation import matrix
from tidemark.operators import bars
from tidemark.operators.features import FEATURE_COLUMNS
from tidemark.plans import evaluation, maintenance, research
from tidemark.sources.store import TickStore

SYMBOLS = ("AB", "CD", "EF")


def random_trades(rng, n=300):
    return [(at(rng.randrange(2), rng.randrange(4), rng.randrange(60), rng.randrange(3)), rng.choice(SYMBOLS), i,
             rng.randrange(90, 110) / 4, float(rng.randrange(4)), rng.random() < 0.4) for i in range(n)]


def random_quotes(rng, n=200):
    return [(at(rng.randrange(2), rng.randrange(4), rng.randrange(60)), rng.choice(SYMBOLS[:2]), i, rng.randrange(50, 60) / 8,
             float(rng.randrange(1, 5)), rng.randrange(60, 70) / 8, float(rng.randrange(1, 5))) for i in range(n)]


def by_minute(rows, minutes=1):
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r[0], r[2])):
        start = r[0].replace(minute=r[0].minute // minutes * minutes, second=0, microsecond=0, tzinfo=None)
        found[r[1], start].append(r)
    return found


def close(a, b):
    return a is b is None or a == pytest.approx(b)


@pytest.mark.parametrize("minutes", [1, 2])
def test_trade_and_quote_bars(spark, minutes):
    rng = random.Random(minutes)
    rows, quoted = random_trades(rng), random_quotes(rng)
    got = {(r.sym, r.bar): r for r in bars.trade_bars(trades(spark, rows), 60 * minutes).collect()}
    expected = by_minute(rows, minutes)
    assert set(got) == set(expected)
    for key, own in expected.items():
        prices, sold = [r[3] for r in own], sum(r[4] for r in own if r[5])
        vol = sum(r[4] for r in own)
        bar = got[key]
        assert (bar.open, bar.high, bar.low, bar.close, bar.trades) == (prices[0], max(prices), min(prices), prices[-1], len(own))
        assert (bar.vol, bar.buyVol, bar.sellVol) == (vol, vol - sold, sold)
        assert close(bar.vwap, sum(r[3] * r[4] for r in own) / vol if vol else None)
        assert close(bar.imbalance, (vol - 2 * sold) / vol if vol else None)
    expected = by_minute(quoted, minutes)
    got = {(r.sym, r.bar): r for r in bars.quote_bars(quotes(spark, quoted), 60 * minutes).collect()}
    assert set(got) == set(expected)
    for key, own in expected.items():
        _, _, _, bid, bid_size, ask, ask_size = own[-1]
        bar = got[key]
        assert (bar.bid, bar.ask, bar.bidSize, bar.askSize) == (bid, ask, bid_size, ask_size)
        assert close(bar.micro, (bid * ask_size + ask * bid_size) / (bid_size + ask_size))
        assert close(bar.qimb, (bid_size - ask_size) / (bid_size + ask_size))


@pytest.mark.parametrize("n, folds, horizon, embargo, least", [(23, 3, 2, 1, 1), (17, 5, 1, 0, 4), (4, 4, 1, 0, 1), (61, 6, 0, 3, 12)])
def test_folds_cover_what_their_definition_says(spark, n, folds, horizon, embargo, least):
    size, expected = n // (folds + 1), set()
    for k in range(1, folds + 1) if size else ():
        trained = max(0, k * size - horizon - embargo)
        if trained >= least:
            expected |= {(k, i, "train") for i in range(trained)}
            expected |= {(k, i, "test") for i in range(k * size, n if k == folds else (k + 1) * size)}
    got = evaluation.walk_forward_splits(matrix(spark, [0] * n), folds, horizon, embargo, least)
    assert {(r.fold, r.idx, r.role) for r in got.collect()} == expected


@pytest.mark.parametrize("wrong", [{"n_splits": 0}, {"horizon": -2}, {"embargo": -1}])
def test_impossible_folds_are_refused(spark, wrong):
    with pytest.raises(ValueError):
        evaluation.walk_forward_splits(matrix(spark, [0] * 9), **({"n_splits": 2, "horizon": 1, "embargo": 0} | wrong))


def test_metrics(spark):
    rng = random.Random(12)
    rows = [(s, rng.choice([-1, 0, 1]), rng.choice([-1, 0, 1]), rng.uniform(-0.01, 0.01)) for s in SYMBOLS for _ in range(37)]
    rows += [("one class", 1, rng.choice([0, 1]), 0.0) for _ in range(9)] + [("no trade", 0, 0, 0.5)] * 3
    frame = spark.createDataFrame(rows, "sym string, label int, signal int, fwdRet double")
    right = {r.sym: r for r in evaluation.classification_metrics(frame).collect()}
    money = {r.sym: r for r in evaluation.strategy_metrics(frame, cost=0.003).collect()}
    for sym in {r[0] for r in rows}:
        own = [r[1:] for r in rows if r[0] == sym]
        assert close(right[sym].accuracy, sum(t == p for t, p, _ in own) / len(own))
        shares = [statistics.mean(p == c for t, p, _ in own if t == c) for c in {t for t, _, _ in own}]
        assert close(right[sym].balanced_accuracy, statistics.mean(shares))
        net = [p * ret - 0.003 if p else 0.0 for _, p, ret in own]
        held = [x for x, (_, p, _) in zip(net, own) if p]
        spread = statistics.pstdev(net)
        assert money[sym].n_trades == len(held) and math.isclose(money[sym].total_net_return, sum(net), abs_tol=1e-12)
        assert close(money[sym].hit_rate, sum(x > 0 for x in held) / len(held) if held else None)
        assert close(money[sym].sharpe_per_bar, statistics.mean(net) / spread if spread else None)


def test_nearest_mean_is_fitted_for_each_fold(spark):
    labels = [(-1, 0, 1)[i % 3] for i in range(60)]
    folds = evaluation.fold_frame(matrix(spark, labels, imb=[0.4 * x for x in labels]), 4, 1, 0, 1)
    found = evaluation.fold_predictions(folds, evaluation.NearestMean).collect()
    assert len(found) == 48 and all(r.pred == r.label for r in found)


def test_range_reads_ignore_the_day_a_row_was_filed(spark, odd_root):
    trades_of = TickStore(spark, odd_root).trades()
    days = [r.day for r in trades_of.selectExpr("date(time) as day").distinct().collect()]
    counts = {day: research.in_days(trades_of, day, day).count() for day in days}
    assert sum(counts.values()) == trades_of.where("time is not null").count()
    last = max(d for d in days if d)
    assert counts[last] == trades_of.where(f"date(time) = '{last}'").count()
    assert research.with_copies(trades_of, "tradeID", last, last).count() >= counts[last]
    assert research.in_days(trades_of, last + dt.timedelta(days=9), None).count() == 0


def test_range_load_lists_days_without_rows_and_keeps_all_columns(spark, small_root, caplog):
    store = TickStore(spark, small_root)
    days = [r.day for r in research.feature_rows(store).select("day").distinct().orderBy("day").collect()]
    empty = days[-1] + dt.timedelta(days=3)
    rows = research.multi_day_load(store, days[-1], empty)
    assert rows.columns == FEATURE_COLUMNS and {r.day for r in rows.select("day").collect()} == {days[-1]}
    assert str(empty) in caplog.text and str(days[-1]) not in caplog.text


def test_merge_keeps_one_of_two_copies_filed_on_different_days(spark):
    first, second = dt.date(2026, 8, 13), dt.date(2026, 8, 14)
    stored = trades(spark, [(at(1, day=second), "A", 7, 10.0, 1.0, True), (at(1, day=second), "A", 7, 9.0, 1.0, True)])
    stored = stored.withColumn("date", F.when(F.col("price") == 10, F.lit(first)).otherwise(F.lit(second)))
    new = trades(spark, [(at(2, day=day), "A", i, 11.0, 1.0, False) for i, day in ((5, first), (7, second))])
    kept = maintenance.merge_trades(stored, new).select("date", "tradeID", "price").collect()
    assert sorted(map(tuple, kept)) == [(first, 5, 11.0), (second, 7, 9.0)]
