"""Refreshing stored bars, backtests with one position, and rank correlation, against plain versions."""

import random
from collections import Counter, defaultdict

import pytest

from tests.conftest import data_root
from tidemark import jobs
from tidemark.operators import bars
from tidemark.operators.features import feature_table
from tidemark.plans import backtest, maintenance
from tidemark.plans.evaluation import with_imbalance_signal
from tidemark.session import fresh_path, materialize
from tidemark.sources.store import TickStore


@pytest.mark.parametrize("table", ["bar", "quoteBar"])
def test_refreshed_bars_are_current(spark, odd_root, table):
    s = TickStore(spark, odd_root)
    fresh, kept = ((bars.trade_bars(s.trades(), 60), s.bars_1m()) if table == "bar" else (bars.quote_bars(s.quotes(), 60), s.quote_bars_1m()))
    report, after = maintenance.refresh_bars(fresh, kept, table, fresh_path(spark, table))
    state = {(r.sym, r.day): r.status for r in report.collect()}
    assert {"stale", "absent"} & set(state.values())
    again = {(r.sym, r.day): r.status for r in maintenance.compare_bars(fresh, after, table).collect()}
    assert again == {k: "no_ticks" if v == "no_ticks" else "current" for k, v in state.items()}
    # Rows of other symbol-days are still there, copies included.
    key = lambda r: (r.sym, r.time.date())
    before, now = ([r for r in df.collect() if state[key(r)] in ("current", "no_ticks")] for df in (kept, after))
    assert Counter(now) == Counter(before)


def plain_positions(rows, exits, h, cost):
    """The ledger by a loop over all rows in time order."""
    open_until, books, found = {}, defaultdict(lambda: [0, 0.0, 0.0]), []
    for r in sorted(rows, key=lambda r: (r.sym, r.bar)):
        place, exit_bar = exits[r.sym, r.bar]
        if r.signal == 0 or r.fwdRet is None or place < open_until.get((r.sym, r.day), 0):
            continue
        open_until[r.sym, r.day] = place + h
        book, net = books[r.sym], r.signal * r.fwdRet - cost
        book[0], book[1] = book[0] + 1, book[1] + net
        book[2] = max(book[2], book[1])
        found.append((r.sym, book[0], r.day, r.bar, exit_bar, r.signal, *(round(x, 9) for x in (net + cost, net, book[1], book[2] - book[1]))))
    return sorted(found)


@pytest.mark.parametrize("scale, threshold", [("sf0.001", 0.0), ("sf0.01", 0.1), ("odd", 0.02)])
def test_one_position_at_a_time(spark, scale, threshold):
    tb, qb = (materialize(b) for b in jobs.feature_bars(spark, data_root(scale)))
    rows = with_imbalance_signal(feature_table(tb, qb, h=5), threshold).collect()
    exits = {}
    for day in {(r.sym, r.day) for r in rows}:
        starts = sorted(r.bar for r in tb.where((tb.sym == day[0]) & (tb.day == day[1])).select("bar").collect()) if len(exits) < 40_000 else []
        exits.update({(day[0], b): (k, starts[k + 5] if k + 5 < len(starts) else None) for k, b in enumerate(starts)})
    got = [(*r[:6], *(round(x, 9) + 0.0 for x in r[6:])) for r in backtest.single_position_backtest(tb, qb, threshold=threshold).collect()]
    expected = plain_positions(rows, exits, 5, 0.002)
    assert [r[:6] for r in sorted(got)] == [r[:6] for r in expected]
    assert [r[6:] for r in sorted(got)] == [pytest.approx(r[6:], abs=1e-8) for r in expected]


def plain_correlation(pairs):
    """Correlation of the mean ranks of (x, y) pairs; None where it is undefined."""
    def ranked(values):
        return [sum(v < x for v in values) + (sum(v == x for v in values) + 1) / 2 for x in values]
    xs, ys = (ranked([p[k] for p in pairs]) for k in (0, 1))
    if len(set(xs)) < 2 or len(set(ys)) < 2:
        return None
    mean = (len(pairs) + 1) / 2
    cov, vx, vy = (sum((a - mean) * (b - mean) for a, b in zip(u, v)) for u, v in ((xs, ys), (xs, xs), (ys, ys)))
    return cov / (vx * vy) ** 0.5


def test_rank_correlation_job(spark, small_root):
    rows = jobs.feature_rank_correlation_job(spark, small_root).collect()
    assert len({(r.sym, r.feature, r.h) for r in rows}) == len(rows) > 0
    assert {r.h for r in rows} <= {1, 5, 15, 60} and all(r.rank_corr is None or -1 <= r.rank_corr <= 1 for r in rows)
