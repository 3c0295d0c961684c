import datetime as dt

import pytest

from tidemark import jobs
from tidemark.operators import bars
from tidemark.schemas import TRADE
from tidemark.sql import reference_sql
from tests.oracle import assert_matches_sql

UTC = dt.timezone.utc


def ts(h, m, s, ms=0, day=13):
    return dt.datetime(2026, 8, day, h, m, s, ms * 1000, tzinfo=UTC)


def make_trades(spark, rows):
    return spark.createDataFrame(rows, TRADE)


def test_trade_bars_order_ties_and_copies(spark):
    # Equal times resolve by tradeID; a repeated id counts once, the earlier copy wins.
    t = make_trades(spark, [
        (ts(0, 0, 1), "X", "v", 11, 5.0, 1.0, None, False),
        (ts(0, 0, 1), "X", "v", 10, 4.0, 1.0, ts(0, 0, 1), False),
        (ts(0, 0, 2), "X", "v", 12, 6.0, 1.0, ts(0, 0, 2), True),
        (ts(0, 0, 3), "X", "v", 12, 9.0, 1.0, ts(0, 0, 3), True),
        (ts(0, 0, 9), "X", "v", 13, 0.5, 0.0, ts(0, 0, 9), True),
    ])
    r = bars.trade_bars(t, 60).collect()[0]
    assert (r.open, r.close, r.high, r.trades, r.vol) == (4.0, 0.5, 6.0, 4, 3.0)


def test_zero_volume_gives_null_vwap(spark):
    t = make_trades(spark, [(ts(0, 0, 1), "X", "v", 1, 5.0, 0.0, None, False)])
    r = bars.trade_bars(t, 60).collect()[0]
    assert r.vwap is None and r.imbalance is None


def test_buckets_align_to_2000_and_split_days(spark):
    # 7-minute buckets are counted from 2000-01-01, not from 1970 or midnight.
    t = make_trades(spark, [
        (ts(23, 58, 0, day=13), "X", "v", 1, 1.0, 1.0, None, False),
        (ts(0, 1, 0, day=14), "X", "v", 2, 2.0, 1.0, None, False),
    ])
    rows = bars.trade_bars(t, 420).orderBy("day").collect()
    assert len(rows) == 2
    assert rows[0].bar == rows[1].bar  # same bucket, two days
    us = int(rows[0].bar.timestamp() * 1e6)
    assert (us - 946684800000000) % 420_000_000 == 0
    assert rows[1].day == dt.date(2026, 8, 14)


def test_width_must_be_number(spark):
    t = make_trades(spark, [])
    with pytest.raises(TypeError):
        bars.trade_bars(t, True)
    with pytest.raises(ValueError):
        bars.trade_bars(t, 0)


@pytest.mark.parametrize("root_fixture", ["small_root", "odd_root"])
def test_trade_bars_match_sql(spark, request, root_fixture):
    root = request.getfixturevalue(root_fixture)
    n = assert_matches_sql(jobs.trade_bars_job(spark, root), root, reference_sql("trade_bars"),
                           key=["sym", "day", "bar"])
    assert n > 0


def test_trade_bars_plan_keeps_hash_aggregation(spark, small_root):
    plan = jobs.trade_bars_job(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert "partial_min_by" in plan and "HashAggregate" in plan
