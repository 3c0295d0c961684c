"""Id floors, duplicate rules, gaps, bridging, reconciliation and the store jobs."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tidemark.plans import maintenance
from tests.helpers import at, trades


def ticks(spark, rows):
    """rows: (kind, sym, id, seq)"""
    return spark.createDataFrame([(k, s, i, q, at(0, 0, q % 60)) for k, s, i, q in rows],
                                 "kind string, sym string, id long, seq long, time timestamp")


def high_water(spark, rows):
    return spark.createDataFrame(rows, "sym string, max_trade_id long, max_update_id long")


def micros(t):
    return int(t.timestamp()) * 1_000_000 + t.microsecond


def test_store_write_merges_idempotently(spark):
    d1, d2 = dt.date(2026, 8, 13), dt.date(2026, 8, 14)
    stored = trades(spark, [(at(0, 0, 1), "X", 1, 1.0, 1.0, False), (at(0, 0, 1), "X", 1, 1.0, 1.0, False),
                            (at(0, 0, 2, day=d2), "X", 5, 1.0, 1.0, False)]).withColumn("date", F.to_date("time"))
    new = trades(spark, [(at(0, 0, 3, day=d2), "X", 5, 9.0, 1.0, False), (at(0, 0, 4, day=d2), "X", 6, 2.0, 1.0, True)])
    once = maintenance.merge_trades(stored, new)
    twice = maintenance.merge_trades(once, new)
    rows = sorted((r.date, r.tradeID, r.price) for r in once.collect())
    assert rows == [(d1, 1, 1.0), (d1, 1, 1.0), (d2, 5, 1.0), (d2, 6, 2.0)]
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert maintenance.merge_trades(stored, new.where("false")).exceptAll(stored.select(*once.columns)).count() == 0
    written = maintenance.store_write(spark, stored, new)
    assert sorted((r.date, r.tradeID) for r in written.collect()) == [(d, i) for d, i, _ in rows]


def test_materialize_day_hand_case(spark):
    ms = 1_700_000_000_000
    t0 = dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc)
    t1 = t0 + dt.timedelta(milliseconds=100)
    tr = trades(spark, [(t0, "BTC", 1, 42000.0, 0.5, False), (t1, "BTC", 2, 42001.0, 0.25, True)])
    from tests.helpers import quotes
    qu = quotes(spark, [(t0, "BTC", 1, 99.9, 1.0, 100.1, 2.0), (t1, "BTC", 2, 100.0, 2.0, 100.2, 3.0)])
    report = {(r.day, r.table_name): r.rows for r in maintenance.materialize_day(spark, tr, qu).collect()}
    day = dt.date(2023, 11, 14)
    assert report == {(day, "trade"): 2, (day, "quote"): 2, (day, "bar"): 1, (day, "quoteBar"): 1}


def test_materialize_day_reruns_only_its_days(spark, tmp_dir, monkeypatch):
    """Bars come from the saved ticks, without those that an earlier run saved for other days."""
    from tests.helpers import quotes
    d1, d2 = dt.date(2026, 8, 13), dt.date(2026, 8, 14)
    no_quotes = quotes(spark, [])
    first = trades(spark, [(at(0, 0, 1, day=d1), "X", 1, 1.0, 1.0, False), (at(0, 5, 1, day=d1), "X", 2, 3.0, 1.0, False)])
    second = trades(spark, [(at(0, 0, 9, day=d2), "X", 5, 7.0, 2.0, True), (at(0, 0, 8, day=d2), "X", 5, 6.0, 2.0, True),
                            (at(0, 0, 8, day=d2), "X", 6, 8.0, 1.0, False)])
    read, build = [], maintenance.bar_ops.trade_bars

    def seen(ticks, *args, **options):
        plan = ticks._jdf.queryExecution().optimizedPlan().toString()
        read.append(({r.date for r in ticks.select("date").distinct().collect()}, "min(struct" in plan))
        return build(ticks, *args, **options)
    monkeypatch.setattr(maintenance.bar_ops, "trade_bars", seen)
    for ticks, days in [(first, None), (second, None), (second, [d2])]:
        report = maintenance.materialize_day(spark, ticks, no_quotes, days, tmp_dir).collect()
    assert {(r.day, r.table_name, r.rows) for r in report} == {(d1, "trade", 2), (d1, "bar", 2), (d2, "trade", 2), (d2, "bar", 1)}
    assert read == [({d1}, False), ({d2}, False), ({d2}, False)]
    bars = spark.read.parquet(f"{tmp_dir}/bar").where(F.col("date") == d2).collect()
    assert [(r.open, r.close, r.vol, r.trades) for r in bars] == [(6.0, 8.0, 3.0, 2)]


def test_retention_keeps_cutoff_day(spark):
    df = spark.createDataFrame([(dt.date(2026, 6, 1),), (dt.date(2026, 6, 16),), (dt.date(2026, 7, 15),)], "date date")
    kept, report = maintenance.retention_split({"trades": df}, "2026-07-16", 30)
    assert [r.date for r in kept["trades"].orderBy("date").collect()] == [dt.date(2026, 6, 16), dt.date(2026, 7, 15)]
    assert [(r.table_name, r.date, r.rows, r.cutoff) for r in report.collect()] == \
        [("trades", dt.date(2026, 6, 1), 1, dt.date(2026, 6, 16))]


def quote_coverage_brute_force(pdf):
    """The quote quality report computed row by row in pandas and plain Python."""
    pdf = pdf.copy()
    pdf["day"] = pdf["time"].dt.date
    cols = [c for c in pdf.columns if c != "day"]
    keys = ["sym", "day"]
    out = {}

    def key(sym, day):
        return (None if pd.isna(sym) else sym, None if pd.isna(day) else day)

    for (sym, day), g in pdf.groupby(keys, dropna=False):
        per_id = g.groupby("updateID", dropna=False).apply(
            lambda x: len(x.drop_duplicates()), include_groups=False)
        out[key(sym, day)] = {
            "rows": len(g), "ids": int(g["updateID"].nunique(dropna=False)),
            "repeated_rows": len(g) - len(g.drop_duplicates()),
            "conflicting_ids": int((per_id >= 2).sum()),
            "crossed": 0, "locked": 0, "empty_size": 0, "null_price": 0,
            "clock_steps_back": 0, "max_step_back_ms": None}
    order = ["time"] + [c for c in cols if c not in ("sym", "updateID", "time")]
    kept = (pdf.sort_values(order, na_position="first", kind="mergesort")
            .drop_duplicates(["sym", "updateID"], keep="first"))
    for r in kept.itertuples():
        o = out[key(r.sym, r.day)]
        o["crossed"] += int(r.ask < r.bid)
        o["locked"] += int(r.ask == r.bid)
        o["empty_size"] += int(pd.isna(r.bidSize) or pd.isna(r.askSize) or r.bidSize <= 0 or r.askSize <= 0)
        o["null_price"] += int(pd.isna(r.bid) or pd.isna(r.ask))
    for _, g in kept[kept["updateID"].notna() & kept["sym"].notna()].groupby("sym"):
        latest = None
        for r in g.sort_values("updateID").itertuples():
            if latest is not None and not pd.isna(r.time) and r.time < latest:
                o = out[key(r.sym, r.day)]
                o["clock_steps_back"] += 1
                step = (latest - r.time).total_seconds() * 1000
                o["max_step_back_ms"] = max(o["max_step_back_ms"] or step, step)
            if not pd.isna(r.time):
                latest = r.time if latest is None else max(latest, r.time)
    return out
