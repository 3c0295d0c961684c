"""Parameter sweeps against single runs, and saved label models against a fit in one process."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tidemark import jobs
from tidemark.plans import forecast, research, sweep
from tidemark.plans.evaluation import LogisticBaseline
from tidemark.session import fresh_path, materialize
from tidemark.sources.store import TickStore


def rounded(rows):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_runs_of_a_sweep_equal_single_runs(spark, scale):
    root = data_root(scale)
    tb, qb = (materialize(b) for b in jobs.feature_bars(spark, root))
    results = materialize(sweep.parameter_sweep(tb, qb))
    assert results.groupBy("width_s", "h", "cost", "sym").count().where("count > 1").isEmpty()
    same = ["sym", "n_skipped", "accuracy", "balanced_accuracy", "n_trades", "hit_rate", "total_net_return", "sharpe_per_bar", "status"]
    for width, h, cost in [(60, 1, 0.002), (60, 5, 0.0), (300, 1, 0.0003)]:
        run = results.where((F.col("width_s") == width) & (F.col("h") == h) & (F.col("cost") == cost))
        alone = jobs.research_experiment(spark, root, width_s=width, h=h, cost=cost)
        got, expected = (sorted(df.select(*same).collect(), key=lambda r: r.sym) for df in (run, alone))
        assert len(got) == len(expected) > 0
        for a, b in zip(got, expected):
            assert [pytest.approx(v, abs=1e-8) if isinstance(v, float) else v for v in b] == list(a)
        matrix = research.feature_matrix(research.feature_rows(TickStore(spark, root), width_s=width, h=h, cost=cost))
        sizes = {r.sym: r["count"] for r in matrix.groupBy("sym").count().collect()}
        assert {r.sym: r.rows for r in run.collect() if r.rows} == sizes


def made_up_history(rng, sizes):
    """Rows whose label mostly follows the first feature, for symbols of the given sizes. Made up for the test."""
    rows = []
    for sym, n in sizes.items():
        for i in range(n):
            a, b = rng.normal(), rng.normal() * 1000 + 5
            label = int(np.sign(a)) if rng.random() < 0.9 else 0
            rows.append((sym, i, float(a), float(b), 7.0, 1 if sym == "ONE" else abs(label) if sym == "TWO" else label))
    return rows


def test_models_equal_a_fit_in_one_process(spark, monkeypatch):
    monkeypatch.setattr(forecast, "BLOCK_ROWS", 100)
    cols = ["a", "b", "c"]
    rows = made_up_history(np.random.default_rng(5), {"AAA": 900, "TWO": 300, "ONE": 40, "FEW": 4})
    training = spark.createDataFrame(rows, "sym string, idx long, a double, b double, c double, label int")
    path = fresh_path(spark, "models")
    forecast.save_models(forecast.fit_models(training, cols), path)
    models = forecast.load_models(spark, path)
    assert "ONE" not in {r.sym for r in models.collect()}
    scored = forecast.label_probabilities(training, models, cols).collect()
    for sym in ("AAA", "TWO", "FEW"):
        mine = [r for r in scored if r.sym == sym]
        X, y = np.array([[r.a, r.b, r.c] for r in mine]), np.array([r.label for r in mine])
        plain = LogisticBaseline(tol=1e-12).fit(X, y)
        S = np.hstack([(X - plain.mean_) / plain.scale_, np.ones((len(X), 1))]) @ plain.coef_.T
        P = np.exp(S - S.max(axis=1, keepdims=True))
        P /= P.sum(axis=1, keepdims=True)
        got = np.array([[(r.p_down, r.p_flat, r.p_up)[k + 1] for k in plain.classes_] for r in mine])
        assert np.abs(got - P).max() < 1e-4
        assert all(r.p_down + r.p_flat + r.p_up == pytest.approx(1) for r in mine)
        assert all(r.pred in plain.classes_ for r in mine)
    assert all(r.pred is None and r.p_up is None for r in scored if r.sym == "ONE")
    with pytest.raises(Exception, match="(?i)exist"):
        forecast.save_models(models, path)


def test_forecast_follows_the_sign_it_was_taught(spark):
    rng = np.random.default_rng(1)
    rows = [("S%d" % s, dt.date(2026, 3, 2), i, float(rng.normal())) for s in range(3) for i in range(600)]
    taught = spark.createDataFrame(rows, "sym string, day date, idx long, imbAvg double").withColumn("label", F.signum("imbAvg").cast("int"))
    found = forecast.label_probabilities(taught, forecast.fit_models(taught, ["imbAvg"]), ["imbAvg"])
    assert found.where("pred = label").count() > 0.98 * len(rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_forecast_job(spark, scale):
    root = data_root(scale)
    got = {r.sym: r for r in jobs.forecast_latest_bars_job(spark, root).collect()}
    matrix = jobs.feature_matrix_job(spark, root).collect()
    assert {r.sym for r in matrix} <= set(got)
    for sym, r in got.items():
        before = [m for m in matrix if m.sym == sym and m.bar < r.bar]
        assert r.n_train == len(before)
        assert r.status == ("ok" if len({m.label for m in before}) > 1 else "no_model")
        assert (r.pred is None) == (r.status == "no_model")
        if r.pred is not None:
            assert r.p_down + r.p_flat + r.p_up == pytest.approx(1)


def test_all_runs_of_a_sweep_are_evaluated_in_one_plan(spark, monkeypatch):
    evaluate, calls = sweep.evaluation.walk_forward_evaluate, []
    monkeypatch.setattr(sweep.evaluation, "walk_forward_evaluate", lambda *a: calls.append(a) or evaluate(*a))
    tb, qb = (materialize(b) for b in jobs.feature_bars(spark, data_root("sf0.001")))
    runs = sweep.parameter_sweep(tb, qb, widths=[60], horizons=[1, 2, 5], costs=[0.0]).select("h", "sym").collect()
    assert len(calls) == 1
    assert {r.h for r in runs} == {1, 2, 5}
