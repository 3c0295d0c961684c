"""Splits, signal rule, metrics and walk-forward evaluation on hand-built rows."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.plans import evaluation, research

FEATS = list(research.DEFAULT_FEATURES)


def matrix(spark, labels, imb=None, fwd=None, sym="X"):
    """Feature-matrix rows for one symbol with the given labels (other features filler)."""
    n = len(labels)
    imb = imb if imb is not None else [0.0] * n
    fwd = fwd if fwd is not None else [0.0] * n
    rows = [(sym, dt.date(2026, 1, 1), dt.datetime(2026, 1, 1) + dt.timedelta(minutes=i), i,
             0.0, 0.0, float(imb[i]), 0.0, float(imb[i]), 0.0, 1.0, 1.0, int(labels[i]), float(fwd[i]))
            for i in range(n)]
    return spark.createDataFrame(rows, "sym string, day date, bar timestamp, idx long, ret double, rvol double, "
                                       "imbAvg double, imbalance double, qimb double, spread double, vol double, "
                                       "trades double, label int, fwdRet double")


def folds_of(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.fold, {"train": [], "test": []})[r.role].append(r.idx)
    return out


def test_signal_truth_table(spark):
    df = spark.createDataFrame([(0.5, 0.5), (-0.5, -0.5), (0.5, -0.5), (0.05, 0.5), (None, 0.5),
                                (float("nan"), 0.5), (0.1, 0.2)], "imbAvg double, qimb double")
    got = [r.signal for r in evaluation.with_imbalance_signal(df, 0.1).collect()]
    assert got == [1, -1, 0, 0, 0, 0, 0]


def test_no_usable_fold_gives_status_row(spark):
    out = evaluation.walk_forward_evaluate(matrix(spark, [1] * 12), None, 3, 1).collect()
    assert len(out) == 1 and out[0].status == "no_usable_fold" and out[0].fold == 0
    assert out[0].accuracy is None and out[0].n_skipped == 3


def planted(spark, n=48, seed=5):
    rnd = random.Random(seed)
    s = [rnd.choice([-1, 1]) for _ in range(n)]
    return matrix(spark, s, imb=[0.5 * x for x in s], fwd=[0.01 * x for x in s])


def test_planted_edge_found_by_rule(spark):
    out = evaluation.walk_forward_evaluate(planted(spark), None, 5, 1, cost=0.0).collect()
    pooled = [r for r in out if r.fold == 0][0]
    assert pooled.total_net_return > 0 and pooled.balanced_accuracy > 0.9


def test_planted_edge_found_by_logistic_model(spark):
    out = evaluation.walk_forward_model(planted(spark), evaluation.LogisticBaseline, FEATS, cost=0.0).collect()
    pooled = [r for r in out if r.fold == 0][0]
    assert pooled.balanced_accuracy > 0.9 and pooled.total_net_return > 0
    for r in out:
        assert 0 <= r.accuracy <= 1 and r.n_trades <= r.n_test


def test_logistic_model_matches_gradient_optimum():
    # The fitted coefficients make the penalised loss's gradient vanish.
    rng = np.random.default_rng(0)
    X = rng.normal(size=(200, 3))
    y = np.where(X[:, 0] + 0.3 * rng.normal(size=200) > 0, 1, np.where(X[:, 1] > 1, 0, -1))
    m = evaluation.LogisticBaseline().fit(X, y)
    Z = np.hstack([(X - m.mean_) / m.scale_, np.ones((200, 1))])
    S = Z @ m.coef_.T
    P = np.exp(S - S.max(axis=1, keepdims=True))
    P /= P.sum(axis=1, keepdims=True)
    Y = (y[:, None] == m.classes_[None, :]).astype(float)
    G = (P - Y).T @ Z
    G[:, :-1] += m.coef_[:, :-1]
    assert np.abs(G).max() < 1e-6
    assert set(m.predict(X)) <= set(m.classes_)


def test_feature_matrix_drops_incomplete_rows(spark):
    rows = [("X", dt.date(2026, 1, 1), dt.datetime(2026, 1, 1, 0, i), float("nan") if i == 3 else 0.1)
            + (0.1,) * 7 + (1, 0.01) for i in range(10)]
    cols = "sym string, day date, bar timestamp, " + ", ".join(f"{c} double" for c in FEATS) + ", label int, fwdRet double"
    m = research.feature_matrix(spark.createDataFrame(rows, cols))
    assert m.count() == 9 and sorted(r.idx for r in m.collect()) == list(range(9))
    with pytest.raises(ValueError):
        research.feature_matrix(spark.createDataFrame(rows, cols), ["nope"])


@pytest.mark.parametrize("k,h,e,min_train", [(5, 1, 0, 1), (3, 2, 1, 4), (4, 0, 0, 10), (6, 3, 2, 1)])
def test_fold_summary_equals_counts_over_expanded_folds(spark, k, h, e, min_train):
    rng = random.Random(k * 100 + h)
    parts = [matrix(spark, [rng.choice([-1, 0, 1]) for _ in range(50)], sym="X"),
             matrix(spark, [0] * 30 + [1] * 20, sym="Y"),  # a second class only late
             matrix(spark, [1] * 40, sym="Z"),  # one class: every fold skipped
             matrix(spark, [0, 1, -1], sym="W")]  # too short for any fold
    m = parts[0]
    for p in parts[1:]:
        m = m.unionByName(p)
    folds = evaluation.walk_forward_splits(m, k, h, e, min_train, keep_columns=True)
    brute = {(r.sym, r.fold): (r.n_train, r.classes >= 2) for r in
             folds.where(F.col("role") == "train").groupBy("sym", "fold")
             .agg(F.count(F.lit(1)).alias("n_train"), F.count_distinct("label").alias("classes")).collect()}
    got = {(r.sym, r.fold): (r.n_train, r.usable)
           for r in evaluation.fold_summary(m, k, h, e, min_train).collect()}
    assert got == brute
    tests = {(r.sym, r.fold, r.idx) for r in evaluation.test_rows(m, k, h, e, min_train).collect()}
    assert tests == {(r.sym, r.fold, r.idx) for r in folds.where(F.col("role") == "test").collect()}


def test_predictions_are_not_shuffled_to_pick_usable_folds(spark):
    m = matrix(spark, [0, 1, -1, 1] * 12).unionByName(matrix(spark, [1] * 40, sym="Z"))
    found = evaluation.walk_forward_evaluate(m)
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join LeftSemi" in line]
    assert joins and all("rightHint=(strategy=broadcast)" in line for line in joins)
    assert {(r.sym, r.status) for r in found.collect()} == {("X", "ok"), ("Z", "no_usable_fold")}
