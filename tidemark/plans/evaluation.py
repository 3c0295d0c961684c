"""Signals and purged walk-forward evaluation per symbol.

Rows are each symbol's feature-matrix rows, numbered ``idx`` in time order. Folds are
expanding windows: fold k tests [k*f, (k+1)*f) (the last fold runs to the end) and
trains on [0, k*f - horizon - embargo), with f = n div (K+1); the rows in between are
purged. All metrics are DataFrame aggregations grouped by symbol and fold; models that
need fitting run per (sym, fold) group in ``applyInPandas``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.plans.research import DEFAULT_FEATURES
from tidemark.session import broadcast_if_small, materialize

METRIC_COLUMNS = ["accuracy", "balanced_accuracy", "n_trades", "hit_rate", "mean_net_return",
                  "total_net_return", "sharpe_per_bar"]
EVAL_COLUMNS = ["sym", "fold", "n_train", "n_test", "n_skipped", *METRIC_COLUMNS, "status"]


def _finite(c: Column) -> Column:
    """NaN becomes null so that comparisons treat it as missing."""
    return F.when(~F.isnan(c), c)


def imbalance_signal(imb_avg: Column, qimb: Column, threshold: float = 0.1) -> Column:
    """+1 when flow (imbAvg) and book (qimb) imbalance both exceed the threshold, -1 when
    both are below its negative, else 0; null or NaN inputs give 0. Strict bounds."""
    a, q = _finite(imb_avg), _finite(qimb)
    th = F.lit(float(threshold))
    return (F.when((a > th) & (q > th), F.lit(1))
            .when((a < -th) & (q < -th), F.lit(-1))
            .otherwise(F.lit(0)).cast("int"))


def with_imbalance_signal(df: DataFrame, threshold: float = 0.1, out: str = "signal") -> DataFrame:
    return df.withColumn(out, imbalance_signal(F.col("imbAvg"), F.col("qimb"), threshold))


def _fold_sizes(matrix: DataFrame, n_splits: int, horizon: int | Column, embargo: int,
                min_train: int) -> tuple[DataFrame, int, int | Column]:
    """Per symbol with f = n div (K+1) > 0: sym, the fold size ``_f`` and ``_k0``, the
    first fold with at least max(min_train, 1) training rows (k*f - gap rows), counted
    and broadcast (one row per symbol). ``horizon`` is a number or an expression of ``sym``.
    Returns (sizes, K, gap)."""
    if n_splits < 1:
        raise ValueError(f"n_splits must be at least 1, got {n_splits}")
    if embargo < 0 or not isinstance(horizon, Column) and horizon < 0:
        raise ValueError(f"horizon and embargo must not be negative ({horizon}, {embargo})")
    k_max = int(n_splits)
    gap = (horizon if isinstance(horizon, Column) else int(horizon)) + int(embargo)
    need = max(int(min_train), 1) + gap
    counts = matrix.groupBy("sym").agg(F.count(F.lit(1)).alias("_n"))
    f = F.floor(F.col("_n") / F.lit(k_max + 1)).cast("long")
    sizes = (counts.select("sym", f.alias("_f")).where(F.col("_f") > 0)
             .withColumn("_k0", F.ceil(F.lit(need) / F.col("_f")).cast("long")))
    return broadcast_if_small(sizes), k_max, gap


def _test_fold(k_max: int) -> Column:
    """The fold whose test set holds the row: idx div f, the last fold running to n."""
    return F.least(F.floor(F.col("idx") / F.col("_f")).cast("long"), F.lit(k_max).cast("long"))


def test_rows(matrix: DataFrame, n_splits: int = 5, horizon: int = 1, embargo: int = 0,
              min_train: int = 1, layout=None) -> DataFrame:
    """The matrix rows that some kept fold tests, with that ``fold``. A row is in at most
    one test set, so nothing is duplicated. ``layout`` is a precomputed ``_fold_sizes``
    result for the same matrix and parameters."""
    sizes, k_max, _ = layout or _fold_sizes(matrix, n_splits, horizon, embargo, min_train)
    fold = _test_fold(k_max)
    return (matrix.join(sizes, "sym").where((fold >= F.lit(1)) & (fold >= F.col("_k0")))
            .select(*[c for c in matrix.columns if c != "idx"], fold.cast("int").alias("fold"), "idx"))


def fold_summary(matrix: DataFrame, n_splits: int = 5, horizon: int = 1, embargo: int = 0,
                 min_train: int = 1, label: str = "label", layout=None) -> DataFrame:
    """(sym, fold, n_train, usable) for every kept fold, without expanding rows into
    folds. Fold k trains on idx < k*f - gap, so n_train = k*f - gap, and a class is in
    its training labels exactly when the class first occurs below that bound; a fold
    is usable when at least two classes do. Reads one row per (sym, label)."""
    sizes, k_max, gap = layout or _fold_sizes(matrix, n_splits, horizon, embargo, min_train)
    firsts = matrix.where(F.col(label).isNotNull()).groupBy("sym", label).agg(F.min("idx").alias("_first"))
    kept = F.when(F.col("_k0") <= F.lit(k_max), F.sequence(F.col("_k0"), F.lit(k_max).cast("long")))
    folds = (sizes.select("sym", "_f", F.explode(kept).alias("fold"))
             .select("sym", F.col("fold").cast("int").alias("fold"),
                     (F.col("_f") * F.col("fold") - F.lit(gap)).alias("n_train")))
    classes = (folds.join(firsts, "sym", "left")
               .groupBy("sym", "fold", "n_train")
               .agg(F.count_if(F.col("_first") < F.col("n_train")).alias("_classes")))
    return classes.select("sym", "fold", F.col("n_train").cast("long").alias("n_train"),
                          (F.col("_classes") >= 2).alias("usable"))


def walk_forward_splits(matrix: DataFrame, n_splits: int = 5, horizon: int = 1, embargo: int = 0,
                        min_train: int = 1, keep_columns: bool = False, layout=None) -> DataFrame:
    """(sym, fold, idx, role) for every row in a train or test set of a fold.

    Each row is expanded only into the folds it belongs to (at most K train folds and
    one test fold); n per symbol comes from a small per-symbol count."""
    sizes, k_max, gap = layout or _fold_sizes(matrix, n_splits, horizon, embargo, min_train)
    rows = matrix.join(sizes, "sym")
    idx = F.col("idx")
    test_fold = _test_fold(k_max)
    first_train = (F.floor((idx + F.lit(gap)) / F.col("_f")) + F.lit(1)).cast("long")
    first_kept = F.col("_k0")
    lo = F.greatest(first_train, first_kept)
    train_folds = F.when(lo <= F.lit(k_max), F.sequence(lo, F.lit(k_max).cast("long")))
    entries = F.concat(
        F.transform(F.coalesce(train_folds, F.array().cast("array<long>")),
                    lambda k: F.struct(k.alias("fold"), F.lit("train").alias("role"))),
        F.when((test_fold >= F.lit(1)) & (test_fold >= first_kept),
               F.array(F.struct(test_fold.alias("fold"), F.lit("test").alias("role"))))
        .otherwise(F.array().cast("array<struct<fold:bigint,role:string>>")))
    keep = [c for c in matrix.columns if c not in ("sym", "idx")] if keep_columns else []
    out = rows.select("sym", "idx", *keep, F.explode(entries).alias("_e"))
    return out.select("sym", F.col("_e.fold").cast("int").alias("fold"), "idx",
                      F.col("_e.role").alias("role"), *keep)


def evaluation_metrics(df: DataFrame, keys: Sequence[str], truth: str = "label",
                       pred: str = "pred", fwd: str = "fwdRet", cost: float | Column = 0.002) -> DataFrame:
    """Classification and trading metrics per ``keys``. ``cost`` is a number or a column.

    accuracy = share predicted right; balanced_accuracy = mean recall over the classes
    present in the truth. pos = sign(pred); net = pos*fwd - cost when pos != 0, else 0;
    n_trades, hit_rate (net > 0 among trades, null without trades), mean and total net,
    and sharpe_per_bar = mean/population std of net (null when the std is 0)."""
    keys = list(keys)
    pos = F.signum(F.col(pred).cast("double"))
    net = F.when(pos != 0, pos * F.col(fwd) - F.lit(cost)).otherwise(F.lit(0.0))
    d = df.select(*keys, F.col(truth).alias("_y"), (F.col(pred) == F.col(truth)).alias("_hit"),
                  pos.alias("_pos"), net.alias("_net"))
    per_class = d.groupBy(*keys, "_y").agg(
        F.count(F.lit(1)).alias("_cn"),
        F.count_if("_hit").alias("_cc"),
        F.count_if(F.col("_pos") != 0).alias("_ct"),
        F.count_if((F.col("_pos") != 0) & (F.col("_net") > 0)).alias("_cw"),
        F.sum("_net").alias("_s1"),
        F.sum(F.col("_net") * F.col("_net")).alias("_s2"))
    agg = per_class.groupBy(*keys).agg(
        F.sum("_cn").alias("n"),
        F.sum("_cc").alias("_correct"),
        F.avg(F.col("_cc") / F.col("_cn")).alias("balanced_accuracy"),
        F.sum("_ct").alias("n_trades"),
        F.sum("_cw").alias("_wins"),
        F.sum("_s1").alias("total_net_return"))
    # The population std of net is taken in a second pass over rows (numerically safer
    # than sums of squares), grouped by the same keys.
    std = d.groupBy(*keys).agg(F.stddev_pop("_net").alias("_std"))
    out = agg.join(std, keys)
    mean = F.col("total_net_return") / F.col("n")
    return out.select(
        *keys, F.col("n").cast("long").alias("n"),
        (F.col("_correct") / F.col("n")).alias("accuracy"),
        "balanced_accuracy",
        F.col("n_trades").cast("long").alias("n_trades"),
        F.try_divide(F.col("_wins").cast("double"), F.col("n_trades")).alias("hit_rate"),
        mean.alias("mean_net_return"),
        "total_net_return",
        F.when(F.col("_std") > 0, mean / F.col("_std")).alias("sharpe_per_bar"))


def classification_metrics(df: DataFrame, keys: Sequence[str] = ("sym",), truth: str = "label",
                           pred: str = "signal") -> DataFrame:
    m = evaluation_metrics(df.withColumn("_fwd", F.lit(0.0)), keys, truth, pred, "_fwd", 0.0)
    return m.select(*keys, "n", "accuracy", "balanced_accuracy")


def strategy_metrics(df: DataFrame, keys: Sequence[str] = ("sym",), pred: str = "signal",
                     fwd: str = "fwdRet", cost: float = 0.002) -> DataFrame:
    m = evaluation_metrics(df.withColumn("_truth", F.lit(0)), keys, "_truth", pred, fwd, cost)
    return m.select(*keys, "n", "n_trades", "hit_rate", "mean_net_return", "total_net_return",
                    "sharpe_per_bar")


def fold_frame(matrix: DataFrame, n_splits: int, horizon: int, embargo: int, min_train: int,
               layout=None) -> DataFrame:
    """Split assignment joined with the matrix columns (one row per fold membership)."""
    return walk_forward_splits(matrix, n_splits, horizon, embargo, min_train, keep_columns=True,
                               layout=layout)


def summarise_folds(matrix: DataFrame, usable: DataFrame, predictions: DataFrame,
                    cost: float | Column) -> DataFrame:
    """Per-fold and pooled (fold 0) metrics from test-row predictions of usable folds,
    with train and test sizes, skipped-fold counts and a status per symbol. ``usable``
    is the ``fold_summary`` of the matrix: a few rows per symbol, which are counted and then
    broadcast, so that no prediction is shuffled to learn whether its fold counts."""
    usable = broadcast_if_small(usable)
    skipped = usable.groupBy("sym").agg(F.count_if(~F.col("usable")).alias("n_skipped"))
    good = usable.where("usable").select("sym", "fold", "n_train")
    pred = predictions.join(good.select("sym", "fold"), ["sym", "fold"], "left_semi")
    both = pred.unionByName(pred.withColumn("fold", F.lit(0)))
    m = evaluation_metrics(both, ["sym", "fold"], "label", "pred", "fwdRet", cost) \
        .withColumnRenamed("n", "n_test")
    trains = good.unionByName(good.groupBy("sym").agg(F.sum("n_train").alias("n_train"))
                              .withColumn("fold", F.lit(0)).select("sym", "fold", "n_train"))
    evaluated = m.join(trains, ["sym", "fold"], "left").withColumn("status", F.lit("ok"))
    syms = matrix.select("sym").distinct()
    none = (syms.join(good.select("sym").distinct(), "sym", "left_anti")
            .select("sym", F.lit(0).alias("fold"), F.lit(None).cast("long").alias("n_train"),
                    F.lit(None).cast("long").alias("n_test"),
                    *[F.lit(None).cast("long" if c == "n_trades" else "double").alias(c)
                      for c in METRIC_COLUMNS],
                    F.lit("no_usable_fold").alias("status")))
    out = evaluated.select(*[c for c in EVAL_COLUMNS if c != "n_skipped"]).unionByName(
        none.select(*[c for c in EVAL_COLUMNS if c != "n_skipped"]))
    out = out.join(skipped, "sym", "left").withColumn("n_skipped", F.coalesce("n_skipped", F.lit(0)))
    return out.select(*[F.col(c).cast("int") if c == "fold" else
                        F.col(c).cast("long") if c in ("n_train", "n_test", "n_skipped", "n_trades")
                        else F.col(c) for c in EVAL_COLUMNS])


def walk_forward_evaluate(matrix: DataFrame, signal: Callable[[DataFrame], Column] | None = None,
                          n_splits: int = 5, horizon: int | Column = 1, embargo: int = 0,
                          min_train: int = 1, cost: float | Column = 0.002,
                          threshold: float = 0.1) -> DataFrame:
    """Purged walk-forward evaluation of a rule signal (default: the imbalance rule).
    A rule needs no fitting, but a fold whose training labels hold one class is still
    skipped and counted, as for fitted models. Only test rows are read row by row (each
    row is in at most one test set); training sizes and classes come from the fold
    summary, so no row is copied into the training sets of later folds."""
    layout = _fold_sizes(matrix, n_splits, horizon, embargo, min_train)
    tests = test_rows(matrix, layout=layout)
    rule = signal(tests) if signal is not None else imbalance_signal(F.col("imbAvg"), F.col("qimb"), threshold)
    preds = tests.select("sym", "fold", "day", "bar", "label", "fwdRet", rule.alias("pred"))
    usable = fold_summary(matrix, layout=layout)
    return summarise_folds(matrix, usable, preds, cost)


# --- fitted models per (sym, fold) ----------------------------------------------------

class LogisticBaseline:
    """Multinomial logistic regression on standardised features (training-fold mean and
    population standard deviation, 1 where it is 0), L2 penalty 0.5*||W||^2 on the
    summed log loss (C = 1), intercepts unpenalised, fitted by damped Newton steps."""

    def __init__(self, max_iter: int = 1000, tol: float = 1e-8):
        self.max_iter, self.tol = max_iter, tol

    def fit(self, X: np.ndarray, y: np.ndarray) -> "LogisticBaseline":
        X = np.asarray(X, dtype=float)
        self.mean_ = X.mean(axis=0)
        sd = X.std(axis=0)
        self.scale_ = np.where(sd > 0, sd, 1.0)
        Z = np.hstack([(X - self.mean_) / self.scale_, np.ones((len(X), 1))])
        self.classes_ = np.unique(y)
        k, d = len(self.classes_), Z.shape[1]
        Y = (np.asarray(y)[:, None] == self.classes_[None, :]).astype(float)
        reg = np.ones(d)
        reg[-1] = 0.0
        W = np.zeros((k, d))

        def loss_of(W):
            S = Z @ W.T
            S -= S.max(axis=1, keepdims=True)
            logp = S - np.log(np.exp(S).sum(axis=1, keepdims=True))
            return -(Y * logp).sum() + 0.5 * (W[:, :-1] ** 2).sum(), np.exp(logp)

        loss, P = loss_of(W)
        for _ in range(self.max_iter):
            G = (P - Y).T @ Z + W * reg
            H = np.zeros((k * d, k * d))
            for a in range(k):
                for b in range(k):
                    wab = P[:, a] * ((a == b) - P[:, b])
                    H[a * d:(a + 1) * d, b * d:(b + 1) * d] = (Z * wab[:, None]).T @ Z
            H += np.diag(np.tile(reg, k)) + 1e-9 * np.eye(k * d)
            step = np.linalg.lstsq(H, G.ravel(), rcond=None)[0].reshape(k, d)
            t = 1.0
            while True:
                W_new = W - t * step
                new_loss, P_new = loss_of(W_new)
                if new_loss <= loss or t < 1e-10:
                    break
                t *= 0.5
            converged = abs(loss - new_loss) <= self.tol * max(1.0, abs(loss))
            W, loss, P = W_new, new_loss, P_new
            if converged or np.abs(G).max() < 1e-10:
                break
        self.coef_ = W
        return self

    def predict(self, X: np.ndarray) -> np.ndarray:
        Z = np.hstack([(np.asarray(X, dtype=float) - self.mean_) / self.scale_,
                       np.ones((len(X), 1))])
        return self.classes_[np.argmax(Z @ self.coef_.T, axis=1)]


class NearestMean:
    """A small user model: each row gets the label whose training rows are nearest on average,
    with every feature scaled by its spread."""

    def fit(self, X: np.ndarray, y: np.ndarray) -> NearestMean:
        self.spread = np.where(X.std(axis=0) > 0, X.std(axis=0), 1.0)
        self.labels = np.unique(y)
        self.means = np.stack([X[y == label].mean(axis=0) for label in self.labels]) / self.spread
        return self

    def predict(self, X: np.ndarray) -> np.ndarray:
        away = ((X / self.spread)[:, None, :] - self.means) ** 2
        return self.labels[away.sum(axis=2).argmin(axis=1)]


PREDICTION_SCHEMA = "sym string, fold int, day date, bar timestamp, label int, fwdRet double, pred int"


def fold_predictions(folds: DataFrame, model_factory: Callable[[], object],
                     feature_cols: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Fit a fresh model per (sym, fold) on its training rows and predict its test rows.

    ``model_factory()`` returns an object with ``fit(X, y)`` and ``predict(X)``. Folds
    whose training labels hold one class give no rows. A group holds one fold of one
    symbol: at most that symbol's bars, not its ticks."""
    cols = list(feature_cols)

    def fit_predict(pdf: pd.DataFrame) -> pd.DataFrame:
        train = pdf[pdf["role"] == "train"]
        test = pdf[pdf["role"] == "test"]
        if test.empty or train["label"].nunique() < 2:
            return pdf.iloc[0:0][["sym", "fold", "day", "bar", "label", "fwdRet"]].assign(
                pred=pd.Series([], dtype="int32"))
        model = model_factory()
        model.fit(train[cols].to_numpy(dtype=float), train["label"].to_numpy())
        pred = np.asarray(model.predict(test[cols].to_numpy(dtype=float))).astype(int)
        if not np.isin(pred, [-1, 0, 1]).all():
            raise ValueError("a signal model must return values in -1, 0, 1")
        return pd.DataFrame({"sym": test["sym"].to_numpy(), "fold": test["fold"].to_numpy(),
                             "day": test["day"].to_numpy(), "bar": test["bar"].to_numpy(),
                             "label": test["label"].to_numpy(), "fwdRet": test["fwdRet"].to_numpy(),
                             "pred": pred})

    return (folds.select("sym", "fold", "role", "day", "bar", "label", "fwdRet", *cols)
            .groupBy("sym", "fold").applyInPandas(fit_predict, PREDICTION_SCHEMA))


def walk_forward_model(matrix: DataFrame, model_factory: Callable[[], object],
                       feature_cols: Sequence[str] = DEFAULT_FEATURES, n_splits: int = 5,
                       horizon: int = 1, embargo: int = 0, min_train: int = 1,
                       cost: float = 0.002) -> DataFrame:
    """Walk-forward evaluation of a fitted model: same layout as the rule evaluation."""
    layout = _fold_sizes(matrix, n_splits, horizon, embargo, min_train)
    folds = fold_frame(matrix, n_splits, horizon, embargo, min_train, layout=layout)
    preds = materialize(fold_predictions(folds, model_factory, feature_cols))  # read by each metric, fitted once
    usable = fold_summary(matrix, layout=layout)
    return summarise_folds(matrix, usable, preds, cost)
