"""Label models of all symbols, fitted together, kept as a table, and applied to the newest bars.

The model is the logistic baseline of the walk-forward evaluation. Here it is trained on a symbol's
whole history, so no task may hold all rows of one: each Newton step is a Spark job that sums the
loss, gradient and curvature over batches of rows, for every symbol at once, and then moves each
symbol's coefficients. The driver sees only how many symbols still move.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.features import feature_table
from tidemark.plans.research import DEFAULT_FEATURES, feature_matrix
from tidemark.session import materialize

LABELS = (-1, 0, 1)
MODEL_SCHEMA = "sym string, n_train long, present array<boolean>, mean array<double>, scale array<double>, coef array<double>"

# Rows of a symbol that are kept together, so that a batch sums up few symbols.
BLOCK_ROWS = 1 << 16
# Most models that are broadcast to the tasks, at under a kilobyte each.
BROADCAST_MODELS = 50_000

# ``base`` is the best point so far, ``point`` the one to try next: base - size * direction.
_STATE = "sym string, present array<boolean>, base array<double>, point array<double>, direction array<double>, size double, loss double, done boolean"


def _complete(columns: Sequence[str]) -> Column:
    """Whether every one of ``columns`` has a value that is a number."""
    whole = F.lit(True)
    for c in columns:
        whole = whole & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return whole


def newest_rows(candidates: DataFrame, feature_cols: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """The last row per symbol, by bar, that has all features."""
    row = F.struct("day", "bar", *[F.col(c).cast("double").alias(c) for c in feature_cols])
    return (candidates.where(_complete(feature_cols)).groupBy("sym").agg(F.max_by(row, F.struct("day", "bar")).alias("row"))
            .select("sym", "row.*"))


def _sums(width: int):
    """Loss, gradient and curvature of each symbol in a batch, as one array."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for sym, rows in batch.groupby("sym", sort=False):
                Z = np.column_stack([*(rows[f"z{i}"] for i in range(width - 1)), np.ones(len(rows))])
                S = Z @ np.asarray(rows["point"].iloc[0]).reshape(len(LABELS), width).T
                S[:, ~np.asarray(rows["present"].iloc[0], bool)] = -np.inf
                S -= S.max(axis=1, keepdims=True)
                P = np.exp(S)
                total = P.sum(axis=1)
                P /= total[:, None]
                place = rows["label"].to_numpy() - LABELS[0]
                each = np.arange(len(rows))
                loss = (np.log(total) - S[each, place]).sum()
                off = P.copy()
                off[each, place] -= 1
                curve = [[(Z * (P[:, a] * ((a == b) - P[:, b]))[:, None]).T @ Z for b in range(len(LABELS))] for a in range(len(LABELS))]
                found.append((sym, np.concatenate([[loss], (off.T @ Z).ravel(), np.block(curve).ravel()])))
            yield pd.DataFrame(found, columns=["sym", "sums"])
    return run


def _move(width: int, tolerance: float):
    """Judge the tried point of one symbol by its sums, and choose the next."""
    size = len(LABELS) * width
    penalised = np.tile(np.r_[np.ones(width - 1), 0.0], len(LABELS))

    def run(state: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
        if state.empty or sums.empty:
            return state
        s = state.iloc[0].to_dict()
        total, point = np.sum(np.stack(sums["sums"].to_list()), axis=0), np.asarray(s["point"])
        loss = total[0] + 0.5 * (point ** 2 * penalised).sum()
        if loss <= s["loss"] or s["size"] < 1e-10:
            slope = total[1:1 + size] + point * penalised
            curve = total[1 + size:].reshape(size, size) + np.diag(penalised + 1e-9)
            still = abs(s["loss"] - loss) <= tolerance * max(1.0, abs(loss)) or np.abs(slope).max() < 1e-10
            s.update(base=point, direction=np.linalg.lstsq(curve, slope, rcond=None)[0], size=1.0, loss=loss, done=bool(still))
        else:
            s["size"] /= 2
        s["point"] = np.asarray(s["base"]) - s["size"] * np.asarray(s["direction"])
        return pd.DataFrame([s])[list(state.columns)]
    return run


def fit_models(training: DataFrame, feature_cols: Sequence[str] = DEFAULT_FEATURES, most_steps: int = 200,
               tolerance: float = 1e-10) -> DataFrame:
    """One model per symbol of ``training`` whose rows have two labels or more.

    ``training`` holds sym, idx, label (-1, 0 or 1) and the features, all complete. Features are
    scaled by their mean and population standard deviation (1 if that is 0). The summed log loss has
    an L2 penalty of strength 1, intercepts excepted. ``coef`` lists, for each label, one weight per
    feature and the intercept; labels that never occur are not ``present``.
    """
    cols, width = list(feature_cols), len(feature_cols) + 1
    size = len(LABELS) * width
    deviation = [F.stddev_pop(c) for c in cols]
    scales = materialize(training.groupBy("sym").agg(
        F.count("*").alias("n_train"), F.array(*[F.count_if(F.col("label") == k) > 0 for k in LABELS]).alias("present"),
        F.array(*[F.avg(c) for c in cols]).alias("mean"),
        F.array(*[F.when(d > 0, d).otherwise(1.0) for d in deviation]).alias("scale"))
        .where(F.size(F.filter("present", lambda p: p)) >= 2))
    few = scales.count() <= BROADCAST_MODELS
    small = F.broadcast if few else (lambda df: df)
    scaled = [((F.col(c) - F.col("mean")[i]) / F.col("scale")[i]).alias(f"z{i}") for i, c in enumerate(cols)]
    block = F.floor(F.col("idx") / BLOCK_ROWS)
    rows = materialize(training.join(small(scales.select("sym", "mean", "scale")), "sym")
                       .select("sym", block.alias("block"), "label", *scaled)
                       .repartition("sym", "block").sortWithinPartitions("sym", "block").drop("block"))
    start = F.array_repeat(F.lit(0.0), size)
    state = scales.select("sym", "present", start.alias("base"), start.alias("point"), start.alias("direction"),
                          F.lit(1.0).alias("size"), F.lit(float("inf")).alias("loss"), F.lit(False).alias("done"))
    for _ in range(most_steps):
        moving = state.where(~F.col("done")).select("sym", "present", "point")
        sums = rows.join(small(moving), "sym").mapInPandas(_sums(width), "sym string, sums array<double>")
        state = materialize(state.groupBy("sym").cogroup(sums.groupBy("sym")).applyInPandas(_move(width, tolerance), _STATE))
        if state.where(~F.col("done")).isEmpty():
            break
    return scales.join(state.select("sym", F.col("base").alias("coef")), "sym").select("sym", "n_train", "present", "mean", "scale", "coef")


def save_models(models: DataFrame, path: str) -> None:
    """Write models to a new table; an existing one is never replaced."""
    models.write.mode("errorifexists").parquet(path)


def load_models(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MODEL_SCHEMA).parquet(path)


def label_probabilities(rows: DataFrame, models: DataFrame, feature_cols: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """``rows`` with p_down, p_flat, p_up and the likeliest label ``pred`` by their symbol's model.

    All four are null for symbols without a model. Of equally likely labels the lowest is taken."""
    cols, width = list(feature_cols), len(feature_cols) + 1
    inputs = [(F.col(c) - F.col("mean")[i]) / F.col("scale")[i] for i, c in enumerate(cols)] + [F.lit(1.0)]
    scores = F.array(*[F.when(F.col("present")[k], sum((x * F.col("coef")[k * width + i] for i, x in enumerate(inputs)), F.lit(0.0)))
                       for k in range(len(LABELS))])
    scored = rows.join(models.drop("n_train"), "sym", "left").withColumn("scores", scores)
    scored = scored.withColumn("odds", F.transform("scores", lambda s: F.coalesce(F.exp(s - F.array_max("scores")), F.lit(0.0))))
    total = F.aggregate("odds", F.lit(0.0), lambda a, b: a + b)
    likeliest = (F.array_position("odds", F.array_max("odds")) - 1 + LABELS[0]).cast("int")
    known = F.col("coef").isNotNull()
    return scored.select(*rows.columns, F.when(known, likeliest).alias("pred"),
                         *[F.when(known, F.col("odds")[k] / total).alias(name) for k, name in enumerate(("p_down", "p_flat", "p_up"))])


def train_and_forecast(trade_bars: DataFrame, quote_bars: DataFrame, path: str, h: int = 1, w: int = 20, cost: float = 0.002,
                       feature_cols: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Forecast the label of each symbol's newest complete bar, with a model of all labelled bars before it.

    The models are written to ``path`` and read back from there. A symbol whose earlier bars have
    fewer than two labels has status ``no_model``.
    """
    candidates = materialize(feature_table(trade_bars, quote_bars, h=h, w=w, cost=cost, keep_tail=True)
                             .select("sym", "day", "bar", *feature_cols, "label", "fwdRet"))
    newest = materialize(newest_rows(candidates, feature_cols))
    ends = newest.select("sym", F.col("day").alias("last_day"), F.col("bar").alias("last_bar"))
    training = materialize(feature_matrix(candidates, feature_cols).join(ends, "sym")
                           .where(F.struct("day", "bar") < F.struct("last_day", "last_bar")).drop("last_day", "last_bar"))
    save_models(fit_models(training, feature_cols), path)
    counts = training.groupBy("sym").agg(F.count("*").alias("n_train"))
    found = label_probabilities(newest, load_models(newest.sparkSession, path), feature_cols).join(counts, "sym", "left")
    return found.select("sym", "day", "bar", F.coalesce("n_train", F.lit(0)).alias("n_train"), "pred", "p_down", "p_flat", "p_up",
                        F.when(F.col("pred").isNull(), "no_model").otherwise("ok").alias("status"))
