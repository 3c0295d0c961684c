"""Parameter sweeps: many walk-forward evaluations in one plan.

Runs that differ only in cost share their feature rows, and all runs share one set of
one-minute bars, so ticks are read once however many runs there are. Feature rows of all
horizons come from one plan, in which Spark shuffles the bars of each width once.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import bars, features
from tidemark.plans import evaluation, research
from tidemark.session import materialize

SWEEP_COLUMNS = ["width_s", "h", "cost", "sym", "rows", "n_folds", "n_skipped", *evaluation.METRIC_COLUMNS, "status"]


def _coarser(minute_bars: DataFrame, minute_quotes: DataFrame, width_s: int) -> tuple[DataFrame, DataFrame]:
    """Trade and quote bars of ``width_s`` seconds from one-minute ones."""
    if width_s == 60:
        return minute_bars, minute_quotes
    return (bars.rebucket_bars(minute_bars.withColumnRenamed("bar", "time"), width_s, deduplicate=False),
            bars.rebucket_quote_bars(minute_quotes.withColumnRenamed("bar", "time"), width_s, deduplicate=False))


def _with_costs(rows: DataFrame, costs: Sequence[float]) -> DataFrame:
    """Every row once per cost, its run being named in ``sym``: (width_s, h, cost, sym)."""
    run = F.struct("sym.width_s", "sym.h", "cost", "sym.sym")
    return rows.withColumn("cost", F.explode(F.array(*[F.lit(float(c)) for c in costs]))).withColumn("sym", run)


def parameter_sweep(minute_bars: DataFrame, minute_quotes: DataFrame, widths: Sequence[int] = (60, 300),
                    horizons: Sequence[int] = (1, 5), costs: Sequence[float] = (0.0, 0.0003, 0.002, 0.003), w: int = 20,
                    n_splits: int = 5, embargo: int = 0, min_train: int = 1, threshold: float = 0.1) -> DataFrame:
    """Pooled walk-forward results of the imbalance rule per symbol, for each combination of bar
    width, horizon and cost.

    A run's rows are those it would have alone. The evaluation works per ``sym``; here that column
    holds the run beside the symbol, so one plan evaluates all runs. A symbol
    whose feature rows give no usable fold has status ``no_usable_fold`` and null metrics.
    """
    if not (widths and horizons and costs):
        raise ValueError("a sweep needs at least one width, horizon and cost")
    costs = list(dict.fromkeys(costs))
    coarse = {width: _coarser(minute_bars, minute_quotes, width) for width in dict.fromkeys(widths)}
    rows = functools.reduce(DataFrame.unionByName, [
        features.feature_table(tb, qb, h=h, w=w).withColumn("sym", F.struct(F.lit(width).alias("width_s"), F.lit(int(h)).alias("h"), "sym"))
        for width, (tb, qb) in coarse.items() for h in dict.fromkeys(horizons)])
    rows = materialize(rows.select("sym", "day", "bar", *research.DEFAULT_FEATURES, "label", "fwdRet"))
    matrix = research.feature_matrix(rows)
    # Whether a row is complete doesn't depend on the cost, so all costs share the numbered rows.
    runs = _with_costs(matrix, costs).withColumn("label", features.cost_label(F.col("fwdRet"), F.col("sym.cost")))
    folds = evaluation.walk_forward_evaluate(runs, None, n_splits, F.col("sym.h"), embargo, min_train, F.col("sym.cost"), threshold)
    results = folds.groupBy("sym").agg(
        F.count_if(F.col("fold") > 0).alias("n_folds"),
        *[F.max(F.when(F.col("fold") == 0, F.col(c))).alias(c) for c in ("n_skipped", *evaluation.METRIC_COLUMNS, "status")])
    counts = rows.select("sym").distinct().join(matrix.groupBy("sym").agg(F.count("*").alias("rows")), "sym", "left")
    return (_with_costs(counts, costs).join(results, "sym", "left")
            .withColumns({"rows": F.coalesce("rows", F.lit(0)), "n_folds": F.coalesce("n_folds", F.lit(0)).cast("int"),
                          "n_skipped": F.coalesce("n_skipped", F.lit(0)), "status": F.coalesce("status", F.lit("no_usable_fold"))})
            .select("sym.width_s", "sym.h", "sym.cost", F.col("sym.sym").alias("sym"), *SWEEP_COLUMNS[4:]))
