"""Named jobs: each takes a session and a store root and returns the query's DataFrame.

These are the entry points a scheduler or notebook calls. Parameters take the library
defaults; call the operator functions directly for other values.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import bars, features, integrity, joins, outcomes
from tidemark.plans import backtest, evaluation, forecast, maintenance, ranks, research, sweep, views
from tidemark.session import fresh_path, materialize
from tidemark.sources import archive, feed, history
from tidemark.sources.store import TickStore, store_scan
from tidemark.streaming import pipelines

# Venue of the exchange whose archives and history pages are loaded.
DEFAULT_VENUE = "meridian"
DEFAULT_WIDTH = 60


def _store(spark: SparkSession, root: str) -> TickStore:
    return TickStore(spark, root)


# --- bars -------------------------------------------------------------------------

def trade_bars_job(spark: SparkSession, root: str) -> DataFrame:
    """One-minute OHLCV, VWAP and order-flow bars from stored trades."""
    return bars.trade_bars(_store(spark, root).trades(), DEFAULT_WIDTH)


def quote_bars_job(spark: SparkSession, root: str) -> DataFrame:
    """One-minute last-quote bars with mid, spread, micro-price and queue imbalance."""
    return bars.quote_bars(_store(spark, root).quotes(), DEFAULT_WIDTH)


def quote_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Derived quote measures for every stored one-minute quote bar."""
    return bars.stored_quote_features(_store(spark, root).quote_bars_1m())


def rebucket_bars_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored one-minute trade bars coarsened to five minutes."""
    return bars.rebucket_bars(_store(spark, root).bars_1m(), 300)


def rebucket_quote_bars_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored one-minute quote bars coarsened to five minutes (last one per bucket)."""
    return bars.rebucket_quote_bars(_store(spark, root).quote_bars_1m(), 300)


def daily_vwap_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily VWAP, volume and trade count per symbol."""
    return bars.daily_vwap(_store(spark, root).trades())


def daily_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored trade rows and id range per symbol and stored date."""
    return bars.daily_counts(_store(spark, root).trades())


def bars_with_fallback_job(spark: SparkSession, root: str) -> DataFrame:
    """One-minute trade bars from stored bars where present, else from raw trades."""
    s = _store(spark, root)
    return bars.bars_with_fallback(s.bars_1m(), s.trades(), DEFAULT_WIDTH)


def quote_bars_with_fallback_job(spark: SparkSession, root: str) -> DataFrame:
    """One-minute quote bars from stored quote bars where present, else from raw quotes."""
    s = _store(spark, root)
    return bars.quote_bars_with_fallback(s.quote_bars_1m(), s.quotes(), DEFAULT_WIDTH)


def session_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-symbol summary of one-minute trade bars over the whole table."""
    return bars.session_summary(bars.trade_bars(_store(spark, root).trades(), 60))


# --- joins and features -------------------------------------------------------------

def asof_enrich_trades_job(spark: SparkSession, root: str) -> DataFrame:
    """Every trade with the latest quote at or before it."""
    s = _store(spark, root)
    return joins.asof_enrich_trades(s.trades(), s.quotes())


def _bar_pair(spark: SparkSession, root: str, width=DEFAULT_WIDTH):
    s = _store(spark, root)
    return bars.trade_bars(s.trades(), width), bars.quote_bars(s.quotes(), width)


def join_bars_quotes_job(spark: SparkSession, root: str) -> DataFrame:
    """Trade bars left-joined with same-bucket quote bars."""
    tb, qb = _bar_pair(spark, root)
    return features.join_bars_quotes(tb, qb)


def log_return_job(spark: SparkSession, root: str) -> DataFrame:
    """Log return of each bar's close within its symbol-day."""
    tb = bars.trade_bars(_store(spark, root).trades(), DEFAULT_WIDTH)
    return features.with_log_return(tb).select("sym", "day", "bar", "close", "ret")


def rolling_volatility_job(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 20-bar population deviation of bar log returns."""
    tb = bars.trade_bars(_store(spark, root).trades(), DEFAULT_WIDTH)
    df = features.with_rolling_volatility(features.with_log_return(tb), 20)
    return df.select("sym", "day", "bar", "ret", "rvol")


def rolling_imbalance_job(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 20-bar mean order-flow imbalance."""
    tb = bars.trade_bars(_store(spark, root).trades(), DEFAULT_WIDTH)
    return features.with_rolling_imbalance(tb, 20).select("sym", "day", "bar", "imbalance", "imbAvg")


def forward_return_job(spark: SparkSession, root: str) -> DataFrame:
    """Log return of the quote mid one bar ahead."""
    tb, qb = _bar_pair(spark, root)
    df = features.with_forward_return(features.join_bars_quotes(tb, qb), 1)
    return df.select("sym", "day", "bar", "mid", "fwdRet")


def cost_aware_label_job(spark: SparkSession, root: str) -> DataFrame:
    """Three-way label of the one-bar forward return against a 0.002 cost."""
    tb, qb = _bar_pair(spark, root)
    df = features.with_label(features.with_forward_return(features.join_bars_quotes(tb, qb), 1), 0.002)
    return df.select("sym", "day", "bar", "fwdRet", "label")


def trim_warmup_tail_job(spark: SparkSession, root: str) -> DataFrame:
    """Bars left after dropping each symbol-day's first 20 and last bar."""
    tb = bars.trade_bars(_store(spark, root).trades(), DEFAULT_WIDTH)
    return features.trim_warmup_tail(tb, 20, 1).select("sym", "day", "bar", "position", "n")


def feature_bars(spark: SparkSession, root: str, width=DEFAULT_WIDTH):
    """Trade and quote bars with the stored-or-raw choice, as research reads them."""
    s = _store(spark, root)
    tb = bars.bars_with_fallback(s.bars_1m(), s.trades(), width)
    qb = bars.quote_bars_with_fallback(s.quote_bars_1m(), s.quotes(), width)
    return tb, qb


def feature_table_job(spark: SparkSession, root: str) -> DataFrame:
    """The research feature table at the default parameters."""
    tb, qb = feature_bars(spark, root)
    return features.feature_table(tb, qb, h=1, w=20, cost=0.002)


# --- sources ------------------------------------------------------------------------

def archive_trades_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Trades decoded from the landed daily archives."""
    return archive.archive_trades_scan(_store(spark, root).table("archive_files"), DEFAULT_VENUE)


def archive_checksum_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Checksum status of every landed archive."""
    s = _store(spark, root)
    return archive.checksum_audit(s.table("archive_files"), s.table("archive_checksums"))


def history_pages_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Trades decoded from fetched history pages."""
    return history.history_pages_load(_store(spark, root).table("history_pages"), DEFAULT_VENUE)


def feed_demux_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw envelopes split into trade and quote messages."""
    return feed.feed_demux(_store(spark, root).table("feed_envelopes"))


def normalize_trades_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw trade messages as normalised trade records."""
    return feed.normalize_trades(_store(spark, root).table("feed_envelopes"))


def normalize_quotes_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw best bid/ask messages as normalised quote records."""
    return feed.normalize_quotes(_store(spark, root).table("feed_envelopes"))


def validate_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """Accept/reject verdict with reason for every bus message; rejected ones go to a quarantine table."""
    messages = _store(spark, root).table("bus_messages")
    feed.quarantine(messages).write.parquet(fresh_path(spark, "quarantine"))
    return feed.validate_messages(messages)


def ticks_to_trades_job(spark: SparkSession, root: str) -> DataFrame:
    """Accepted bus trades as stored-trade rows."""
    return feed.ticks_to_trades(_store(spark, root).table("bus_messages"))


def ticks_to_quotes_job(spark: SparkSession, root: str) -> DataFrame:
    """Accepted bus quotes as stored-quote rows."""
    return feed.ticks_to_quotes(_store(spark, root).table("bus_messages"))


def topic_fanout_job(spark: SparkSession, root: str) -> DataFrame:
    """Normalised trades and quotes written to their outbound topics, and read back from there."""
    env = _store(spark, root).table("feed_envelopes")
    path = fresh_path(spark, "outbound")
    feed.write_outbound(feed.topic_fanout(feed.normalize_trades(env), feed.normalize_quotes(env)), path)
    return feed.read_outbound(spark, path)


# --- integrity ------------------------------------------------------------------------

def high_water_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Highest stored trade and quote id per symbol."""
    s = _store(spark, root)
    return integrity.high_water_ids(s.trades(), s.quotes())


def trade_id_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Holes in each symbol's stored trade id sequence."""
    return integrity.trade_id_gaps(_store(spark, root).trades())


def _live_ticks(spark: SparkSession, root: str) -> DataFrame:
    bus = _store(spark, root).table("bus_messages")
    return integrity.live_ticks(feed.ticks_to_trades(bus), feed.ticks_to_quotes(bus))


def dedup_above_floor_job(spark: SparkSession, root: str) -> DataFrame:
    """New bus ticks above the stored high-water ids, one per id."""
    s = _store(spark, root)
    return integrity.dedup_above_floor(_live_ticks(spark, root),
                                       integrity.high_water_ids(s.trades(), s.quotes()))


def dedup_arrival_order_job(spark: SparkSession, root: str) -> DataFrame:
    """Recorder keep/duplicate verdict per bus trade message."""
    recs = feed.bus_trade_records(_store(spark, root).table("bus_messages"))
    return integrity.dedup_arrival_order(recs).select("seq", "venue", "symbol", "trade_id", "kept")


def gap_bridge_job(spark: SparkSession, root: str) -> DataFrame:
    """History trades that bridge the stored tip to the first live trade."""
    s = _store(spark, root)
    hist = history.history_trades(s.table("history_pages"), DEFAULT_VENUE)
    return joins.gap_bridge(s.trades(), hist, feed.ticks_to_trades(s.table("bus_messages")))


def hole_fill_job(spark: SparkSession, root: str) -> DataFrame:
    """History trades that fill holes inside the stored id sequences."""
    s = _store(spark, root)
    hist = history.history_trades(s.table("history_pages"), DEFAULT_VENUE)
    return joins.hole_fill(integrity.trade_id_gaps(s.trades()), hist)


def reconcile_trades_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored, archive, history and live trades merged to one row per id."""
    s = _store(spark, root)
    files = s.table("archive_files")
    passed = archive.checksum_audit(files, s.table("archive_checksums")).where("passed")
    arch = archive.archive_trades(files, DEFAULT_VENUE).join(
        passed.select("file_name"), "file_name", "left_semi")
    hist = history.history_pages_load(s.table("history_pages"), DEFAULT_VENUE)
    live = feed.ticks_to_trades(s.table("bus_messages"))
    return integrity.reconcile_trades(s.trades(), arch, hist, live)


def backfill_plan_job(spark: SparkSession, root: str) -> DataFrame:
    """Missing symbol-days of the 30 days before 2026-03-12."""
    s = _store(spark, root)
    return joins.backfill_plan(s.table("instruments"), s.trades(), s.table("archive_files"),
                               "2026-03-12", 30)


def coverage_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol-day quality report of the trade store."""
    return integrity.coverage_report(_store(spark, root).trades())


def quote_coverage_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol-day quality report of the quote store: repeats, conflicting copies,
    crossed and locked books, empty sizes and receive-clock steps back."""
    return integrity.quote_coverage_report(_store(spark, root).quotes())


def store_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """All stored trades with every column (the scan's defaults)."""
    return store_scan(_store(spark, root).trades())


# --- chart views ---------------------------------------------------------------------

def _chart_bars(spark: SparkSession, root: str, width=DEFAULT_WIDTH) -> DataFrame:
    """Chart bars, materialised once: chart views read them several times."""
    s = _store(spark, root)
    return materialize(bars.bars_with_fallback(s.bars_1m(), s.trades(), width))


def markers_nearest_bar_job(spark: SparkSession, root: str) -> DataFrame:
    """Each chart marker attached to the nearest one-minute bar of its symbol."""
    return joins.markers_nearest_bar(_store(spark, root).table("markers"), _chart_bars(spark, root, 60))


def event_window_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """One-minute bars within 30 minutes of each marker."""
    return joins.event_window_snapshot(_store(spark, root).table("markers"),
                                       _chart_bars(spark, root, 60), 30)


# --- research and evaluation ----------------------------------------------------------



def _feature_rows(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return research.feature_rows(_store(spark, root), start, end, 60, 1, 20, 0.002)


def _matrix(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return research.feature_matrix(_feature_rows(spark, root, start, end))


def feature_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """Model-ready feature rows, numbered per symbol in time order."""
    return _matrix(spark, root)


def label_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows per symbol and label, before incomplete rows are dropped."""
    return research.label_mix(_feature_rows(spark, root))


def multi_day_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows over the whole stored day range in one pass."""
    s = _store(spark, root)
    lo, hi = s.trades().agg(F.min("date"), F.max("date")).first()
    return research.multi_day_load(s, lo, hi)


def walk_forward_splits_job(spark: SparkSession, root: str) -> DataFrame:
    """Purged walk-forward folds (K=5, horizon 1) over each symbol's feature rows."""
    return evaluation.walk_forward_splits(_matrix(spark, root), 5, 1, 0, 1)


def imbalance_signal_job(spark: SparkSession, root: str) -> DataFrame:
    """The imbalance rule signal on every feature row."""
    rows = _feature_rows(spark, root)
    return evaluation.with_imbalance_signal(rows, 0.1).select("sym", "day", "bar", "imbAvg", "qimb", "signal")


def classification_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and balanced accuracy of the imbalance rule per symbol."""
    m = evaluation.with_imbalance_signal(_matrix(spark, root), 0.1)
    return evaluation.classification_metrics(m, ["sym"], "label", "signal")


def strategy_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Cost-aware trading results of the imbalance rule per symbol."""
    m = evaluation.with_imbalance_signal(_matrix(spark, root), 0.1)
    return evaluation.strategy_metrics(m, ["sym"], "signal", "fwdRet", 0.002)


def walk_forward_evaluate_job(spark: SparkSession, root: str) -> DataFrame:
    """Walk-forward evaluation of the imbalance rule per symbol and fold."""
    return evaluation.walk_forward_evaluate(_matrix(spark, root), None, 5, 1, 0, 1, 0.002, 0.1)


def logistic_baseline_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-fold logistic regression predictions for each symbol's test rows."""
    folds = evaluation.fold_frame(_matrix(spark, root), 5, 1, 0, 1)
    preds = evaluation.fold_predictions(folds, evaluation.LogisticBaseline)
    return preds.select("sym", "fold", "day", "bar", "label", "pred")


def logistic_walk_forward_job(spark: SparkSession, root: str) -> DataFrame:
    """Walk-forward evaluation of the logistic baseline per symbol and fold."""
    return evaluation.walk_forward_model(_matrix(spark, root), evaluation.LogisticBaseline)


def custom_signal_job(spark: SparkSession, root: str) -> DataFrame:
    """A user model in fit/predict form, fitted per fold: here the nearest class mean."""
    folds = evaluation.fold_frame(_matrix(spark, root), 5, 1, 0, 1)
    return evaluation.fold_predictions(folds, evaluation.NearestMean).withColumnRenamed("pred", "signal")


def experiment_run_job(spark: SparkSession, root: str) -> DataFrame:
    """One research run over all stored days, written as a report table."""
    report = research_experiment(spark, root)
    path = fresh_path(spark, "experiment-report")
    report.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def research_experiment(spark: SparkSession, root: str, start=None, end=None, width_s: int = 60,
                        h: int = 1, w: int = 20, cost: float = 0.002, n_splits: int = 5,
                        threshold: float = 0.1) -> DataFrame:
    """Features over [start, end], their label mix and the pooled walk-forward result of
    the imbalance rule per symbol, with the run's parameters as columns."""
    return evaluation_report(_store(spark, root), start, end, width_s, h, w, cost, n_splits, threshold)


def evaluation_report(store: TickStore, start, end, width_s, h, w, cost, n_splits, threshold) -> DataFrame:
    start, end = research.check_range(start, end)
    rows = materialize(research.feature_rows(store, start, end, width_s, h, w, cost))
    if rows.isEmpty():
        raise ValueError(f"no feature rows between {start} and {end}")
    mix = rows.groupBy("sym").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == -1).alias("label_neg"),
        F.count_if(F.col("label") == 0).alias("label_zero"),
        F.count_if(F.col("label") == 1).alias("label_pos"),
        F.count_if(F.col("label").isNull()).alias("label_null"),
        F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    pooled = (evaluation.walk_forward_evaluate(research.feature_matrix(rows), None, n_splits, h, 0, 1,
                                               cost, threshold)
              .where(F.col("fold") == 0))
    # The run's day range: the given bounds, else the first and last day with feature
    # rows. A global aggregate has exactly one row, so it is broadcast to every symbol.
    span = F.broadcast(mix.agg(F.min("_lo").alias("_first"), F.max("_hi").alias("_last"))
                       .withColumn("_run", F.lit(0)))
    j = mix.join(pooled, "sym", "left").withColumn("_run", F.lit(0)).join(span, "_run")
    lo = F.lit(start) if start is not None else F.col("_first")
    hi = F.lit(end) if end is not None else F.col("_last")
    return j.select(
        "sym", lo.cast("date").alias("start_day"), hi.cast("date").alias("end_day"),
        F.lit(int(width_s)).alias("width_s"), F.lit(int(h)).alias("h"), F.lit(int(w)).alias("w"),
        F.lit(float(cost)).alias("cost"), "rows", "label_neg", "label_zero", "label_pos", "label_null",
        F.coalesce("n_skipped", F.lit(0)).cast("long").alias("n_skipped"), "accuracy",
        "balanced_accuracy", "n_trades", "hit_rate", "total_net_return", "sharpe_per_bar",
        F.coalesce("status", F.lit("no_usable_fold")).alias("status"))


# --- chart views ----------------------------------------------------------------------

def ohlcv_export_job(spark: SparkSession, root: str) -> DataFrame:
    """Chart-ready candles with rounded prices and volume."""
    return views.ohlcv_export(_chart_bars(spark, root, 60), 2, 4)


def close_sma_job(spark: SparkSession, root: str) -> DataFrame:
    """14-bar moving average of closes per symbol, across days."""
    return views.close_sma(_chart_bars(spark, root, 60), 14).select("sym", "bar", "close", "sma")


def candle_direction_job(spark: SparkSession, root: str) -> DataFrame:
    """Plain and hollow candle colouring per bar."""
    return views.candle_direction(_chart_bars(spark, root, 60)).select(
        "sym", "bar", "open", "close", "plain_up", "hollow_up", "filled")


def dashboard_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Chart view of every symbol over all days with markers at their nearest bars; the summary
    of each symbol's session is written beside it."""
    chart, summary = views.dashboard(_chart_bars(spark, root, 60), _store(spark, root).table("markers"), 14)
    summary.write.parquet(fresh_path(spark, "session-summary"))
    return chart


# --- store maintenance ----------------------------------------------------------------

def store_write_job(spark: SparkSession, root: str) -> DataFrame:
    """The trade store after merging the accepted live bus trades."""
    s = _store(spark, root)
    return maintenance.store_write(spark, s.trades(), feed.ticks_to_trades(s.table("bus_messages")))


def materialize_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Persist every day's trades, quotes and one-minute bars; rows written per table."""
    s = _store(spark, root)
    return maintenance.materialize_day(spark, s.trades(), s.quotes())


def _backfill_inputs(spark: SparkSession, root: str):
    s = _store(spark, root)
    files = s.table("archive_files")
    audit, status = archive.audit_and_status(files, s.table("archive_checksums"))
    return s, files, audit, status


def archive_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    """Load missing symbol-days of the 30 days before 2026-03-12 from verified archives."""
    s, files, audit, status = _backfill_inputs(spark, root)
    result, _, _ = maintenance.archive_backfill(spark, s.table("instruments"), s.trades(), audit, status,
                                                files, DEFAULT_VENUE, "2026-03-12", 30)
    return result


def retention_prune_job(spark: SparkSession, root: str) -> DataFrame:
    """Remove days older than 30 days before 2026-03-12 from every tick and bar table."""
    return maintenance.retention_prune(spark, _dated_tables(spark, root), "2026-03-12", 30)


def _dated_tables(spark: SparkSession, root: str) -> dict[str, tuple[str, DataFrame]]:
    """Folder and rows of every table that is kept by date."""
    s = _store(spark, root)
    return {n: (f"{root}/{n}.parquet", s.table(n)) for n in ("trades", "quotes", "bars_1m", "quote_bars_1m")}


def startup_recovery_job(spark: SparkSession, root: str) -> DataFrame:
    """Prune all tables, then backfill, bridge and fill trades per symbol, as at start-up on 2026-03-12."""
    maintenance.retention_prune(spark, _dated_tables(spark, root), "2026-03-12", 30)
    s, files, audit, status = _backfill_inputs(spark, root)
    hist = history.history_trades(s.table("history_pages"), DEFAULT_VENUE)
    live = feed.ticks_to_trades(s.table("bus_messages"))
    kept, added, report = maintenance.recovery_steps(s.table("instruments"), s.trades(), audit, status,
                                                     files, DEFAULT_VENUE, hist, live, "2026-03-12", 30, 30)
    added = materialize(added)
    after = maintenance.write_touched_dates(spark, kept, added, fresh_path(spark, "recovered-trades"))
    maintenance.write_day_bars(after, added, fresh_path(spark, "recovered-bars"))
    return report


# --- feed health and the tick archive ---------------------------------------------------



def _recorder_verdicts(spark: SparkSession, root: str) -> DataFrame:
    recs = feed.bus_trade_records(_store(spark, root).table("bus_messages"))
    return integrity.dedup_arrival_order(recs)


def stream_feed_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Ten-second feed health figures over the recorder's keep/duplicate verdicts."""
    return pipelines.feed_stats(_recorder_verdicts(spark, root), 10)


def ndjson_archive_sink_job(spark: SparkSession, root: str) -> DataFrame:
    """Kept live trades written as gzipped JSON lines per venue, symbol and UTC day."""
    kept = _recorder_verdicts(spark, root).where("kept")
    lines = pipelines.archive_lines(kept)
    pipelines.write_ndjson_archive(lines, fresh_path(spark, "tick-archive"))
    return lines


# --- inspection tables of the load jobs ---------------------------------------------------

def archive_file_status_job(spark: SparkSession, root: str) -> DataFrame:
    """Every landed archive with whether it loads, and why not: checksum mismatch, not a
    zip, no or several CSV entries, or corrupt data."""
    s = _store(spark, root)
    files = s.table("archive_files")
    audit, status = archive.audit_and_status(files, s.table("archive_checksums"))
    j = audit.join(status.select("file_name", "usable", "reason"), "file_name")
    reason = F.when(~F.col("passed"), F.lit("checksum_mismatch")).otherwise(F.col("reason"))
    return j.select("file_name", "sym", "day", "status", "passed", "usable",
                    (F.col("passed") & F.col("usable")).alias("loadable"), reason.alias("reason"))


def bus_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Rejected bus messages with their reason and original payload."""
    return feed.quarantine(_store(spark, root).table("bus_messages"))


def backfill_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Summary of the archive backfill of the 30 days before 2026-03-12: written and
    skipped days, missing and failed symbol-days, rows loaded."""
    s, files, audit, status = _backfill_inputs(spark, root)
    plan = joins.backfill_plan(s.table("instruments"), s.trades(), files, "2026-03-12", 30)
    loads = maintenance.backfill_loads(plan, audit, status, files, DEFAULT_VENUE)
    result = maintenance.backfill_status(plan, audit, status, loads)
    return maintenance.backfill_summary(result, 30)


# --- keeping bars fresh, backtests and feature quality ---------------------------------------------

def bar_store_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """State of every stored symbol-day of bars; absent and stale ones are rewritten from ticks."""
    s = _store(spark, root)
    reports = [maintenance.refresh_bars(fresh, kept, table, fresh_path(spark, f"refreshed-{table}"))[0] for fresh, kept, table in (
        (bars.trade_bars(s.trades(), 60), s.bars_1m(), "bar"), (bars.quote_bars(s.quotes(), 60), s.quote_bars_1m(), "quoteBar"))]
    return reports[0].unionByName(reports[1])


def single_position_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    """Trade ledger of the imbalance rule, held for five bars, one position per symbol at a time."""
    tb, qb = (materialize(b) for b in feature_bars(spark, root))
    return backtest.single_position_backtest(tb, qb)


def feature_rank_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    """Rank correlation of each model feature with the return 1, 5, 15 and 60 bars ahead."""
    tb, qb = (materialize(b) for b in feature_bars(spark, root))
    rows = [features.feature_table(tb, qb, h=h).withColumn("h", F.lit(h)) for h in (1, 5, 15, 60)]
    return ranks.rank_correlation(functools.reduce(DataFrame.unionByName, rows), research.DEFAULT_FEATURES).select(
        "sym", "feature", "h", "n", "rank_corr")


def experiment_sweep_job(spark: SparkSession, root: str) -> DataFrame:
    """Walk-forward results of the imbalance rule for 16 combinations of bar width, horizon and cost,
    written as a table."""
    tb, qb = (materialize(b) for b in feature_bars(spark, root, 60))
    path = fresh_path(spark, "sweep-results")
    sweep.parameter_sweep(tb, qb).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def forecast_latest_bars_job(spark: SparkSession, root: str) -> DataFrame:
    """Label forecast of each symbol's newest bar by a model of its whole labelled history, saved as a table."""
    return forecast.train_and_forecast(*feature_bars(spark, root), fresh_path(spark, "label-models"))


# --- what followed a trade or a bar ---------------------------------------------------------------

def trade_cost_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Spreads paid and price impact per symbol-day, from the quotes at each trade and a minute later."""
    s = _store(spark, root)
    return outcomes.trade_cost_report(s.trades(), s.quotes())


def barrier_labels_job(spark: SparkSession, root: str) -> DataFrame:
    """Every one-minute bar with what the trades of the next hour reach first: 0.2 % up, 0.2 % down or neither."""
    return outcomes.barrier_labels(_store(spark, root).trades())
