-- Stored one-minute bars of each symbol-day against bars built from the stored ticks.
WITH f AS (
    SELECT 'bar' AS table_name, sym, bar AS time, [open, high, low, close, vwap, vol, trades, buyVol, sellVol, imbalance] AS v
    FROM ({{trade_bars}})
    UNION ALL
    SELECT 'quoteBar', sym, bar, [bid, ask, bidSize, askSize] FROM ({{quote_bars}})
), s AS (
    SELECT 'bar' AS table_name, sym, time, [open, high, low, close, vwap, vol, trades, buyVol, sellVol, imbalance] AS v FROM bars_1m
    UNION ALL
    SELECT 'quoteBar', sym, time, [bid, ask, bidSize, askSize] FROM quote_bars_1m
), m AS (
    SELECT coalesce(f.table_name, s.table_name) AS table_name, coalesce(f.sym, s.sym) AS sym, coalesce(f.time, s.time) AS time,
           bool_or(f.v IS NOT NULL) AS fresh, bool_or(s.v IS NOT NULL) AS stored,
           bool_or(f.v IS NOT NULL AND s.v IS NOT NULL AND len(list_filter(list_zip(s.v, f.v), lambda p:
               (p[1] IS NULL) <> (p[2] IS NULL) OR coalesce(abs(p[1] - p[2]) > 1e-9 * greatest(1, abs(p[1])), false))) > 0) AS changed
    FROM f FULL JOIN s ON f.table_name = s.table_name AND f.sym = s.sym AND f.time = s.time
    GROUP BY ALL
), d AS (
    SELECT table_name, sym, CAST(make_timestamp(epoch_us(time)) AS DATE) AS day,
           count(*) FILTER (WHERE fresh) AS fresh_bars, count(*) FILTER (WHERE stored) AS stored_bars,
           count(*) FILTER (WHERE fresh AND NOT stored) AS missing, count(*) FILTER (WHERE stored AND NOT fresh) AS extra,
           count(*) FILTER (WHERE changed) AS changed
    FROM m GROUP BY ALL
)
SELECT *, CASE WHEN fresh_bars = 0 THEN 'no_ticks' WHEN stored_bars = 0 THEN 'absent'
               WHEN missing + extra + changed > 0 THEN 'stale' ELSE 'current' END AS status
FROM d
