-- Bars left after dropping each symbol-day's first 20 and last bar.
WITH p AS (
    SELECT sym, day, bar,
           CAST(row_number() OVER (PARTITION BY sym, day ORDER BY bar) AS INTEGER) AS position,
           CAST(count(*) OVER (PARTITION BY sym, day) AS INTEGER) AS n
    FROM ({{trade_bars}})
)
SELECT sym, day, bar, position, n FROM p WHERE position > 20 AND position <= n - 1
