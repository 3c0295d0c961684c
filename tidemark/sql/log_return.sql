-- Log return of each one-minute bar's close over the previous bar of the same symbol-day.
SELECT sym, day, bar, close,
       CASE WHEN close / nullif(lag(close) OVER w, 0) > 0
            THEN ln(close / nullif(lag(close) OVER w, 0)) END AS ret
FROM ({{trade_bars}})
WINDOW w AS (PARTITION BY sym, day ORDER BY bar)
