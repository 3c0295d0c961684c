-- Population deviation of log returns over the last 20 bars of a symbol-day.
SELECT sym, day, bar, ret,
       stddev_pop(ret) OVER (PARTITION BY sym, day ORDER BY bar
                             ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS rvol
FROM ({{log_return}})
