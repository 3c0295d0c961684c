-- Mean order-flow imbalance over the last 20 bars of a symbol-day.
SELECT sym, day, bar, imbalance,
       avg(imbalance) OVER (PARTITION BY sym, day ORDER BY bar
                            ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS imbAvg
FROM ({{trade_bars}})
