-- Complete feature rows, numbered per symbol in (day, bar) order.
WITH k AS (
    SELECT * FROM ({{feature_table}})
    WHERE ret IS NOT NULL AND NOT isnan(ret) AND rvol IS NOT NULL AND NOT isnan(rvol)
      AND imbAvg IS NOT NULL AND NOT isnan(imbAvg) AND imbalance IS NOT NULL AND NOT isnan(imbalance)
      AND qimb IS NOT NULL AND NOT isnan(qimb) AND spread IS NOT NULL AND NOT isnan(spread)
      AND vol IS NOT NULL AND NOT isnan(vol) AND trades IS NOT NULL
      AND label IS NOT NULL AND fwdRet IS NOT NULL AND NOT isnan(fwdRet)
)
SELECT sym, day, bar, row_number() OVER (PARTITION BY sym ORDER BY day, bar) - 1 AS idx,
       ret, rvol, imbAvg, imbalance, qimb, spread, vol, CAST(trades AS DOUBLE) AS trades, label, fwdRet
FROM k
