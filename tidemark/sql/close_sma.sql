-- 14-bar simple moving average of closes per symbol, running across days.
SELECT sym, bar, close,
       CASE WHEN row_number() OVER w >= 14
            THEN avg(close) OVER (PARTITION BY sym ORDER BY bar ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS sma
FROM ({{bars_with_fallback}})
WINDOW w AS (PARTITION BY sym ORDER BY bar)
