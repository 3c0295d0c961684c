-- Plain and hollow candle colouring per bar, per symbol across days.
SELECT sym, bar, open, close,
       close >= open AS plain_up,
       close >= coalesce(lag(close) OVER (PARTITION BY sym ORDER BY bar), open) AS hollow_up,
       close < open AS filled
FROM ({{bars_with_fallback}})
