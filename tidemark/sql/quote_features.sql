-- Derived measures for every stored one-minute quote bar, one per (sym, time).
WITH q AS (
    SELECT * FROM quote_bars_1m
    QUALIFY row_number() OVER (PARTITION BY sym, time
        ORDER BY bid, ask, bidSize, askSize, date NULLS FIRST) = 1
)
SELECT sym, time, bid, ask, bidSize, askSize,
       (bid + ask) / 2 AS mid,
       ask - bid AS spread,
       (bid * askSize + ask * bidSize) / nullif(bidSize + askSize, 0) AS micro,
       (bidSize - askSize) / nullif(bidSize + askSize, 0) AS qimb
FROM q
