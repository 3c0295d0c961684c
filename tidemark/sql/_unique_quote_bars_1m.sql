-- One stored one-minute quote bar per (sym, time): the copy first by (bid, ask, bidSize, askSize).
SELECT * FROM quote_bars_1m
QUALIFY row_number() OVER (PARTITION BY sym, time
    ORDER BY bid, ask, bidSize, askSize, date NULLS FIRST) = 1
