-- One stored one-minute trade bar per (sym, time): the copy first by (close, vol).
SELECT * FROM bars_1m
QUALIFY row_number() OVER (PARTITION BY sym, time
    ORDER BY close, vol, open, high, low, vwap, trades, buyVol, sellVol, imbalance, date NULLS FIRST) = 1
