-- One-minute trade bars left-joined with the quote bar of the same symbol, day and bucket.
SELECT tb.sym, tb.day, tb.bar, tb.open, tb.high, tb.low, tb.close, tb.vwap, tb.vol, tb.trades,
       tb.buyVol, tb.sellVol, tb.imbalance,
       qb.bid, qb.ask, qb.bidSize, qb.askSize, qb.mid, qb.spread, qb.micro, qb.qimb
FROM ({{trade_bars}}) tb
LEFT JOIN ({{quote_bars}}) qb ON tb.sym = qb.sym AND tb.day = qb.day AND tb.bar = qb.bar
