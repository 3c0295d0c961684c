-- One trade per (sym, tradeID) with the columns bars read: the copy first by
-- (time, price, qty), then buyerMaker.
SELECT time, sym, tradeID, price, qty, buyerMaker FROM trades
QUALIFY row_number() OVER (PARTITION BY sym, tradeID
    ORDER BY time NULLS FIRST, price NULLS FIRST, qty NULLS FIRST, buyerMaker NULLS FIRST) = 1
