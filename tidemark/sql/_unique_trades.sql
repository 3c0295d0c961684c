-- One stored trade per (sym, tradeID): the copy first by (time, price, qty), then the rest.
SELECT * FROM trades
QUALIFY row_number() OVER (PARTITION BY sym, tradeID
    ORDER BY time, price, qty, venue NULLS FIRST, eventTime NULLS FIRST,
             buyerMaker NULLS FIRST, date NULLS FIRST) = 1
