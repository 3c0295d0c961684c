-- Every stored trade row with all columns.
SELECT time, sym, venue, tradeID, price, qty, eventTime, buyerMaker, date FROM trades
