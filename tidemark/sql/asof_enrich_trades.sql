-- Every trade with the latest quote of its symbol at or before its time (ties: highest updateID).
WITH u AS (
    SELECT sym, time, 1 AS side, tradeID AS id, tradeID, venue, price, qty, buyerMaker,
           NULL::STRUCT(quoteTime TIMESTAMPTZ, updateID BIGINT, bid DOUBLE, bidSize DOUBLE,
                        ask DOUBLE, askSize DOUBLE) AS qv
    FROM ({{_unique_trades}})
    UNION ALL
    SELECT sym, time, 0 AS side, updateID AS id, NULL, NULL, NULL, NULL, NULL,
           struct_pack(quoteTime := time, updateID := updateID, bid := bid, bidSize := bidSize,
                       ask := ask, askSize := askSize)
    FROM ({{_unique_quotes_for_bars}})
), m AS (
    SELECT *, last_value(qv IGNORE NULLS) OVER (PARTITION BY sym ORDER BY time, side, id
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mq
    FROM u
)
SELECT sym, tradeID, time, venue, price, qty, buyerMaker,
       mq.quoteTime AS quoteTime, mq.updateID AS updateID, mq.bid AS bid, mq.bidSize AS bidSize,
       mq.ask AS ask, mq.askSize AS askSize
FROM m WHERE side = 1
