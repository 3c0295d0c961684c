-- The trade store after merging the accepted live bus trades (stored copies win).
WITH new AS (
    SELECT time, sym, venue, tradeID, price, qty, eventTime, buyerMaker, date FROM ({{ticks_to_trades}})
),
stored AS (
    SELECT make_timestamp(epoch_us(time)) AS time, sym, venue, tradeID, price, qty,
           make_timestamp(epoch_us(eventTime)) AS eventTime, buyerMaker, date
    FROM trades
),
touched AS (SELECT DISTINCT date FROM new),
untouched AS (SELECT * FROM stored WHERE date NOT IN (SELECT date FROM touched)),
cand AS (
    SELECT * REPLACE (CAST(time AS DATE) AS date), 0 AS rnk FROM stored WHERE date IN (SELECT date FROM touched)
    UNION ALL SELECT *, 1 AS rnk FROM new
),
best AS (
    SELECT * FROM cand
    QUALIFY row_number() OVER (PARTITION BY date, sym, tradeID
        ORDER BY rnk, time, price, qty, eventTime NULLS FIRST, venue NULLS FIRST, buyerMaker NULLS FIRST) = 1
)
SELECT time, sym, venue, tradeID, price, qty, eventTime, buyerMaker, date FROM untouched
UNION ALL
SELECT time, sym, venue, tradeID, price, qty, eventTime, buyerMaker, date FROM best
