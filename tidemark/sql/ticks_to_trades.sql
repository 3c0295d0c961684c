-- Accepted bus trades as stored-trade rows (epochs above 1e14 are microseconds).
WITH t AS (
    SELECT seq, symbol, venue, trade_id, price, qty, is_buyer_maker,
           CAST(trunc(trade_ts) AS BIGINT) AS tt, CAST(trunc(event_ts) AS BIGINT) AS et
    FROM ({{_bus}})
    WHERE starts_with(topic, 'ticks/') AND reason IS NULL
), m AS (
    SELECT *,
           CASE WHEN tt > 100000000000000 THEN (tt - ((tt % 1000) + 1000) % 1000) // 1000 ELSE tt END AS tms,
           CASE WHEN et > 100000000000000 THEN (et - ((et % 1000) + 1000) % 1000) // 1000 ELSE et END AS ems
    FROM t
)
SELECT seq, make_timestamp(tms * 1000) AS time, symbol AS sym, venue, trade_id AS tradeID, price, qty,
       make_timestamp(ems * 1000) AS eventTime, is_buyer_maker AS buyerMaker,
       CAST(make_timestamp(tms * 1000) AS DATE) AS date
FROM m
