-- Stored one-minute quote bars coarsened to five minutes: the latest bar per bucket.
WITH q AS (
    SELECT * FROM quote_bars_1m
    QUALIFY row_number() OVER (PARTITION BY sym, time
        ORDER BY bid, ask, bidSize, askSize, date NULLS FIRST) = 1
), g AS (
    SELECT *, CAST(make_timestamp(epoch_us(time)) AS DATE) AS day,
           time - to_microseconds(((epoch_us(time) - 946684800000000) % 300000000 + 300000000) % 300000000) AS bar
    FROM q
), l AS (
    SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY sym, day, bar ORDER BY time DESC) = 1
)
SELECT sym, day, bar, bid, ask, bidSize, askSize,
       (bid + ask) / 2 AS mid,
       ask - bid AS spread,
       (bid * askSize + ask * bidSize) / nullif(bidSize + askSize, 0) AS micro,
       (bidSize - askSize) / nullif(bidSize + askSize, 0) AS qimb
FROM l
