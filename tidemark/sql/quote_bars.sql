-- Last best bid/ask per symbol, UTC day and one-minute bucket, with derived measures.
WITH b AS (
    SELECT sym, CAST(make_timestamp(epoch_us(time)) AS DATE) AS day,
           time - to_microseconds(((epoch_us(time) - 946684800000000) % 60000000 + 60000000) % 60000000) AS bar,
           time, updateID, bid, ask, bidSize, askSize
    FROM ({{_unique_quotes_for_bars}})
), l AS (
    SELECT * FROM b
    QUALIFY row_number() OVER (PARTITION BY sym, day, bar ORDER BY time DESC, updateID DESC) = 1
)
SELECT sym, day, bar, bid, ask, bidSize, askSize,
       (bid + ask) / 2 AS mid,
       ask - bid AS spread,
       (bid * askSize + ask * bidSize) / nullif(bidSize + askSize, 0) AS micro,
       (bidSize - askSize) / nullif(bidSize + askSize, 0) AS qimb
FROM l
