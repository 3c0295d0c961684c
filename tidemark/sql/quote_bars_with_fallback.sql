-- One-minute quote bars per symbol-day: stored quote bars where the day is stored, else raw quotes.
WITH s AS (
    SELECT *, CAST(make_timestamp(epoch_us(time)) AS DATE) AS day,
           time - to_microseconds(((epoch_us(time) - 946684800000000) % 60000000 + 60000000) % 60000000) AS bar
    FROM ({{_unique_quote_bars_1m}})
), covered AS (
    SELECT DISTINCT sym, day FROM s
), last_stored AS (
    SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY sym, day, bar ORDER BY time DESC) = 1
), stored AS (
    SELECT sym, day, bar, bid, ask, bidSize, askSize,
           (bid + ask) / 2 AS mid, ask - bid AS spread,
           (bid * askSize + ask * bidSize) / nullif(bidSize + askSize, 0) AS micro,
           (bidSize - askSize) / nullif(bidSize + askSize, 0) AS qimb,
           'stored' AS source
    FROM last_stored
), raw AS (
    SELECT r.*, 'raw' AS source FROM ({{quote_bars}}) r
    WHERE NOT EXISTS (SELECT 1 FROM covered c WHERE c.sym = r.sym AND c.day = r.day)
)
SELECT * FROM stored
UNION ALL
SELECT * FROM raw
