-- One-minute trade bars per symbol-day: stored bars where the day is stored, else raw trades.
WITH s AS (
    SELECT *, CAST(make_timestamp(epoch_us(time)) AS DATE) AS day,
           time - to_microseconds(((epoch_us(time) - 946684800000000) % 60000000 + 60000000) % 60000000) AS bar
    FROM ({{_unique_bars_1m}})
), covered AS (
    SELECT DISTINCT sym, day FROM s
), stored AS (
    SELECT sym, day, bar,
           first(open ORDER BY time) AS open, max(high) AS high, min(low) AS low,
           last(close ORDER BY time) AS close,
           sum(vol * vwap) / nullif(sum(vol), 0) AS vwap, sum(vol) AS vol,
           CAST(sum(trades) AS BIGINT) AS trades, sum(buyVol) AS buyVol, sum(sellVol) AS sellVol,
           (sum(buyVol) - sum(sellVol)) / nullif(sum(vol), 0) AS imbalance,
           'stored' AS source
    FROM s GROUP BY sym, day, bar
), raw AS (
    SELECT r.*, 'raw' AS source FROM ({{trade_bars}}) r
    WHERE NOT EXISTS (SELECT 1 FROM covered c WHERE c.sym = r.sym AND c.day = r.day)
)
SELECT * FROM stored
UNION ALL
SELECT * FROM raw
