-- Stored one-minute trade bars coarsened to five-minute bars per symbol and UTC day.
WITH b AS (
    SELECT * FROM bars_1m
    QUALIFY row_number() OVER (PARTITION BY sym, time
        ORDER BY close, vol, open, high, low, vwap, trades, buyVol, sellVol, imbalance, date NULLS FIRST) = 1
), g AS (
    SELECT *, CAST(make_timestamp(epoch_us(time)) AS DATE) AS day,
           time - to_microseconds(((epoch_us(time) - 946684800000000) % 300000000 + 300000000) % 300000000) AS bar
    FROM b
)
SELECT sym, day, bar,
       first(open ORDER BY time) AS open,
       max(high) AS high,
       min(low) AS low,
       last(close ORDER BY time) AS close,
       sum(vol * vwap) / nullif(sum(vol), 0) AS vwap,
       sum(vol) AS vol,
       CAST(sum(trades) AS BIGINT) AS trades,
       sum(buyVol) AS buyVol,
       sum(sellVol) AS sellVol,
       (sum(buyVol) - sum(sellVol)) / nullif(sum(vol), 0) AS imbalance
FROM g
GROUP BY sym, day, bar
