-- One-minute OHLCV and order-flow bars per symbol and UTC day from deduplicated trades.
WITH b AS (
    SELECT sym,
           CAST(make_timestamp(epoch_us(time)) AS DATE) AS day,
           time - to_microseconds(((epoch_us(time) - 946684800000000) % 60000000 + 60000000) % 60000000) AS bar,
           time, tradeID, price, qty, buyerMaker
    FROM ({{_unique_trades_for_bars}})
)
SELECT sym, day, bar,
       first(price ORDER BY time, tradeID) AS open,
       max(price) AS high,
       min(price) AS low,
       last(price ORDER BY time, tradeID) AS close,
       sum(qty * price) / nullif(sum(qty), 0) AS vwap,
       sum(qty) AS vol,
       count(*) AS trades,
       sum(CASE WHEN NOT buyerMaker THEN qty ELSE 0 END) AS buyVol,
       sum(CASE WHEN buyerMaker THEN qty ELSE 0 END) AS sellVol,
       (sum(CASE WHEN NOT buyerMaker THEN qty ELSE 0 END)
        - sum(CASE WHEN buyerMaker THEN qty ELSE 0 END)) / nullif(sum(qty), 0) AS imbalance
FROM b
GROUP BY sym, day, bar
