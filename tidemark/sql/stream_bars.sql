-- One-minute trade bars of the live bus under a 10-minute watermark, closed buckets only.
WITH t AS (
    SELECT t.*, b.batch FROM ({{ticks_to_trades}}) t JOIN ({{_bus_batches}}) b ON t.seq = b.seq
), mx AS (
    SELECT batch, max(time) AS mt FROM t GROUP BY batch
), wm AS (
    SELECT batch, max(mt) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  - INTERVAL 10 MINUTE AS wm
    FROM mx
), u AS (
    SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY sym, tradeID ORDER BY seq) = 1
), kept AS (
    SELECT u.* FROM u JOIN wm ON u.batch = wm.batch WHERE wm.wm IS NULL OR u.time >= wm.wm
), fin AS (
    SELECT max(time) - INTERVAL 10 MINUTE AS fw FROM t
), b AS (
    SELECT sym, time - to_microseconds(((epoch_us(time) - 946684800000000) % 60000000 + 60000000) % 60000000) AS bar,
           time, tradeID, price, qty, buyerMaker
    FROM kept
)
SELECT sym, bar,
       first(price ORDER BY time, tradeID) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY time, tradeID) AS close,
       sum(qty * price) / nullif(sum(qty), 0) AS vwap, sum(qty) AS vol, count(*) AS trades,
       sum(CASE WHEN NOT buyerMaker THEN qty ELSE 0 END) AS buyVol,
       sum(CASE WHEN buyerMaker THEN qty ELSE 0 END) AS sellVol,
       (sum(CASE WHEN NOT buyerMaker THEN qty ELSE 0 END) - sum(CASE WHEN buyerMaker THEN qty ELSE 0 END))
           / nullif(sum(qty), 0) AS imbalance
FROM b, fin
WHERE bar + INTERVAL 60 SECOND <= fin.fw
GROUP BY sym, bar
