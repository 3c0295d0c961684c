-- One-minute quote bars of the live bus under a 10-minute watermark, closed buckets only.
WITH q AS (
    SELECT q.*, b.batch FROM ({{ticks_to_quotes}}) q JOIN ({{_bus_batches}}) b ON q.seq = b.seq
), mx AS (
    SELECT batch, max(time) AS mt FROM q GROUP BY batch
), wm AS (
    SELECT batch, max(mt) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  - INTERVAL 10 MINUTE AS wm
    FROM mx
), u AS (
    SELECT * FROM q QUALIFY row_number() OVER (PARTITION BY sym, updateID ORDER BY seq) = 1
), kept AS (
    SELECT u.* FROM u JOIN wm ON u.batch = wm.batch WHERE wm.wm IS NULL OR u.time >= wm.wm
), fin AS (
    SELECT max(time) - INTERVAL 10 MINUTE AS fw FROM q
), b AS (
    SELECT sym, time - to_microseconds(((epoch_us(time) - 946684800000000) % 60000000 + 60000000) % 60000000) AS bar,
           time, updateID, bid, ask, bidSize, askSize
    FROM kept
), l AS (
    SELECT b.* FROM b, fin WHERE bar + INTERVAL 60 SECOND <= fin.fw
    QUALIFY row_number() OVER (PARTITION BY sym, bar ORDER BY time DESC, updateID DESC) = 1
)
SELECT sym, bar, bid, ask, bidSize, askSize, (bid + ask) / 2 AS mid, ask - bid AS spread,
       (bid * askSize + ask * bidSize) / nullif(bidSize + askSize, 0) AS micro,
       (bidSize - askSize) / nullif(bidSize + askSize, 0) AS qimb
FROM l
