-- Holes between consecutive distinct stored trade ids per symbol.
WITH ids AS (
    SELECT sym, tradeID, min(time) AS time FROM trades GROUP BY sym, tradeID
), seq AS (
    SELECT sym, tradeID, time,
           lag(tradeID) OVER (PARTITION BY sym ORDER BY tradeID) AS prev_id,
           lag(time) OVER (PARTITION BY sym ORDER BY tradeID) AS prev_time
    FROM ids
)
SELECT sym, prev_id + 1 AS gap_start, tradeID - 1 AS gap_end, tradeID - prev_id - 1 AS missing,
       prev_time AS before_time, time AS after_time
FROM seq
WHERE prev_id IS NOT NULL AND tradeID > prev_id + 1
