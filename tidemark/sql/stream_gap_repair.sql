-- Per batch and symbol, the id range skipped past the floor and how much history covers it.
WITH g AS (
    SELECT batch, sym, max(floor_before) AS fb, min(id) AS first_id
    FROM ({{_kept_ticks}}) WHERE kind = 'trade' GROUP BY batch, sym
), gaps AS (
    SELECT batch, sym, fb + 1 AS gap_start, first_id - 1 AS gap_end FROM g
    WHERE fb IS NOT NULL AND first_id > fb + 1
), h AS ({{_history_trades}})
SELECT gaps.batch, gaps.sym, gaps.gap_start, gaps.gap_end, count(DISTINCT h.tradeID) AS bridged
FROM gaps LEFT JOIN h ON h.sym = gaps.sym AND h.tradeID BETWEEN gaps.gap_start AND gaps.gap_end
GROUP BY gaps.batch, gaps.sym, gaps.gap_start, gaps.gap_end
