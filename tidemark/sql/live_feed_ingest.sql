-- Rows the live path adds: kept envelope ticks above per-(kind, sym) floors, plus history
-- trades bridging each batch's jump past the trade floor.
WITH b AS (
    SELECT seq, (row_number() OVER (ORDER BY seq) - 1) // 5000 AS batch FROM feed_envelopes
), ticks AS (
    SELECT 'trade' AS kind, symbol AS sym, trade_id AS id, seq,
           make_timestamp((CASE WHEN trade_ts > 100000000000000
                                THEN (trade_ts - ((trade_ts % 1000) + 1000) % 1000) // 1000 ELSE trade_ts END) * 1000) AS time,
           price, qty, NULL::DOUBLE AS bid, NULL::DOUBLE AS ask
    FROM ({{normalize_trades}})
    UNION ALL
    SELECT 'quote' AS kind, symbol AS sym, update_id AS id, seq, make_timestamp(recv_ts * 1000) AS time,
           NULL::DOUBLE, NULL::DOUBLE, bid, ask
    FROM ({{normalize_quotes}})
), tb AS (
    SELECT t.*, b.batch FROM ticks t JOIN b ON t.seq = b.seq
), hw AS ({{high_water_ids}}),
floors AS (
    SELECT sym, 'trade' AS kind, max_trade_id AS floor FROM hw
    UNION ALL SELECT sym, 'quote' AS kind, max_update_id AS floor FROM hw
), per AS (
    SELECT kind, sym, batch, max(id) AS mx FROM tb GROUP BY kind, sym, batch
), fl AS (
    SELECT kind, sym, batch,
           max(mx) OVER (PARTITION BY kind, sym ORDER BY batch
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
    FROM per
), x AS (
    SELECT tb.*,
           CASE WHEN f.floor IS NULL THEN fl.prev_max WHEN fl.prev_max IS NULL THEN f.floor
                ELSE greatest(f.floor, fl.prev_max) END AS floor_before
    FROM tb JOIN fl ON tb.kind = fl.kind AND tb.sym = fl.sym AND tb.batch = fl.batch
    LEFT JOIN floors f ON tb.kind = f.kind AND tb.sym = f.sym
), kept AS (
    SELECT * FROM x WHERE floor_before IS NULL OR id > floor_before
    QUALIFY row_number() OVER (PARTITION BY kind, sym, id ORDER BY seq) = 1
), g AS (
    SELECT batch, sym, max(floor_before) AS fb, min(id) AS first_id FROM kept WHERE kind = 'trade'
    GROUP BY batch, sym
), gaps AS (
    SELECT sym, fb + 1 AS gap_start, first_id - 1 AS gap_end FROM g WHERE fb IS NOT NULL AND first_id > fb + 1
), h AS ({{_history_trades}})
SELECT kind, sym, id, time, price, qty, bid, ask, CAST(time AS DATE) AS date, 'live' AS source FROM kept
UNION ALL
SELECT 'trade', h.sym, h.tradeID, h.time, h.price, h.qty, NULL, NULL, CAST(h.time AS DATE), 'history'
FROM h JOIN gaps ON h.sym = gaps.sym AND h.tradeID BETWEEN gaps.gap_start AND gaps.gap_end
