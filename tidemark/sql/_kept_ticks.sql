-- Live ticks kept above per-(kind, sym) floors: the stored high-water id raised, batch by
-- batch, to the largest id seen in earlier batches; one per id, the smallest seq.
WITH ticks AS (
    SELECT 'trade' AS kind, sym, tradeID AS id, seq, time, price, qty FROM ({{ticks_to_trades}})
    UNION ALL
    SELECT 'quote' AS kind, sym, updateID AS id, seq, time, NULL, NULL FROM ({{ticks_to_quotes}})
), tb AS (
    SELECT t.*, b.batch FROM ticks t JOIN ({{_bus_batches}}) b ON t.seq = b.seq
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
)
SELECT * FROM x
WHERE floor_before IS NULL OR id > floor_before
QUALIFY row_number() OVER (PARTITION BY kind, sym, id ORDER BY seq) = 1
