-- New bus ticks strictly above the stored high-water id of their symbol, one per id (smallest seq).
WITH ticks AS (
    SELECT 'trade' AS kind, sym, tradeID AS id, seq, time FROM ({{ticks_to_trades}})
    UNION ALL
    SELECT 'quote' AS kind, sym, updateID AS id, seq, time FROM ({{ticks_to_quotes}})
), hw AS ({{high_water_ids}}),
floors AS (
    SELECT sym, 'trade' AS kind, max_trade_id AS floor FROM hw
    UNION ALL SELECT sym, 'quote' AS kind, max_update_id AS floor FROM hw
), above AS (
    SELECT t.* FROM ticks t LEFT JOIN floors f ON t.kind = f.kind AND t.sym = f.sym
    WHERE f.floor IS NULL OR t.id > f.floor
)
SELECT kind, sym, id, min(seq) AS seq, arg_min(time, seq) AS time FROM above GROUP BY kind, sym, id
