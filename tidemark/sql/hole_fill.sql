-- History trades filling the holes inside each symbol's stored id sequence.
WITH g AS ({{trade_id_gaps}}), h AS ({{_history_trades}})
SELECT h.sym, h.tradeID, g.gap_start, h.time, h.price, h.qty, h.buyerMaker
FROM h JOIN g ON h.sym = g.sym AND h.tradeID BETWEEN g.gap_start AND g.gap_end
