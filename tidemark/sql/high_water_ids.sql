-- Highest stored trade id and quote id per symbol.
SELECT coalesce(t.sym, q.sym) AS sym, t.max_trade_id, q.max_update_id
FROM (SELECT sym, max(tradeID) AS max_trade_id FROM trades GROUP BY sym) t
FULL OUTER JOIN (SELECT sym, max(updateID) AS max_update_id FROM quotes GROUP BY sym) q
    ON t.sym = q.sym
