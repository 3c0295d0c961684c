-- Three-way label of the one-bar forward return against a cost of 0.002.
SELECT sym, day, bar, fwdRet,
       CAST(CASE WHEN fwdRet > 0.002 THEN 1 WHEN fwdRet < -0.002 THEN -1
                 WHEN fwdRet IS NOT NULL THEN 0 END AS INTEGER) AS label
FROM ({{forward_return}})
