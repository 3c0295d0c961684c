-- Feature rows over the whole stored date range (first to last stored trade date).
SELECT *
FROM ({{feature_table}})
WHERE day BETWEEN (SELECT min(date) FROM trades) AND (SELECT max(date) FROM trades)
