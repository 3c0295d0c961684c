-- Stored rows, distinct ids and id range per symbol and stored date.
SELECT sym, date,
       count(*) AS rows,
       count(DISTINCT tradeID) AS distinct_ids,
       min(tradeID) AS min_id,
       max(tradeID) AS max_id
FROM trades
GROUP BY sym, date
