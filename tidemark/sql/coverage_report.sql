-- Per symbol and UTC day quality report of the trade store.
WITH t AS (
    SELECT *, CAST(make_timestamp(epoch_us(time)) AS DATE) AS day FROM trades
), full_rows AS (
    SELECT time, sym, venue, tradeID, price, qty, eventTime, buyerMaker, date, day, count(*) AS c
    FROM t GROUP BY ALL
), per_id AS (
    SELECT sym, day, tradeID, sum(c) AS n, count(*) AS versions,
           sum(CASE WHEN date <> day THEN c ELSE 0 END) AS misfiled,
           sum(CASE WHEN eventTime IS NULL THEN c ELSE 0 END) AS nullev
    FROM full_rows GROUP BY sym, day, tradeID
)
SELECT sym, day,
       CAST(sum(n) AS BIGINT) AS rows,
       count(*) AS ids,
       CAST(sum(n) - sum(versions) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE versions >= 2) AS conflicting_ids,
       max(tradeID) - min(tradeID) + 1 - count(*) AS missing_ids,
       CAST(sum(misfiled) AS BIGINT) AS misfiled,
       CAST(sum(nullev) AS BIGINT) AS null_event_time
FROM per_id
GROUP BY sym, day
