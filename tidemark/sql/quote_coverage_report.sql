-- Per symbol and UTC day quality report of the quote store.
WITH q AS (
    SELECT *, CAST(make_timestamp(epoch_us(time)) AS DATE) AS day FROM quotes
), full_rows AS (
    SELECT time, sym, venue, updateID, bid, bidSize, ask, askSize, date, day, count(*) AS c
    FROM q GROUP BY ALL
), per_id AS (
    SELECT sym, day, updateID, sum(c) AS n, count(*) AS versions
    FROM full_rows GROUP BY sym, day, updateID
), stored AS (
    SELECT sym, day, CAST(sum(n) AS BIGINT) AS rows, count(*) AS ids,
           CAST(sum(n) - sum(versions) AS BIGINT) AS repeated_rows,
           count(*) FILTER (WHERE versions >= 2) AS conflicting_ids
    FROM per_id GROUP BY sym, day
), kept AS (
    SELECT *, CAST(make_timestamp(epoch_us(time)) AS DATE) AS day FROM ({{_unique_quotes}})
), book AS (
    SELECT sym, day,
           count(*) FILTER (WHERE ask < bid) AS crossed,
           count(*) FILTER (WHERE ask = bid) AS locked,
           count(*) FILTER (WHERE bidSize IS NULL OR askSize IS NULL OR bidSize <= 0 OR askSize <= 0)
               AS empty_size,
           count(*) FILTER (WHERE bid IS NULL OR ask IS NULL) AS null_price
    FROM kept GROUP BY sym, day
), ordered AS (
    SELECT sym, day, time,
           max(time) OVER (PARTITION BY sym ORDER BY updateID
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM kept WHERE sym IS NOT NULL AND updateID IS NOT NULL
), steps AS (
    SELECT sym, day,
           count(*) FILTER (WHERE time < latest) AS clock_steps_back,
           max(CASE WHEN time < latest THEN (epoch_us(latest) - epoch_us(time)) / 1000.0 END)
               AS max_step_back_ms
    FROM ordered GROUP BY sym, day
)
SELECT s.sym, s.day, s.rows, s.ids, s.repeated_rows, s.conflicting_ids,
       coalesce(b.crossed, 0) AS crossed, coalesce(b.locked, 0) AS locked,
       coalesce(b.empty_size, 0) AS empty_size, coalesce(b.null_price, 0) AS null_price,
       coalesce(t.clock_steps_back, 0) AS clock_steps_back, t.max_step_back_ms
FROM stored s
LEFT JOIN book b ON b.sym IS NOT DISTINCT FROM s.sym AND b.day IS NOT DISTINCT FROM s.day
LEFT JOIN steps t ON t.sym IS NOT DISTINCT FROM s.sym AND t.day IS NOT DISTINCT FROM s.day
