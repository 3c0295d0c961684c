-- Days that became current in seq order, the record that closed each, and rows landed per day.
WITH k AS (
    SELECT kind, seq, CAST(make_timestamp(epoch_us(time)) AS DATE) AS day FROM ({{_kept_ticks}})
), firsts AS (
    SELECT day, min(seq) AS first_seq FROM k GROUP BY day
), adv AS (
    SELECT f.day, f.first_seq FROM firsts f
    WHERE f.day > coalesce((SELECT max(f2.day) FROM firsts f2 WHERE f2.first_seq < f.first_seq), DATE '0001-01-01')
), chain AS (
    SELECT day, lead(first_seq) OVER (ORDER BY first_seq) AS closed_by_seq FROM adv
), counts AS (
    SELECT day, count(*) FILTER (WHERE kind = 'trade') AS trade_rows,
           count(*) FILTER (WHERE kind = 'quote') AS quote_rows
    FROM k GROUP BY day
)
SELECT chain.day, chain.closed_by_seq, coalesce(counts.trade_rows, 0) AS trade_rows,
       coalesce(counts.quote_rows, 0) AS quote_rows
FROM chain LEFT JOIN counts ON chain.day = counts.day
