-- Ten-second feed health figures over the recorder's verdicts.
WITH w AS (
    SELECT make_timestamp((epoch_us(arrival) - ((epoch_us(arrival) % 10000000) + 10000000) % 10000000)) AS window_start,
           kept, venue, symbol
    FROM ({{_recorder}})
), g AS (
    SELECT window_start,
           count(*) FILTER (WHERE kept) AS accepted,
           count(*) FILTER (WHERE NOT kept) AS duplicates,
           count(DISTINCT CASE WHEN kept THEN venue || chr(1) || symbol END) AS symbols
    FROM w GROUP BY window_start
)
SELECT window_start, accepted, duplicates, accepted / 10.0 AS rate,
       CAST(sum(accepted) OVER (ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_accepted,
       CAST(sum(duplicates) OVER (ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_duplicates,
       symbols
FROM g
