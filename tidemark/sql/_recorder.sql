-- Trade messages the recorder considers, with its keep/duplicate verdict in arrival order.
WITH r AS (
    SELECT seq, arrival, payload, venue, symbol, trade_id, trade_ts
    FROM ({{_bus}})
    WHERE starts_with(topic, 'ticks/') AND j IS NOT NULL AND venue IS NOT NULL AND symbol IS NOT NULL
      AND trade_id IS NOT NULL
)
SELECT *,
       trade_id > coalesce(max(trade_id) OVER (PARTITION BY venue, symbol ORDER BY seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1) AS kept
FROM r
