-- Quantity-weighted mean price, volume and trade count per symbol and UTC day.
WITH t AS (
    {{_unique_trades_for_bars}}
)
SELECT sym, CAST(make_timestamp(epoch_us(time)) AS DATE) AS day,
       sum(qty * price) / nullif(sum(qty), 0) AS vwap,
       sum(qty) AS vol,
       count(*) AS trades
FROM t
GROUP BY 1, 2
