-- Rows written per UTC day for the trade, quote, bar and quoteBar tables.
SELECT CAST(make_timestamp(epoch_us(time)) AS DATE) AS day, 'trade' AS table_name, count(*) AS rows
FROM ({{_unique_trades}}) GROUP BY 1
UNION ALL
SELECT CAST(make_timestamp(epoch_us(time)) AS DATE) AS day, 'quote' AS table_name, count(*) AS rows
FROM ({{_unique_quotes}}) GROUP BY 1
UNION ALL
SELECT day, 'bar' AS table_name, count(*) AS rows FROM ({{trade_bars}}) GROUP BY day
UNION ALL
SELECT day, 'quoteBar' AS table_name, count(*) AS rows FROM ({{quote_bars}}) GROUP BY day
