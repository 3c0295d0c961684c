-- Stored rows dated before the cutoff 2026-02-10 (30 days before 2026-03-12), per table and date.
SELECT 'trades' AS table_name, date, count(*) AS rows, DATE '2026-02-10' AS cutoff
FROM trades WHERE date < DATE '2026-02-10' GROUP BY date
UNION ALL
SELECT 'quotes', date, count(*), DATE '2026-02-10' FROM quotes WHERE date < DATE '2026-02-10' GROUP BY date
UNION ALL
SELECT 'bars_1m', date, count(*), DATE '2026-02-10' FROM bars_1m WHERE date < DATE '2026-02-10' GROUP BY date
UNION ALL
SELECT 'quote_bars_1m', date, count(*), DATE '2026-02-10' FROM quote_bars_1m WHERE date < DATE '2026-02-10' GROUP BY date
