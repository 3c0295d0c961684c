-- Symbol-days of the 30 days before 2026-03-12 that the trade store lacks.
WITH d AS (SELECT CAST(range AS DATE) AS date FROM range(DATE '2026-02-10', DATE '2026-03-12', INTERVAL 1 DAY)),
wanted AS (SELECT DISTINCT i.sym, d.date FROM instruments i CROSS JOIN d),
stored AS (SELECT DISTINCT sym, date FROM trades),
landed AS (SELECT DISTINCT sym, day AS date FROM archive_files)
SELECT w.sym, w.date, l.sym IS NOT NULL AS archived
FROM wanted w LEFT JOIN landed l ON w.sym = l.sym AND w.date = l.date
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.sym = w.sym AND s.date = w.date)
