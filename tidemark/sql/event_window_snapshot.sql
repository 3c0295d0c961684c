-- One-minute bars starting within 30 minutes either side of each marker's instant.
WITH m AS (SELECT * FROM ({{_markers}}) WHERE t IS NOT NULL), b AS ({{bars_with_fallback}})
SELECT m.marker_id, m.sym, m.t, b.bar, (epoch_us(b.bar) - epoch_us(m.t)) / 60000000.0 AS offset_min,
       b.open, b.high, b.low, b.close, b.vol
FROM m JOIN b ON b.sym = m.sym
    AND epoch_us(b.bar) BETWEEN epoch_us(m.t) - 1800000000 AND epoch_us(m.t) + 1800000000
