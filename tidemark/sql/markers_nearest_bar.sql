-- Each marker attached to the one-minute bar of its symbol whose start is nearest (ties earlier).
WITH m AS ({{_markers}}),
b AS (SELECT DISTINCT sym, bar FROM ({{bars_with_fallback}}))
SELECT m.marker_id, m.sym, m.t,
       CASE WHEN m.t IS NOT NULL THEN
           (SELECT b.bar FROM b WHERE b.sym = m.sym
            ORDER BY abs(epoch_us(b.bar) - epoch_us(m.t)), b.bar LIMIT 1) END AS bar,
       m.side, m.label
FROM m
