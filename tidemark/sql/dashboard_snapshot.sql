-- Chart view per symbol over all days: candles, sma, direction flags and nearest markers.
WITH b AS ({{bars_with_fallback}}),
c AS (
    SELECT sym, bar, open, high, low, close, vol,
           CASE WHEN row_number() OVER w >= 14
                THEN avg(close) OVER (PARTITION BY sym ORDER BY bar ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS sma,
           close >= open AS plain_up,
           close >= coalesce(lag(close) OVER w, open) AS hollow_up,
           close < open AS filled
    FROM b WINDOW w AS (PARTITION BY sym ORDER BY bar)
),
n AS (
    SELECT sym, bar, list(marker_id ORDER BY marker_id) AS markers
    FROM ({{markers_nearest_bar}}) WHERE bar IS NOT NULL GROUP BY sym, bar
)
SELECT c.sym, c.bar, c.open, c.high, c.low, c.close, c.vol, c.sma, c.plain_up, c.hollow_up, c.filled,
       coalesce(n.markers, []::BIGINT[]) AS markers
FROM c LEFT JOIN n ON c.sym = n.sym AND c.bar = n.bar
