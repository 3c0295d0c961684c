-- Log return of the quote mid one bar ahead within the symbol-day.
SELECT sym, day, bar, mid,
       CASE WHEN lead(mid, 1) OVER w / nullif(mid, 0) > 0
            THEN ln(lead(mid, 1) OVER w / nullif(mid, 0)) END AS fwdRet
FROM ({{join_bars_quotes}})
WINDOW w AS (PARTITION BY sym, day ORDER BY bar)
