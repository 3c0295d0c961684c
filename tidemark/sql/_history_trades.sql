-- One history trade per (sym, tradeID): the copy from the smallest page_id.
SELECT * FROM ({{history_pages_load}})
QUALIFY row_number() OVER (PARTITION BY sym, tradeID ORDER BY page_id) = 1
