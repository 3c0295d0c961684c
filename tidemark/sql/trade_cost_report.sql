-- Quantity-weighted spreads and price impact per symbol and UTC day, from the quotes at each trade and a minute later.
WITH t AS ({{_unique_trades_for_bars}}), q AS ({{_unique_quotes_for_bars}}),
u AS (
    SELECT sym, time AS instant, 2 AS side, tradeID AS id, NULL::STRUCT(bid DOUBLE, ask DOUBLE) AS quote FROM t
    UNION ALL SELECT sym, time + INTERVAL 1 MINUTE, 3, tradeID, NULL FROM t
    UNION ALL SELECT sym, time, 1, updateID, struct_pack(bid := bid, ask := ask) FROM q
), m AS (
    SELECT sym, side, id, last_value(quote IGNORE NULLS) OVER (PARTITION BY sym ORDER BY instant, side, id ROWS UNBOUNDED PRECEDING) AS quote FROM u
), j AS (
    SELECT t.*, n.quote.ask - n.quote.bid AS width, (n.quote.bid + n.quote.ask) / 2 AS mid, (l.quote.bid + l.quote.ask) / 2 AS later,
           CASE WHEN buyerMaker THEN -2 ELSE 2 END AS sign
    FROM t JOIN m n ON n.side = 2 AND n.sym = t.sym AND n.id = t.tradeID JOIN m l ON l.side = 3 AND l.sym = t.sym AND l.id = t.tradeID
), k AS (SELECT *, coalesce(mid > 0 AND later > 0 AND NOT isnan(mid) AND NOT isnan(later), false) AS usable FROM j)
SELECT sym, CAST(make_timestamp(epoch_us(time)) AS DATE) AS day, count(*) AS trades, count(*) FILTER (usable) AS matched,
       sum(qty * width / mid) FILTER (usable) / nullif(sum(qty) FILTER (usable), 0) AS quoted_spread,
       sum(qty * sign * (price - mid) / mid) FILTER (usable) / nullif(sum(qty) FILTER (usable), 0) AS effective_spread,
       sum(qty * sign * (price - later) / mid) FILTER (usable) / nullif(sum(qty) FILTER (usable), 0) AS realized_spread,
       sum(qty * sign * (later - mid) / mid) FILTER (usable) / nullif(sum(qty) FILTER (usable), 0) AS price_impact
FROM k GROUP BY ALL
