-- Each one-minute bar labelled by the first trade of the next hour that moved 0.2 % from its close.
WITH t AS ({{_unique_trades_for_bars}}),
b AS (SELECT sym, day, bar, close, close > 0 AND isfinite(close) AS usable FROM ({{trade_bars}})),
p AS (
    SELECT b.sym, b.bar, t.time, t.tradeID, ln(CASE WHEN t.price > 0 AND b.usable THEN t.price / b.close END) AS move
    FROM b JOIN t ON t.sym = b.sym AND t.time >= b.bar + INTERVAL 1 MINUTE AND t.time < b.bar + INTERVAL 61 MINUTE
    WHERE b.usable AND t.price > 0 AND isfinite(t.price)
), x AS (
    SELECT sym, bar,
           first(struct_pack(exit_time := time, move := move) ORDER BY time, tradeID) FILTER (abs(move) > 0.002) AS hit,
           last(struct_pack(exit_time := time, move := move) ORDER BY time, tradeID) AS final
    FROM p GROUP BY sym, bar
), e AS (SELECT sym, max(time) AS latest FROM t GROUP BY sym),
j AS (
    SELECT b.*, x.hit, x.final, b.usable AND e.latest >= b.bar + INTERVAL 61 MINUTE AS timed_out
    FROM b JOIN e USING (sym) LEFT JOIN x USING (sym, bar)
)
SELECT sym, day, bar, close,
       CAST(CASE WHEN hit IS NOT NULL THEN sign(hit.move) WHEN timed_out THEN 0 END AS INTEGER) AS label,
       CASE WHEN hit IS NOT NULL THEN hit.exit_time WHEN timed_out THEN final.exit_time END AS exit_time,
       CASE WHEN hit IS NOT NULL THEN hit.move WHEN timed_out THEN coalesce(final.move, 0) END AS ret
FROM j
