-- The research feature table: width 60 s, h 1, w 20, cost 0.002.
WITH j AS (
    SELECT tb.sym, tb.day, tb.bar, tb.open, tb.high, tb.low, tb.close, tb.vwap, tb.vol, tb.trades,
           tb.buyVol, tb.sellVol, tb.imbalance,
           qb.bid, qb.ask, qb.bidSize, qb.askSize, qb.mid, qb.spread, qb.micro, qb.qimb
    FROM ({{bars_with_fallback}}) tb
    LEFT JOIN ({{quote_bars_with_fallback}}) qb ON tb.sym = qb.sym AND tb.day = qb.day AND tb.bar = qb.bar
), r AS (
    SELECT *,
           CASE WHEN close / nullif(lag(close) OVER w, 0) > 0
                THEN ln(close / nullif(lag(close) OVER w, 0)) END AS ret,
           CASE WHEN lead(mid, 1) OVER w / nullif(mid, 0) > 0
                THEN ln(lead(mid, 1) OVER w / nullif(mid, 0)) END AS fwdRet,
           row_number() OVER w AS position,
           count(*) OVER (PARTITION BY sym, day) AS n
    FROM j
    WINDOW w AS (PARTITION BY sym, day ORDER BY bar)
), f AS (
    SELECT *,
           stddev_pop(ret) OVER t AS rvol,
           avg(imbalance) OVER t AS imbAvg
    FROM r
    WINDOW t AS (PARTITION BY sym, day ORDER BY bar ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT sym, day, bar, open, high, low, close, vwap, vol, trades, buyVol, sellVol, imbalance,
       bid, ask, bidSize, askSize, mid, spread, micro, qimb, ret, rvol, imbAvg, fwdRet,
       CAST(CASE WHEN fwdRet > 0.002 THEN 1 WHEN fwdRet < -0.002 THEN -1
                 WHEN fwdRet IS NOT NULL THEN 0 END AS INTEGER) AS label
FROM f
WHERE position > 20 AND position <= n - 1
