-- Per-symbol summary of one-minute trade bars over the whole table.
WITH t AS (
    SELECT * FROM trades
    QUALIFY row_number() OVER (PARTITION BY sym, tradeID ORDER BY time, price, qty) = 1
), b AS (
    SELECT sym, CAST(make_timestamp(epoch_us(time)) AS DATE) AS day,
           time - to_microseconds(((epoch_us(time) - 946684800000000) % 60000000 + 60000000) % 60000000) AS bar,
           first(price ORDER BY time, tradeID) AS open, max(price) AS high, min(price) AS low,
           last(price ORDER BY time, tradeID) AS close, sum(qty) AS vol
    FROM t GROUP BY 1, 2, 3
)
SELECT sym,
       first(open ORDER BY bar) AS open,
       last(close ORDER BY bar) AS close,
       max(high) AS high,
       min(low) AS low,
       max(high) - min(low) AS range,
       sum(vol) AS volume,
       last(close ORDER BY bar) - first(open ORDER BY bar) AS chg,
       100 * (last(close ORDER BY bar) - first(open ORDER BY bar)) / nullif(first(open ORDER BY bar), 0) AS chgPct,
       count(*) AS bars
FROM b
GROUP BY sym
