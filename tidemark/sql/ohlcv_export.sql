-- Chart-ready candles: bar start in epoch ms, prices to 2 and volume to 4 decimals, rounded
-- half to even on the decimal value of each double (its shortest decimal spelling).
SELECT sym, epoch_ms(bar) AS t,
       CAST(round_even(CAST(CAST(open AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS o,
       CAST(round_even(CAST(CAST(high AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS h,
       CAST(round_even(CAST(CAST(low AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS l,
       CAST(round_even(CAST(CAST(close AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS c,
       CAST(round_even(CAST(CAST(vol AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS v
FROM ({{bars_with_fallback}})
