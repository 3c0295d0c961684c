-- Cost-aware trading results of the imbalance rule per symbol (cost 0.002).
WITH p AS (
    SELECT sym, sign(signal) AS pos,
           CASE WHEN sign(signal) <> 0 THEN sign(signal) * fwdRet - 0.002 ELSE 0.0 END AS net
    FROM ({{_signal}})
)
SELECT sym, count(*) AS n,
       count(*) FILTER (WHERE pos <> 0) AS n_trades,
       CAST(count(*) FILTER (WHERE pos <> 0 AND net > 0) AS DOUBLE)
           / nullif(count(*) FILTER (WHERE pos <> 0), 0) AS hit_rate,
       avg(net) AS mean_net_return,
       sum(net) AS total_net_return,
       CASE WHEN stddev_pop(net) > 0 THEN avg(net) / stddev_pop(net) END AS sharpe_per_bar
FROM p GROUP BY sym
