-- Walk-forward evaluation of the imbalance rule per symbol and fold, pooled as fold 0.
WITH a AS ({{_folds}}),
folds AS (
    SELECT sym, fold, count(*) FILTER (WHERE role = 'train') AS n_train,
           count(DISTINCT label) FILTER (WHERE role = 'train') AS classes
    FROM a GROUP BY sym, fold
),
skipped AS (SELECT sym, count(*) FILTER (WHERE classes < 2) AS n_skipped FROM folds GROUP BY sym),
good AS (SELECT sym, fold, n_train FROM folds WHERE classes >= 2),
t AS (
    SELECT a.sym, a.fold, a.label, a.signal AS pred, a.fwdRet FROM a
    JOIN good ON a.sym = good.sym AND a.fold = good.fold WHERE a.role = 'test'
),
tt AS (SELECT * FROM t UNION ALL SELECT sym, 0 AS fold, label, pred, fwdRet FROM t),
cls AS (
    SELECT sym, fold, label, count(*) AS cn, count(*) FILTER (WHERE pred = label) AS cc
    FROM tt GROUP BY sym, fold, label
),
cm AS (
    SELECT sym, fold, CAST(sum(cn) AS BIGINT) AS n_test, sum(cc) / sum(cn) AS accuracy,
           avg(cc / cn) AS balanced_accuracy
    FROM cls GROUP BY sym, fold
),
nets AS (
    SELECT sym, fold, sign(pred) AS pos,
           CASE WHEN sign(pred) <> 0 THEN sign(pred) * fwdRet - 0.002 ELSE 0.0 END AS net
    FROM tt
),
st AS (
    SELECT sym, fold, count(*) FILTER (WHERE pos <> 0) AS n_trades,
           CAST(count(*) FILTER (WHERE pos <> 0 AND net > 0) AS DOUBLE)
               / nullif(count(*) FILTER (WHERE pos <> 0), 0) AS hit_rate,
           avg(net) AS mean_net_return, sum(net) AS total_net_return,
           CASE WHEN stddev_pop(net) > 0 THEN avg(net) / stddev_pop(net) END AS sharpe_per_bar
    FROM nets GROUP BY sym, fold
),
trains AS (
    SELECT sym, fold, n_train FROM good
    UNION ALL SELECT sym, 0 AS fold, sum(n_train) AS n_train FROM good GROUP BY sym
),
ev AS (
    SELECT cm.sym, cm.fold, CAST(trains.n_train AS BIGINT) AS n_train, cm.n_test, cm.accuracy,
           cm.balanced_accuracy, st.n_trades, st.hit_rate, st.mean_net_return, st.total_net_return,
           st.sharpe_per_bar, 'ok' AS status
    FROM cm JOIN st ON cm.sym = st.sym AND cm.fold = st.fold
    JOIN trains ON cm.sym = trains.sym AND cm.fold = trains.fold
),
none AS (
    SELECT DISTINCT sym, 0 AS fold, NULL::BIGINT AS n_train, NULL::BIGINT AS n_test,
           NULL::DOUBLE AS accuracy, NULL::DOUBLE AS balanced_accuracy, NULL::BIGINT AS n_trades,
           NULL::DOUBLE AS hit_rate, NULL::DOUBLE AS mean_net_return, NULL::DOUBLE AS total_net_return,
           NULL::DOUBLE AS sharpe_per_bar, 'no_usable_fold' AS status
    FROM ({{feature_matrix}}) m WHERE sym NOT IN (SELECT sym FROM good)
),
allrows AS (SELECT * FROM ev UNION ALL SELECT * FROM none)
SELECT r.sym, CAST(r.fold AS INTEGER) AS fold, r.n_train, r.n_test,
       CAST(coalesce(s.n_skipped, 0) AS BIGINT) AS n_skipped,
       r.accuracy, r.balanced_accuracy, CAST(r.n_trades AS BIGINT) AS n_trades, r.hit_rate,
       r.mean_net_return, r.total_net_return, r.sharpe_per_bar, r.status
FROM allrows r LEFT JOIN skipped s ON r.sym = s.sym
