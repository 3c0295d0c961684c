-- One research run over all days: label mix and pooled walk-forward result of the rule per symbol.
WITH f AS ({{feature_table}}),
mix AS (
    SELECT sym, count(*) AS rows,
           count(*) FILTER (WHERE label = -1) AS label_neg,
           count(*) FILTER (WHERE label = 0) AS label_zero,
           count(*) FILTER (WHERE label = 1) AS label_pos,
           count(*) FILTER (WHERE label IS NULL) AS label_null
    FROM f GROUP BY sym
),
span AS (SELECT min(day) AS start_day, max(day) AS end_day FROM f),
e AS (SELECT * FROM ({{walk_forward_evaluate}}) WHERE fold = 0)
SELECT mix.sym, span.start_day, span.end_day, CAST(60 AS INTEGER) AS width_s, CAST(1 AS INTEGER) AS h,
       CAST(20 AS INTEGER) AS w, CAST(0.002 AS DOUBLE) AS cost, mix.rows, mix.label_neg, mix.label_zero,
       mix.label_pos, mix.label_null, CAST(coalesce(e.n_skipped, 0) AS BIGINT) AS n_skipped, e.accuracy,
       e.balanced_accuracy, e.n_trades, e.hit_rate, e.total_net_return, e.sharpe_per_bar,
       coalesce(e.status, 'no_usable_fold') AS status
FROM mix CROSS JOIN span LEFT JOIN e ON mix.sym = e.sym
