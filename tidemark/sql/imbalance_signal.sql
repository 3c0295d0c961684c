-- The imbalance rule on every feature row (threshold 0.1; null or NaN inputs give 0).
SELECT sym, day, bar, imbAvg, qimb,
       CAST(CASE WHEN NOT isnan(imbAvg) AND NOT isnan(qimb) AND imbAvg > 0.1 AND qimb > 0.1 THEN 1
                 WHEN NOT isnan(imbAvg) AND NOT isnan(qimb) AND imbAvg < -0.1 AND qimb < -0.1 THEN -1
                 ELSE 0 END AS INTEGER) AS signal
FROM ({{feature_table}})
