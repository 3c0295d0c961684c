-- Feature-matrix rows with the imbalance rule's signal (threshold 0.1).
SELECT *,
       CAST(CASE WHEN NOT isnan(imbAvg) AND NOT isnan(qimb) AND imbAvg > 0.1 AND qimb > 0.1 THEN 1
                 WHEN NOT isnan(imbAvg) AND NOT isnan(qimb) AND imbAvg < -0.1 AND qimb < -0.1 THEN -1
                 ELSE 0 END AS INTEGER) AS signal
FROM ({{feature_matrix}})
