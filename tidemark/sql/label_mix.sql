-- Feature rows per symbol and label (null labels grouped together).
SELECT sym, label, count(*) AS rows FROM ({{feature_table}}) GROUP BY sym, label
