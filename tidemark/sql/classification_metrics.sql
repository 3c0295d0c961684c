-- Accuracy and balanced accuracy of the imbalance rule against labels per symbol.
WITH c AS (
    SELECT sym, label, count(*) AS cn, count(*) FILTER (WHERE signal = label) AS cc
    FROM ({{_signal}}) GROUP BY sym, label
)
SELECT sym, CAST(sum(cn) AS BIGINT) AS n, sum(cc) / sum(cn) AS accuracy, avg(cc / cn) AS balanced_accuracy
FROM c GROUP BY sym
