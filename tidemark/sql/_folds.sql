-- Fold membership of feature-matrix rows: K 5, horizon 1, embargo 0, min_train 1.
WITH m AS ({{_signal}}),
c AS (SELECT sym, count(*) // 6 AS f FROM m GROUP BY sym),
k AS (SELECT CAST(range AS INTEGER) AS fold FROM range(1, 6)),
a AS (
    SELECT m.*, k.fold,
           CASE WHEN m.idx >= k.fold * c.f AND (m.idx < (k.fold + 1) * c.f OR k.fold = 5) THEN 'test'
                WHEN m.idx < k.fold * c.f - 1 THEN 'train' END AS role
    FROM m JOIN c ON m.sym = c.sym CROSS JOIN k
    WHERE c.f > 0 AND k.fold * c.f - 1 >= 1
)
SELECT * FROM a WHERE role IS NOT NULL
