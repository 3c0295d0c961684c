-- Purged expanding-window folds over each symbol's feature rows.
SELECT sym, fold, idx, role FROM ({{_folds}})
