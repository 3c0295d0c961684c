-- Kept live ticks with their batch number.
SELECT kind, sym, id, seq, batch FROM ({{_kept_ticks}})
