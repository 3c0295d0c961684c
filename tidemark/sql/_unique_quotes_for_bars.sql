-- One quote per (sym, updateID) with the columns quote bars read: the earliest copy,
-- then by (bid, bidSize, ask, askSize).
SELECT time, sym, updateID, bid, bidSize, ask, askSize FROM quotes
QUALIFY row_number() OVER (PARTITION BY sym, updateID
    ORDER BY time NULLS FIRST, bid NULLS FIRST, bidSize NULLS FIRST, ask NULLS FIRST,
             askSize NULLS FIRST) = 1
