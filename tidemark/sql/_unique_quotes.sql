-- One stored quote per (sym, updateID): the earliest copy, then the rest.
SELECT * FROM quotes
QUALIFY row_number() OVER (PARTITION BY sym, updateID
    ORDER BY time, venue NULLS FIRST, bid NULLS FIRST, bidSize NULLS FIRST,
             ask NULLS FIRST, askSize NULLS FIRST, date NULLS FIRST) = 1
