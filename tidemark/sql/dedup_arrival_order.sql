-- Recorder verdict per trade message: kept when its id exceeds every earlier id of the key.
SELECT seq, venue, symbol, trade_id, kept FROM ({{_recorder}})
