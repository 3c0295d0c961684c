-- Every landed envelope exactly once.
SELECT seq, recv_ts, venue, raw FROM feed_envelopes
