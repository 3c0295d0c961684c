-- Exchange best bid/ask messages as normalised quote records stamped with receive time.
SELECT seq, venue, s AS symbol, u_int AS update_id, b_num AS bid, bs_num AS bid_qty,
       a_num AS ask, as_num AS ask_qty, epoch_ms(recv_ts) AS recv_ts
FROM ({{_envelopes}})
WHERE quote_ok
