-- Exchange trade messages as normalised trade records.
SELECT seq, venue, s AS symbol, t_int AS trade_id, p_num AS price, q_num AS qty,
       e_int AS event_ts, tt_int AS trade_ts, m_bool AS is_buyer_maker
FROM ({{_envelopes}})
WHERE trade_shape AND p_num IS NOT NULL AND q_num IS NOT NULL AND m_bool IS NOT NULL
