-- Envelopes split into trade and quote messages; other streams and malformed text dropped.
SELECT seq, recv_ts, CASE WHEN trade_shape THEN 'trade' ELSE 'quote' END AS kind,
       s AS symbol, CAST(dj AS VARCHAR) AS data_json
FROM ({{_envelopes}})
WHERE trade_shape OR quote_ok
