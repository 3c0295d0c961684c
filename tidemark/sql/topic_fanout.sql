-- Normalised records as outbound messages routed by kind, venue and lower-case symbol.
SELECT seq, 'ticks/' || venue || '/' || lower(symbol) AS topic,
       CAST(json_object('venue', venue, 'symbol', symbol, 'trade_id', trade_id, 'price', price,
                        'qty', qty, 'event_ts', event_ts, 'trade_ts', trade_ts,
                        'is_buyer_maker', is_buyer_maker) AS VARCHAR) AS value
FROM ({{normalize_trades}})
UNION ALL
SELECT seq, 'quotes/' || venue || '/' || lower(symbol) AS topic,
       CAST(json_object('venue', venue, 'symbol', symbol, 'update_id', update_id, 'bid', bid,
                        'bid_qty', bid_qty, 'ask', ask, 'ask_qty', ask_qty, 'recv_ts', recv_ts) AS VARCHAR) AS value
FROM ({{normalize_quotes}})
