-- Accept/reject verdict with the first applicable reason for every bus message.
SELECT seq, topic, kind,
       CASE WHEN kind = 'quote' THEN update_id ELSE trade_id END AS id,
       reason IS NULL AS accepted, reason
FROM ({{_bus}})
