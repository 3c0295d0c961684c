-- Bus messages parsed: kind from the topic, the payload as JSON when it is an object,
-- typed fields (numbers may be quoted; ids must be integer literals) and the reject reason.
WITH b AS (
    SELECT seq, arrival, topic, payload,
           CASE WHEN starts_with(topic, 'quotes/') THEN 'quote' ELSE 'trade' END AS kind,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload::JSON END AS j
    FROM bus_messages
), f AS (
    SELECT *,
           CASE WHEN kind = 'quote' THEN json_type(j, '$.update_id') ELSE json_type(j, '$.trade_id') END AS id_type,
           j ->> '$.venue' AS venue,
           j ->> '$.symbol' AS symbol,
           CASE WHEN json_type(j, '$.trade_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.trade_id' AS BIGINT) END AS trade_id,
           CASE WHEN json_type(j, '$.update_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.update_id' AS BIGINT) END AS update_id,
           CASE WHEN json_type(j, '$.is_buyer_maker') = 'BOOLEAN' THEN (j ->> '$.is_buyer_maker')::BOOLEAN END AS is_buyer_maker,
           CASE WHEN json_type(j, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> '$.price')::DOUBLE
                WHEN json_type(j, '$.price') = 'VARCHAR' THEN TRY_CAST(j ->> '$.price' AS DOUBLE) END AS price,
           CASE WHEN json_type(j, '$.qty') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> '$.qty')::DOUBLE
                WHEN json_type(j, '$.qty') = 'VARCHAR' THEN TRY_CAST(j ->> '$.qty' AS DOUBLE) END AS qty,
           CASE WHEN json_type(j, '$.event_ts') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> '$.event_ts')::DOUBLE
                WHEN json_type(j, '$.event_ts') = 'VARCHAR' THEN TRY_CAST(j ->> '$.event_ts' AS DOUBLE) END AS event_ts,
           CASE WHEN json_type(j, '$.trade_ts') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> '$.trade_ts')::DOUBLE
                WHEN json_type(j, '$.trade_ts') = 'VARCHAR' THEN TRY_CAST(j ->> '$.trade_ts' AS DOUBLE) END AS trade_ts,
           CASE WHEN json_type(j, '$.bid') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> '$.bid')::DOUBLE
                WHEN json_type(j, '$.bid') = 'VARCHAR' THEN TRY_CAST(j ->> '$.bid' AS DOUBLE) END AS bid,
           CASE WHEN json_type(j, '$.bid_qty') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> '$.bid_qty')::DOUBLE
                WHEN json_type(j, '$.bid_qty') = 'VARCHAR' THEN TRY_CAST(j ->> '$.bid_qty' AS DOUBLE) END AS bid_qty,
           CASE WHEN json_type(j, '$.ask') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> '$.ask')::DOUBLE
                WHEN json_type(j, '$.ask') = 'VARCHAR' THEN TRY_CAST(j ->> '$.ask' AS DOUBLE) END AS ask,
           CASE WHEN json_type(j, '$.ask_qty') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> '$.ask_qty')::DOUBLE
                WHEN json_type(j, '$.ask_qty') = 'VARCHAR' THEN TRY_CAST(j ->> '$.ask_qty' AS DOUBLE) END AS ask_qty,
           CASE WHEN json_type(j, '$.recv_ts') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> '$.recv_ts')::DOUBLE
                WHEN json_type(j, '$.recv_ts') = 'VARCHAR' THEN TRY_CAST(j ->> '$.recv_ts' AS DOUBLE) END AS recv_ts
    FROM b
)
SELECT *,
       CASE WHEN j IS NULL THEN 'bad_json'
            WHEN id_type IS NULL OR id_type = 'NULL' THEN 'missing_id'
            WHEN id_type NOT IN ('BIGINT', 'UBIGINT') THEN 'bad_id'
            WHEN venue IS NULL OR symbol IS NULL
                 OR (kind = 'trade' AND (price IS NULL OR qty IS NULL OR event_ts IS NULL OR trade_ts IS NULL))
                 OR (kind = 'quote' AND (bid IS NULL OR bid_qty IS NULL OR ask IS NULL OR ask_qty IS NULL OR recv_ts IS NULL))
                THEN 'missing_field'
       END AS reason
FROM f
