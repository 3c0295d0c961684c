-- Raw exchange envelopes parsed: stream name, data object and typed data fields.
WITH e AS (
    SELECT seq, recv_ts, venue, raw,
           CASE WHEN json_valid(raw) AND json_type(raw) = 'OBJECT' THEN raw::JSON END AS j
    FROM feed_envelopes
), d AS (
    SELECT *,
           CASE WHEN json_type(j, '$.stream') = 'VARCHAR' AND json_type(j, '$.data') = 'OBJECT'
                THEN j ->> '$.stream' END AS stream,
           json_extract(j, '$.data') AS dj
    FROM e
), f AS (
    SELECT *,
           dj ->> '$.s' AS s,
           CASE WHEN json_type(dj, '$.t') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(dj ->> '$.t' AS BIGINT) END AS t_int,
           CASE WHEN json_type(dj, '$.E') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(dj ->> '$.E' AS BIGINT) END AS e_int,
           CASE WHEN json_type(dj, '$.T') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(dj ->> '$.T' AS BIGINT) END AS tt_int,
           CASE WHEN json_type(dj, '$.u') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(dj ->> '$.u' AS BIGINT) END AS u_int,
           CASE WHEN json_type(dj, '$.m') = 'BOOLEAN' THEN (dj ->> '$.m')::BOOLEAN END AS m_bool,
           CASE WHEN json_type(dj, '$.p') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (dj ->> '$.p')::DOUBLE
                WHEN json_type(dj, '$.p') = 'VARCHAR' THEN TRY_CAST(dj ->> '$.p' AS DOUBLE) END AS p_num,
           CASE WHEN json_type(dj, '$.q') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (dj ->> '$.q')::DOUBLE
                WHEN json_type(dj, '$.q') = 'VARCHAR' THEN TRY_CAST(dj ->> '$.q' AS DOUBLE) END AS q_num,
           CASE WHEN json_type(dj, '$.b') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (dj ->> '$.b')::DOUBLE
                WHEN json_type(dj, '$.b') = 'VARCHAR' THEN TRY_CAST(dj ->> '$.b' AS DOUBLE) END AS b_num,
           CASE WHEN json_type(dj, '$.B') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (dj ->> '$.B')::DOUBLE
                WHEN json_type(dj, '$.B') = 'VARCHAR' THEN TRY_CAST(dj ->> '$.B' AS DOUBLE) END AS bs_num,
           CASE WHEN json_type(dj, '$.a') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (dj ->> '$.a')::DOUBLE
                WHEN json_type(dj, '$.a') = 'VARCHAR' THEN TRY_CAST(dj ->> '$.a' AS DOUBLE) END AS a_num,
           CASE WHEN json_type(dj, '$.A') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (dj ->> '$.A')::DOUBLE
                WHEN json_type(dj, '$.A') = 'VARCHAR' THEN TRY_CAST(dj ->> '$.A' AS DOUBLE) END AS as_num,
           coalesce(json_type(dj, '$.p') NOT IN ('NULL'), false) AND coalesce(json_type(dj, '$.q') NOT IN ('NULL'), false)
               AND coalesce(json_type(dj, '$.m') NOT IN ('NULL'), false) AND coalesce(json_type(dj, '$.s') NOT IN ('NULL'), false)
               AS trade_keys
    FROM d
)
SELECT *,
       stream IS NOT NULL AND ends_with(stream, '@trade') AND trade_keys
           AND t_int IS NOT NULL AND e_int IS NOT NULL AND tt_int IS NOT NULL AS trade_shape,
       stream IS NOT NULL AND ends_with(stream, '@bookTicker') AND u_int IS NOT NULL
           AND coalesce(json_type(dj, '$.s') NOT IN ('NULL'), false)
           AND b_num IS NOT NULL AND bs_num IS NOT NULL AND a_num IS NOT NULL AND as_num IS NOT NULL AS quote_ok
FROM f
