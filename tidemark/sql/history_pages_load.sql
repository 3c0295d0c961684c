-- One stored-trade row per element of every history page's JSON array.
WITH p AS (
    SELECT page_id, sym, CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN body::JSON END AS j
    FROM history_pages
), e AS (
    SELECT page_id, sym, unnest(json_extract(j, '$[*]')) AS el FROM p WHERE j IS NOT NULL
), f AS (
    SELECT page_id, sym,
           CASE WHEN json_type(el, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(el ->> '$.id' AS BIGINT)
                WHEN json_type(el, '$.id') = 'VARCHAR' AND regexp_full_match(trim(el ->> '$.id'), '-?[0-9]+')
                    THEN TRY_CAST(trim(el ->> '$.id') AS BIGINT) END AS tradeID,
           CASE WHEN json_type(el, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (el ->> '$.price')::DOUBLE
                WHEN json_type(el, '$.price') = 'VARCHAR' THEN TRY_CAST(el ->> '$.price' AS DOUBLE) END AS price,
           CASE WHEN json_type(el, '$.qty') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (el ->> '$.qty')::DOUBLE
                WHEN json_type(el, '$.qty') = 'VARCHAR' THEN TRY_CAST(el ->> '$.qty' AS DOUBLE) END AS qty,
           CASE WHEN json_type(el, '$.time') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (el ->> '$.time')::DOUBLE
                WHEN json_type(el, '$.time') = 'VARCHAR' THEN TRY_CAST(el ->> '$.time' AS DOUBLE) END AS tnum,
           CASE WHEN json_type(el, '$.isBuyerMaker') = 'BOOLEAN' THEN (el ->> '$.isBuyerMaker')::BOOLEAN END AS buyerMaker
    FROM e
), m AS (
    SELECT *, CAST(trunc(tnum) AS BIGINT) AS tt FROM f
    WHERE tradeID IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL AND tnum IS NOT NULL
), ms AS (
    SELECT *, CASE WHEN tt > 100000000000000 THEN (tt - ((tt % 1000) + 1000) % 1000) // 1000 ELSE tt END AS tms FROM m
)
SELECT page_id, make_timestamp(tms * 1000) AS time, sym, 'meridian' AS venue, tradeID, price, qty,
       make_timestamp(tms * 1000) AS eventTime, buyerMaker, CAST(make_timestamp(tms * 1000) AS DATE) AS date
FROM ms
