-- Markers with their typed instant (epoch ms or s digits, or a UTC date with optional time).
WITH m AS (
    SELECT marker_id, sym, trim("at") AS s, lower(trim(side)) AS side, label FROM markers
), d AS (
    SELECT *,
           CASE WHEN regexp_full_match(s, '[0-9]+') AND TRY_CAST(s AS BIGINT) IS NOT NULL
                THEN CASE WHEN TRY_CAST(s AS BIGINT) >= 100000000000 THEN TRY_CAST(s AS BIGINT)
                          WHEN TRY_CAST(s AS BIGINT) <= 253402300799 THEN TRY_CAST(s AS BIGINT) * 1000 END
           END AS ms,
           regexp_full_match(s, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2})?)?Z?')
               OR regexp_full_match(s, '\d{4}\.\d{2}\.\d{2}([ T]\d{2}:\d{2}(:\d{2})?)?Z?') AS is_date
    FROM m
)
SELECT marker_id, sym,
       CASE WHEN ms IS NOT NULL AND ms <= 253402300799999 THEN make_timestamp(ms * 1000)
            WHEN is_date THEN try_strptime(replace(regexp_replace(s, 'Z$', ''), 'T', ' '),
                ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d',
                 '%Y.%m.%d %H:%M:%S', '%Y.%m.%d %H:%M', '%Y.%m.%d']) END AS t,
       side, label
FROM d
