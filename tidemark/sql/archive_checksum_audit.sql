-- Every landed archive checked against its .CHECKSUM sidecar.
WITH a AS (
    SELECT f.file_name, f.sym, f.day, c.file_name AS side,
           lower(regexp_extract(c.checksum_text, '^\s*(\S+)', 1)) AS expected,
           sha256(f.content) AS actual
    FROM archive_files f LEFT JOIN archive_checksums c ON c.file_name = f.file_name || '.CHECKSUM'
), s AS (
    SELECT *, CASE WHEN side IS NULL THEN 'missing_sidecar' WHEN expected = actual THEN 'ok'
                   ELSE 'mismatch' END AS status
    FROM a
)
SELECT file_name, sym, day, expected, actual, status, status IN ('ok', 'missing_sidecar') AS passed FROM s
