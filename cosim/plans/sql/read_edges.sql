-- Valid edge lines.
WITH l AS (
    SELECT path, line_no, string_split(replace(replace(line, '(', ''), ')', ''), ',') AS f
    FROM graph_lines WHERE starts_with(path, 'graph/edges/')
),
p AS (SELECT path, line_no, len(f) AS nf, regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1, regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2, regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3 FROM l)
SELECT path, line_no, TRY_CAST(f1 AS BIGINT) AS src, TRY_CAST(f2 AS BIGINT) AS dst, TRY_CAST(f3 AS DOUBLE) AS weight FROM p
WHERE nf >= 3 AND regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL AND regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS BIGINT) IS NOT NULL AND regexp_full_match(f3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f3 AS DOUBLE))
