-- Valid count,context,focus lines.
WITH l AS (
    SELECT path, line_no, string_split(line, ',') AS f FROM pair_lines WHERE starts_with(path, 'pairs/count_first/')
),
p AS (SELECT path, line_no, len(f) AS nf, regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1, regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2, regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3 FROM l)
SELECT path, line_no, f2 AS context, f3 AS focus, TRY_CAST(f1 AS BIGINT) AS count FROM p
WHERE nf >= 3 AND regexp_full_match(f1, '[0-9]+') AND TRY_CAST(f1 AS BIGINT) >= 1
