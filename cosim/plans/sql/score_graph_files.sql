-- Capped scores (k = 100) of the graph in the text files, first valid line per key.
WITH l AS (
    SELECT path, line_no, string_split(replace(replace(line, '(', ''), ')', ''), ',') AS f FROM graph_lines
),
p AS (SELECT path, line_no, len(f) AS nf, regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1, regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2, regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3 FROM l),
vl AS (
    SELECT path, line_no, TRY_CAST(f1 AS BIGINT) AS id, TRY_CAST(f3 AS DOUBLE) AS weight FROM p
    WHERE starts_with(path, 'graph/vertices/') AND nf >= 3 AND regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL AND regexp_full_match(f3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f3 AS DOUBLE))
),
el AS (
    SELECT path, line_no, TRY_CAST(f1 AS BIGINT) AS src, TRY_CAST(f2 AS BIGINT) AS dst, TRY_CAST(f3 AS DOUBLE) AS weight FROM p
    WHERE starts_with(path, 'graph/edges/') AND nf >= 3 AND regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL AND regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS BIGINT) IS NOT NULL AND regexp_full_match(f3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f3 AS DOUBLE))
),
v AS (SELECT DISTINCT ON (id) id, weight FROM vl ORDER BY id, path, line_no),
e AS (SELECT DISTINCT ON (src, dst) src, dst, weight FROM el ORDER BY src, dst, path, line_no),
vin AS (SELECT id FROM v WHERE weight BETWEEN 0 AND 1),
ranked AS (
    SELECT e.*, row_number() OVER (PARTITION BY e.dst ORDER BY abs(e.weight) DESC, e.src) AS rk
    FROM e JOIN vin a ON a.id = e.src JOIN vin b ON b.id = e.dst
),
kept AS (SELECT src, dst, weight FROM ranked WHERE rk <= 100),
r AS (SELECT src AS id, sum(abs(weight)) AS r FROM kept GROUP BY src),
raw AS (SELECT src AS id, sum(abs(weight)) AS raw FROM e WHERE src IN (SELECT id FROM vin) GROUP BY src),
m AS (SELECT id, r, greatest(0.0, raw - r) AS d FROM r JOIN raw USING (id)),
pp AS (
    SELECT a.src AS i, b.src AS j,
           sum(CASE WHEN sign(a.weight) = sign(b.weight) THEN least(abs(a.weight), abs(b.weight)) ELSE 0 END) AS ov
    FROM kept a JOIN kept b ON a.dst = b.dst AND a.src < b.src
    GROUP BY a.src, b.src
),
s AS (
    SELECT pp.i, pp.j, pp.ov, mi.r + mj.r + mi.d + mj.d AS tot, mi.d + mj.d AS dd
    FROM pp JOIN m mi ON mi.id = pp.i JOIN m mj ON mj.id = pp.j
)
SELECT i, j, CASE WHEN tot = 0 THEN NULL ELSE 2 * ov / tot END AS similarity,
       CASE WHEN tot = 0 THEN NULL ELSE dd / tot END AS error
FROM s
