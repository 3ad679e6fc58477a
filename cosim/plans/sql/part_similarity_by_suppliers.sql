-- Parts compared by suppliers; every supplier keeps its 20 strongest in-edges.
WITH c AS (
    SELECT 's' || l_suppkey AS context, 'p' || l_partkey AS focus, count(*) AS count
    FROM lineitem WHERE l_partkey IS NOT NULL AND l_suppkey IS NOT NULL GROUP BY ALL
),
n AS (SELECT focus, sum(count) AS n FROM c GROUP BY focus),
e AS (SELECT focus AS src, context AS dst, count::DOUBLE / n AS weight FROM c JOIN n USING (focus)),
t AS (SELECT sum(count)::DOUBLE AS t FROM c),
vw AS (
    SELECT label AS id, sum(count)::DOUBLE / (2 * (SELECT t FROM t)) AS weight FROM (
        SELECT context AS label, count FROM c UNION ALL SELECT focus AS label, count FROM c
    ) GROUP BY label
),
vin AS (SELECT id FROM vw),
ranked AS (
    SELECT e.*, row_number() OVER (PARTITION BY e.dst ORDER BY abs(e.weight) DESC, e.src) AS rk
    FROM e JOIN vin a ON a.id = e.src JOIN vin b ON b.id = e.dst
),
kept AS (SELECT src, dst, weight FROM ranked WHERE rk <= 20),
r AS (SELECT src AS id, sum(abs(weight)) AS r FROM kept GROUP BY src),
raw AS (SELECT src AS id, sum(abs(weight)) AS raw FROM e WHERE src IN (SELECT id FROM vin) GROUP BY src),
m AS (SELECT id, r, greatest(0.0, raw - r) AS d FROM r JOIN raw USING (id)),
p AS (
    SELECT a.src AS i, b.src AS j,
           sum(CASE WHEN sign(a.weight) = sign(b.weight) THEN least(abs(a.weight), abs(b.weight)) ELSE 0 END) AS ov
    FROM kept a JOIN kept b ON a.dst = b.dst AND a.src < b.src
    GROUP BY a.src, b.src
),
s AS (
    SELECT p.i, p.j, p.ov, mi.r + mj.r + mi.d + mj.d AS tot, mi.d + mj.d AS dd
    FROM p JOIN m mi ON mi.id = p.i JOIN m mj ON mj.id = p.j
)
SELECT i AS label_i, j AS label_j,
       CASE WHEN tot = 0 THEN NULL ELSE 2 * ov / tot END AS similarity,
       CASE WHEN tot = 0 THEN NULL ELSE dd / tot END AS error
FROM s
