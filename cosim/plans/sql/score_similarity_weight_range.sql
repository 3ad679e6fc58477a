-- Scores after pruning vertices to [1e-5, 1] and edges to [0.01, 1].
WITH valid AS (
    SELECT DISTINCT ON (rec_id) rec_id, context, focus, count
    FROM pair_records
    WHERE focus IS NOT NULL AND focus <> '' AND count >= 1
),
c AS (SELECT context, focus, sum(count) AS count FROM valid GROUP BY context, focus),
n AS (SELECT focus, sum(count) AS n FROM c GROUP BY focus),
e AS (SELECT focus AS src, context AS dst, count::DOUBLE / n AS weight FROM c JOIN n USING (focus)),
t AS (SELECT sum(count)::DOUBLE AS t FROM c),
vw AS (
    SELECT label AS id, sum(count)::DOUBLE / (2 * (SELECT t FROM t)) AS weight FROM (
        SELECT context AS label, count FROM c UNION ALL SELECT focus AS label, count FROM c
    ) GROUP BY label
),
tr AS (
    SELECT e.*, (vs.weight BETWEEN 1e-5 AND 1 AND vd.weight BETWEEN 1e-5 AND 1 AND e.weight BETWEEN 0.01 AND 1) AS keep
    FROM e JOIN vw vs ON vs.id = e.src JOIN vw vd ON vd.id = e.dst
),
kept AS (SELECT src, dst, weight FROM tr WHERE keep),
r AS (SELECT src AS id, sum(abs(weight)) AS r FROM kept GROUP BY src),
dis AS (SELECT src AS id, sum(abs(weight)) AS d FROM tr WHERE NOT keep GROUP BY src),
m AS (SELECT id, r, coalesce(d, 0) AS d FROM r LEFT JOIN dis USING (id)),
p AS (
    SELECT a.src AS i, b.src AS j, sum(least(abs(a.weight), abs(b.weight))) AS ov
    FROM kept a JOIN kept b ON a.dst = b.dst AND a.src < b.src AND sign(a.weight) = sign(b.weight)
    GROUP BY a.src, b.src
),
pp AS (SELECT DISTINCT a.src AS i, b.src AS j FROM kept a JOIN kept b ON a.dst = b.dst AND a.src < b.src),
s AS (
    SELECT pp.i, pp.j, coalesce(p.ov, 0) AS ov, mi.r + mj.r + mi.d + mj.d AS tot, mi.d + mj.d AS dd
    FROM pp LEFT JOIN p USING (i, j) JOIN m mi ON mi.id = pp.i JOIN m mj ON mj.id = pp.j
)
SELECT i AS label_i, j AS label_j,
       CASE WHEN tot = 0 THEN NULL ELSE 2 * ov / tot END AS similarity,
       CASE WHEN tot = 0 THEN NULL ELSE dd / tot END AS error
FROM s
