-- Components of all scored pairs among kept vertices (reachability closure).
WITH RECURSIVE v AS (SELECT id, label, weight FROM graph_vertices WHERE weight IS NOT NULL),
e AS (SELECT DISTINCT src, dst, weight FROM graph_edges WHERE weight IS NOT NULL AND NOT isnan(weight)),
vin AS (SELECT id FROM v WHERE weight BETWEEN 1e-6 AND 1),
ranked AS (
    SELECT e.*, row_number() OVER (PARTITION BY e.dst ORDER BY abs(e.weight) DESC, e.src) AS rk
    FROM e JOIN vin a ON a.id = e.src JOIN vin b ON b.id = e.dst
),
kept AS (SELECT src, dst, weight FROM ranked WHERE rk <= 20),
r AS (SELECT src AS id, sum(abs(weight)) AS r FROM kept GROUP BY src),
raw AS (SELECT src AS id, sum(abs(weight)) AS raw FROM e WHERE src IN (SELECT id FROM vin) GROUP BY src),
dis AS (SELECT raw.id, greatest(0.0, raw.raw - coalesce(r.r, 0)) AS d FROM raw LEFT JOIN r USING (id)),
m AS (SELECT r.id, r.r, coalesce(dis.d, 0) AS d FROM r LEFT JOIN dis USING (id)),
pairs AS (
    SELECT a.dst, a.src AS i, b.src AS j, a.weight AS w_i, b.weight AS w_j
    FROM kept a JOIN kept b ON a.dst = b.dst AND a.src < b.src
),
p AS (
    SELECT i, j, sum(CASE WHEN sign(w_i) = sign(w_j) THEN least(abs(w_i), abs(w_j)) ELSE 0 END) AS ov
    FROM pairs GROUP BY i, j
),
s AS (
    SELECT p.i, p.j, p.ov, -2 * p.ov AS shared, mi.r AS kept_i, mj.r AS kept_j, mi.d AS discarded_i, mj.d AS discarded_j,
           mi.r + mj.r + mi.d + mj.d AS tot
    FROM p JOIN m mi ON mi.id = p.i JOIN m mj ON mj.id = p.j
),
sims AS (SELECT i, j FROM s),
und AS (SELECT i AS a, j AS b FROM sims UNION SELECT j, i FROM sims),
reach(a, b) AS (
    SELECT id, id FROM vin
    UNION
    SELECT r.a, u.b FROM reach r JOIN und u ON u.a = r.b
)
SELECT a AS id, min(b) AS component FROM reach GROUP BY a
