-- Size of every cluster of the built graph.
WITH RECURSIVE valid AS (
    SELECT DISTINCT ON (rec_id) rec_id, context, focus, count
    FROM pair_records
    WHERE focus IS NOT NULL AND focus <> '' AND count >= 1
),
c AS (SELECT context, focus, sum(count) AS count FROM valid GROUP BY context, focus),
n AS (SELECT focus, sum(count) AS n FROM c GROUP BY focus),
e AS (SELECT focus AS src, context AS dst, count::DOUBLE / n AS weight FROM c JOIN n USING (focus)),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dst ORDER BY abs(weight) DESC, src) AS rk FROM e
),
kept AS (SELECT src, dst, weight FROM ranked WHERE rk <= 100),
r AS (SELECT src AS id, sum(abs(weight)) AS r FROM kept GROUP BY src),
raw AS (SELECT src AS id, sum(abs(weight)) AS raw FROM e GROUP BY src),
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
),
labels AS (SELECT context AS label FROM c UNION SELECT focus FROM c),
vocab AS (SELECT label, (row_number() OVER (ORDER BY label) - 1)::BIGINT AS id FROM labels),
und AS (SELECT i AS a, j AS b FROM s UNION SELECT j, i FROM s),
reach(a, b) AS (
    SELECT label, label FROM labels
    UNION
    SELECT r.a, u.b FROM reach r JOIN und u ON u.a = r.b
),
comp AS (SELECT a AS label, min(b) AS component_label FROM reach GROUP BY a),
sizes AS (
    SELECT v.id AS component, comp.component_label, count(*)::BIGINT AS size
    FROM comp JOIN vocab v ON v.label = comp.component_label GROUP BY ALL
)
SELECT component, component_label, size FROM sizes
