-- Capped scores of one graph per calendar month of observation.
WITH valid AS (
    SELECT DISTINCT ON (rec_id) rec_id, context, focus, count, strftime(observed_at, '%Y-%m') AS month
    FROM pair_records WHERE focus IS NOT NULL AND focus <> '' AND count >= 1
),
c AS (SELECT month, context, focus, sum(count) AS count FROM valid GROUP BY ALL),
n AS (SELECT month, focus, sum(count) AS n FROM c GROUP BY ALL),
e AS (SELECT month, focus AS src, context AS dst, count::DOUBLE / n AS weight FROM c JOIN n USING (month, focus)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month, dst ORDER BY abs(weight) DESC, src) AS rk FROM e),
kept AS (SELECT month, src, dst, weight FROM ranked WHERE rk <= 100),
r AS (SELECT month, src AS id, sum(abs(weight)) AS r FROM kept GROUP BY ALL),
raw AS (SELECT month, src AS id, sum(abs(weight)) AS raw FROM e GROUP BY ALL),
m AS (SELECT month, id, r, greatest(0.0, raw - r) AS d FROM r JOIN raw USING (month, id)),
p AS (
    SELECT a.month, a.src AS i, b.src AS j, sum(least(abs(a.weight), abs(b.weight))) AS ov
    FROM kept a JOIN kept b ON a.month = b.month AND a.dst = b.dst AND a.src < b.src
    GROUP BY ALL
),
s AS (
    SELECT p.month, p.i, p.j, p.ov, mi.r + mj.r + mi.d + mj.d AS tot, mi.d + mj.d AS dd
    FROM p JOIN m mi ON mi.month = p.month AND mi.id = p.i JOIN m mj ON mj.month = p.month AND mj.id = p.j
)
SELECT month, i AS label_i, j AS label_j,
       CASE WHEN tot = 0 THEN NULL ELSE 2 * ov / tot END AS similarity,
       CASE WHEN tot = 0 THEN NULL ELSE dd / tot END AS error
FROM s
