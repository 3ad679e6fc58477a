-- Scores (k = 100) before and after the newest batch, of the pairs with a touched label.
WITH newest AS (SELECT batch_id FROM pair_records ORDER BY loaded_at DESC, batch_id DESC LIMIT 1),
valid AS (
    SELECT DISTINCT ON (rec_id) rec_id, context, focus, count, batch_id = (FROM newest) AS is_new
    FROM pair_records
    WHERE focus IS NOT NULL AND focus <> '' AND count >= 1
),
runs AS (SELECT 'after' AS run, * FROM valid UNION ALL SELECT 'before', * FROM valid WHERE NOT is_new),
c AS (SELECT run, context, focus, sum(count) AS count FROM runs GROUP BY ALL),
n AS (SELECT run, focus, sum(count) AS n FROM c GROUP BY ALL),
e AS (SELECT run, focus AS src, context AS dst, count::DOUBLE / n AS weight FROM c JOIN n USING (run, focus)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY run, dst ORDER BY weight DESC, src) AS rk FROM e),
kept AS (SELECT run, src, dst, weight FROM ranked WHERE rk <= 100),
r AS (SELECT run, src AS id, sum(weight) AS r FROM kept GROUP BY ALL),
raw AS (SELECT run, src AS id, sum(weight) AS raw FROM e GROUP BY ALL),
m AS (SELECT run, id, r, greatest(0.0, raw - r) AS d FROM r JOIN raw USING (run, id)),
p AS (
    SELECT a.run, a.src AS i, b.src AS j, sum(least(a.weight, b.weight)) AS ov
    FROM kept a JOIN kept b ON a.run = b.run AND a.dst = b.dst AND a.src < b.src
    GROUP BY ALL
),
s AS (
    SELECT p.run, i, j, 2 * ov / (a.r + b.r + a.d + b.d) AS similarity, (a.d + b.d) / (a.r + b.r + a.d + b.d) AS error
    FROM p JOIN m a ON a.run = p.run AND a.id = i JOIN m b ON b.run = p.run AND b.id = j
),
moved AS (SELECT src, dst FROM kept GROUP BY ALL HAVING count(*) = 1),
touched AS (SELECT focus AS label FROM valid WHERE is_new UNION SELECT src FROM moved),
old AS (FROM s WHERE run = 'before'),
new AS (FROM s WHERE run = 'after')
SELECT i AS label_i, j AS label_j, old.similarity AS previous_similarity, old.error AS previous_error, new.similarity, new.error
FROM old FULL JOIN new USING (i, j)
WHERE i IN (FROM touched) OR j IN (FROM touched)
