-- Confusion counts of capped scores against majority judgments, per threshold.
WITH scores AS (
WITH valid AS (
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
)
SELECT i AS label_i, j AS label_j,
       CASE WHEN tot = 0 THEN NULL ELSE 2 * ov / tot END AS similarity,
       CASE WHEN tot = 0 THEN NULL ELSE dd / tot END AS error
FROM s
),
j AS (
    SELECT least(label_a, label_b) AS label_i, greatest(label_a, label_b) AS label_j,
           sum(CASE WHEN "similar" THEN 1 ELSE 0 END) AS yes, sum(CASE WHEN "similar" THEN 0 ELSE 1 END) AS no
    FROM pair_judgments WHERE "similar" IS NOT NULL AND label_a <> label_b GROUP BY ALL
),
judged AS (SELECT label_i, label_j, yes > no AS verdict FROM j WHERE yes <> no),
sc AS (SELECT judged.verdict, scores.similarity FROM judged LEFT JOIN scores USING (label_i, label_j)),
ts AS (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])::DOUBLE AS t),
pr AS (SELECT t, verdict, coalesce(similarity > t, false) AS p FROM sc, ts),
cnt AS (
    SELECT t, sum(CASE WHEN p AND verdict THEN 1 ELSE 0 END)::BIGINT AS tp,
           sum(CASE WHEN p AND NOT verdict THEN 1 ELSE 0 END)::BIGINT AS fp,
           sum(CASE WHEN NOT p AND verdict THEN 1 ELSE 0 END)::BIGINT AS fn,
           sum(CASE WHEN NOT p AND NOT verdict THEN 1 ELSE 0 END)::BIGINT AS tn
    FROM pr GROUP BY t
)
SELECT t, tp, fp, fn, tn,
       CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END::DOUBLE AS precision,
       CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END::DOUBLE AS recall
FROM cnt
