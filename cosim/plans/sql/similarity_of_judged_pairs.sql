-- Exact similarity of every two labels that were judged together.
WITH valid AS (
    SELECT DISTINCT ON (rec_id) rec_id, context, focus, count
    FROM pair_records
    WHERE focus IS NOT NULL AND focus <> '' AND count >= 1
),
c AS (SELECT context, focus, sum(count) AS count FROM valid GROUP BY context, focus),
n AS (SELECT focus, sum(count) AS n FROM c GROUP BY focus),
e AS (SELECT focus AS src, context AS dst, count::DOUBLE / n AS weight FROM c JOIN n USING (focus)),
asked AS (
    SELECT DISTINCT least(label_a, label_b) AS i, greatest(label_a, label_b) AS j
    FROM pair_judgments WHERE label_a <> label_b
),
common AS (
    SELECT i, j, count(*) AS shared, sum(least(a.weight, b.weight)) AS similarity
    FROM asked JOIN e a ON a.src = i JOIN e b ON b.src = j AND a.dst = b.dst
    GROUP BY i, j
)
SELECT i AS label_i, j AS label_j,
       CASE WHEN known THEN coalesce(shared, 0) END AS shared_contexts,
       CASE WHEN known THEN coalesce(similarity, 0) END AS similarity
FROM (SELECT i, j, i IN (SELECT focus FROM n) AND j IN (SELECT focus FROM n) AS known FROM asked)
LEFT JOIN common USING (i, j)
