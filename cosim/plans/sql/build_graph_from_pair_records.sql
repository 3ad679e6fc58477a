-- Saved edge table of the built graph with both labels.
WITH valid AS (
    SELECT DISTINCT ON (rec_id) rec_id, context, focus, count
    FROM pair_records
    WHERE focus IS NOT NULL AND focus <> '' AND count >= 1
),
c AS (SELECT context, focus, sum(count) AS count FROM valid GROUP BY context, focus),
labels AS (SELECT context AS label FROM c UNION SELECT focus FROM c),
vocab AS (SELECT label, (row_number() OVER (ORDER BY label) - 1)::BIGINT AS id FROM labels),
n AS (SELECT focus, sum(count) AS n FROM c GROUP BY focus)
SELECT s.id AS src, d.id AS dst, c.focus AS src_label, c.context AS dst_label, c.count::DOUBLE / n.n AS weight
FROM c JOIN n USING (focus) JOIN vocab s ON s.label = c.focus JOIN vocab d ON d.label = c.context
