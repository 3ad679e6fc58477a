-- Pair counts with both labels replaced by vocabulary ids.
WITH valid AS (
    SELECT DISTINCT ON (rec_id) rec_id, context, focus, count
    FROM pair_records
    WHERE focus IS NOT NULL AND focus <> '' AND count >= 1
),
c AS (SELECT context, focus, sum(count) AS count FROM valid GROUP BY context, focus),
labels AS (SELECT context AS label FROM c UNION SELECT focus FROM c),
vocab AS (SELECT label, (row_number() OVER (ORDER BY label) - 1)::BIGINT AS id FROM labels)
SELECT a.id AS context_id, b.id AS focus_id, c.count::BIGINT AS count
FROM c JOIN vocab a ON a.label = c.context JOIN vocab b ON b.label = c.focus
