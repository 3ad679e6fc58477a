-- Dense ids in code-point order of label over both positions.
WITH valid AS (
    SELECT DISTINCT ON (rec_id) rec_id, context, focus, count
    FROM pair_records
    WHERE focus IS NOT NULL AND focus <> '' AND count >= 1
),
c AS (SELECT context, focus, sum(count) AS count FROM valid GROUP BY context, focus),
labels AS (SELECT context AS label FROM c UNION SELECT focus FROM c)
SELECT label, (row_number() OVER (ORDER BY label) - 1)::BIGINT AS id FROM labels
