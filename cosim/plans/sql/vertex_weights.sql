-- (count as context + count as focus) / 2T per label.
WITH valid AS (
    SELECT DISTINCT ON (rec_id) rec_id, context, focus, count
    FROM pair_records
    WHERE focus IS NOT NULL AND focus <> '' AND count >= 1
),
c AS (SELECT context, focus, sum(count) AS count FROM valid GROUP BY context, focus),
labels AS (SELECT context AS label FROM c UNION SELECT focus FROM c),
vocab AS (SELECT label, (row_number() OVER (ORDER BY label) - 1)::BIGINT AS id FROM labels),
t AS (SELECT sum(count)::DOUBLE AS t FROM c),
mass AS (
    SELECT label, sum(count) AS mass FROM (
        SELECT context AS label, count FROM c UNION ALL SELECT focus AS label, count FROM c
    ) GROUP BY label
)
SELECT v.id, m.label, m.mass::DOUBLE / (2 * t.t) AS weight
FROM mass m JOIN vocab v USING (label), t
