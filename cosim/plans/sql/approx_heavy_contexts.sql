-- Contexts with at least one percent of all valid counts (exact shares).
WITH valid AS (
    SELECT DISTINCT ON (rec_id) rec_id, context, count FROM pair_records
    WHERE focus IS NOT NULL AND focus <> '' AND count >= 1
),
per AS (SELECT context, sum(count) AS c FROM valid GROUP BY context),
t AS (SELECT sum(c)::DOUBLE AS t FROM per)
SELECT context, c / t AS share FROM per, t WHERE c / t >= 0.01
