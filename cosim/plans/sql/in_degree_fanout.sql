-- Per context: in-degree and the pairs it generates.
WITH valid AS (
    SELECT DISTINCT ON (rec_id) rec_id, context, focus, count
    FROM pair_records
    WHERE focus IS NOT NULL AND focus <> '' AND count >= 1
),
c AS (SELECT context, focus, sum(count) AS count FROM valid GROUP BY context, focus),
n AS (SELECT focus, sum(count) AS n FROM c GROUP BY focus),
e AS (SELECT focus AS src, context AS dst, count::DOUBLE / n AS weight FROM c JOIN n USING (focus))
SELECT dst AS label, count(*)::BIGINT AS in_degree, (count(*) * (count(*) - 1) // 2)::BIGINT AS pairs_uncapped,
       (least(count(*), 100) * (least(count(*), 100) - 1) // 2)::BIGINT AS pairs_cap_100
FROM e GROUP BY dst
