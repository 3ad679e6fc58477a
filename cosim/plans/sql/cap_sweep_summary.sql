-- Kept edges, scored pairs and error statistics for several caps.
WITH valid AS (
    SELECT DISTINCT ON (rec_id) rec_id, context, focus, count
    FROM pair_records
    WHERE focus IS NOT NULL AND focus <> '' AND count >= 1
),
c AS (SELECT context, focus, sum(count) AS count FROM valid GROUP BY context, focus),
n AS (SELECT focus, sum(count) AS n FROM c GROUP BY focus),
e AS (SELECT focus AS src, context AS dst, count::DOUBLE / n AS weight FROM c JOIN n USING (focus)),
ks AS (SELECT unnest([10, 20, 50, 100, 200]) AS k),
ranked AS (SELECT *, row_number() OVER (PARTITION BY dst ORDER BY abs(weight) DESC, src) AS rk FROM e),
kept AS (SELECT k, src, dst, weight FROM ranked, ks WHERE rk <= k),
r AS (SELECT k, src AS id, sum(abs(weight)) AS r FROM kept GROUP BY ALL),
raw AS (SELECT src AS id, sum(abs(weight)) AS raw FROM e GROUP BY src),
m AS (SELECT k, id, r, greatest(0.0, raw - r) AS d FROM r JOIN raw USING (id)),
p AS (
    SELECT a.k, a.src AS i, b.src AS j, sum(least(abs(a.weight), abs(b.weight))) AS ov
    FROM kept a JOIN kept b ON a.k = b.k AND a.dst = b.dst AND a.src < b.src
    GROUP BY ALL
),
s AS (
    SELECT p.k, p.ov, mi.r + mj.r + mi.d + mj.d AS tot, mi.d + mj.d AS dd
    FROM p JOIN m mi ON mi.k = p.k AND mi.id = p.i JOIN m mj ON mj.k = p.k AND mj.id = p.j
),
stats AS (
    SELECT k, count(*)::BIGINT AS scored_pairs,
           avg(CASE WHEN tot = 0 THEN NULL ELSE 2 * ov / tot END) AS mean_similarity,
           avg(CASE WHEN tot = 0 THEN NULL ELSE dd / tot END) AS mean_error,
           max(CASE WHEN tot = 0 THEN NULL ELSE dd / tot END) AS max_error
    FROM s GROUP BY k
),
ke AS (SELECT k, count(*)::BIGINT AS kept_edges FROM kept GROUP BY k)
SELECT ks.k::INTEGER AS k, coalesce(ke.kept_edges, 0) AS kept_edges, coalesce(stats.scored_pairs, 0) AS scored_pairs,
       stats.mean_similarity, stats.mean_error, stats.max_error
FROM ks LEFT JOIN ke USING (k) LEFT JOIN stats USING (k)
