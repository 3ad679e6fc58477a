-- Mass lost per source in weight mode.
WITH v AS (SELECT id, label, weight FROM graph_vertices WHERE weight IS NOT NULL),
e AS (SELECT DISTINCT src, dst, weight FROM graph_edges WHERE weight IS NOT NULL AND NOT isnan(weight)),
vin AS (SELECT id FROM v WHERE weight BETWEEN 1e-6 AND 1),
tr AS (
    SELECT e.src, e.dst, e.weight,
           (vs.weight BETWEEN 1e-6 AND 1 AND vd.weight BETWEEN 1e-6 AND 1 AND e.weight BETWEEN 0 AND 0.6) AS keep
    FROM e JOIN v vs ON vs.id = e.src JOIN v vd ON vd.id = e.dst
)
SELECT src AS id, sum(abs(weight)) AS discarded FROM tr WHERE NOT keep GROUP BY src
