-- Edges with both endpoint weights attached.
WITH v AS (SELECT id, label, weight FROM graph_vertices WHERE weight IS NOT NULL),
e AS (SELECT DISTINCT src, dst, weight FROM graph_edges WHERE weight IS NOT NULL AND NOT isnan(weight)),
vin AS (SELECT id FROM v WHERE weight BETWEEN 1e-6 AND 1)
SELECT e.src, e.dst, vs.weight AS src_weight, vd.weight AS dst_weight, e.weight
FROM e JOIN v vs ON vs.id = e.src JOIN v vd ON vd.id = e.dst
