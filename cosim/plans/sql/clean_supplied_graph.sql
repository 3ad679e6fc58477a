-- Distinct good edges between good vertices.
WITH v AS (SELECT id, label, weight FROM graph_vertices WHERE weight IS NOT NULL),
e AS (SELECT DISTINCT src, dst, weight FROM graph_edges WHERE weight IS NOT NULL AND NOT isnan(weight)),
vin AS (SELECT id FROM v WHERE weight BETWEEN 1e-6 AND 1)
SELECT src, dst, weight FROM e WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)
