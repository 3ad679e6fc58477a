-- Vertices with weight in [1e-6, 1].
SELECT id, label, weight FROM graph_vertices WHERE weight BETWEEN 1e-6 AND 1
