-- Event types compared by the event types that precede them.
WITH ev AS (
    SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL
),
seq AS (
    SELECT event_type AS focus,
           lag(event_type) OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type) AS context
    FROM ev
),
c AS (SELECT context, focus, count(*) AS count FROM seq WHERE context IS NOT NULL GROUP BY ALL),
n AS (SELECT focus, sum(count) AS n FROM c GROUP BY focus),
e AS (SELECT focus AS src, context AS dst, count::DOUBLE / n AS weight FROM c JOIN n USING (focus)),
t AS (SELECT sum(count)::DOUBLE AS t FROM c),
vw AS (
    SELECT label AS id, sum(count)::DOUBLE / (2 * (SELECT t FROM t)) AS weight FROM (
        SELECT context AS label, count FROM c UNION ALL SELECT focus AS label, count FROM c
    ) GROUP BY label
),
p AS (
    SELECT a.src AS i, b.src AS j, sum(least(a.weight, b.weight)) AS similarity
    FROM e a JOIN e b ON a.dst = b.dst AND a.src < b.src
    GROUP BY a.src, b.src
)
SELECT i AS label_i, j AS label_j, similarity, 0.0 AS error FROM p
