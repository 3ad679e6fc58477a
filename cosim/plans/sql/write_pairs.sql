-- Summed pair counts whose labels survive the text format.
WITH valid AS (
    SELECT DISTINCT ON (rec_id) rec_id, context, focus, count
    FROM pair_records
    WHERE focus IS NOT NULL AND focus <> '' AND count >= 1
),
c AS (SELECT context, focus, sum(count) AS count FROM valid GROUP BY context, focus)
SELECT context, focus, count::BIGINT AS count FROM c
WHERE NOT regexp_matches(context, '[,()\r\n]|^[\x01-\x20]|[\x01-\x20]$|^\x00|\x00$')
  AND NOT regexp_matches(focus, '[,()\r\n]|^[\x01-\x20]|[\x01-\x20]$|^\x00|\x00$')
