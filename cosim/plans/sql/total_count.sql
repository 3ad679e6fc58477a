-- T and the number of valid records.
WITH valid AS (
    SELECT DISTINCT ON (rec_id) rec_id, count FROM pair_records
    WHERE focus IS NOT NULL AND focus <> '' AND count >= 1
)
SELECT coalesce(sum(count), 0)::BIGINT AS total, count(*)::BIGINT AS records FROM valid
