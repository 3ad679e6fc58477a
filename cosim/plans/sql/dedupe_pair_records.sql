-- One row per rec_id; copies are identical, so any row of a rec_id will do.
SELECT DISTINCT ON (rec_id) rec_id, batch_id, context, focus, count, observed_at, loaded_at
FROM pair_records
