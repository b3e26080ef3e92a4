-- The checkpoint with the latest end time (smallest id on a tie).
SELECT id, "endTime" FROM job_checkpoints ORDER BY "endTime" DESC, id LIMIT 1
