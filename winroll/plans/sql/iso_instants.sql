-- Checkpoint end times as ISO-8601 UTC text, milliseconds only when non-zero.
SELECT id, "endTime", (strftime(make_timestamp((epoch_us("endTime") // 1000 * 1000)), '%Y-%m-%dT%H:%M:%S') || CASE WHEN (epoch_us("endTime") // 1000 * 1000) % 1000000 // 1000 = 0 THEN 'Z' ELSE '.' || lpad(CAST((epoch_us("endTime") // 1000 * 1000) % 1000000 // 1000 AS VARCHAR), 3, '0') || 'Z' END) AS text FROM job_checkpoints
