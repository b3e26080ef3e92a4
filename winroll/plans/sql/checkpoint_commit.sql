-- The run log after upserting (67c3ffff0000000000000001, 2025-04-14T23:30:00Z).
SELECT id, "endTime" FROM job_checkpoints WHERE id <> '67c3ffff0000000000000001'
UNION ALL
SELECT '67c3ffff0000000000000001', TIMESTAMPTZ '2025-04-14 23:30:00+00'
