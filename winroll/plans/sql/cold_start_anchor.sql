-- Each checkpoint end time taken as now: one hour earlier, floored to the hour.
SELECT id, (to_timestamp(0) + to_microseconds(((epoch_us("endTime") - 3600000000) // 3600000000 * 3600000000))) AS anchor FROM job_checkpoints
