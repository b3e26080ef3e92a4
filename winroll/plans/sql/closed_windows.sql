-- Every closed window from the latest checkpoint to the clock.
WITH params AS (
    SELECT (SELECT epoch_us(max("endTime")) FROM job_checkpoints) AS a, 1800000000 AS w, 1744675200000000 AS now_us
),
windows AS (
    SELECT a + k * w AS s, a + (k + 1) * w AS e
    FROM (SELECT a, w, now_us, unnest(range(0, greatest((now_us - a) // w + 1, 0))) AS k FROM params)
    WHERE a + (k + 1) * w < now_us
)
SELECT (to_timestamp(0) + to_microseconds(s)) AS window_start, (to_timestamp(0) + to_microseconds(e)) AS window_end FROM windows
