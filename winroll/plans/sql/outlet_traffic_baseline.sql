-- Transactions per closed window and outlet, and their mean in the windows 1 to 7 days before.
WITH txns AS (
    SELECT epoch_us(_ts) AS us, "or" AS outlet_id FROM txn_docs WHERE _ts IS NOT NULL
),
params AS (
    SELECT (SELECT epoch_us(max("endTime")) FROM job_checkpoints) AS a, 1800000000 AS w, 1744675200000000 AS now_us
),
windows AS (
    SELECT a + k * w AS s, a + (k + 1) * w AS e
    FROM (SELECT a, w, now_us, unnest(range(0, greatest((now_us - a) // w + 1, 0))) AS k FROM params)
    WHERE a + (k + 1) * w < now_us
),
periods AS (
    SELECT s, d, s - d * 86400000000 AS f, e - d * 86400000000 AS t FROM windows, range(8) AS days(d)
)
SELECT make_timestamptz(p.s) AS window_start, outlet_id,
       count(*) FILTER (d = 0) AS rows, count(*) FILTER (d > 0) / 7 AS usual
FROM periods AS p JOIN txns AS t ON t.us BETWEEN p.f AND p.t
GROUP BY p.s, outlet_id
