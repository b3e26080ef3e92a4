-- Rows an incremental run leaves out, by reason.
WITH params AS (
    SELECT (SELECT epoch_us(max("endTime")) FROM job_checkpoints) AS a, 1800000000 AS w, 1744675200000000 AS now_us
),
windows AS (
    SELECT a + k * w AS s, a + (k + 1) * w AS e
    FROM (SELECT a, w, now_us, unnest(range(0, greatest((now_us - a) // w + 1, 0))) AS k FROM params)
    WHERE a + (k + 1) * w < now_us
),
bounds AS (SELECT (SELECT a FROM params) AS a, coalesce((SELECT max(e) FROM windows), (SELECT a FROM params)) AS last_end)
SELECT 'null_ts' AS reason, count(*) FILTER (WHERE _ts IS NULL) AS rows FROM txn_docs
UNION ALL
SELECT 'before_anchor', count(*) FILTER (WHERE epoch_us(_ts) < (SELECT a FROM bounds)) FROM txn_docs
UNION ALL
SELECT 'not_closed', count(*) FILTER (WHERE epoch_us(_ts) > (SELECT last_end FROM bounds)) FROM txn_docs
