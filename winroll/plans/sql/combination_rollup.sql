-- Combination documents of every closed half-hour window since 2025-03-01 (both window ends inclusive).
WITH txns AS (
    SELECT _id AS txn_id, _ts AS ts, epoch_us(_ts) AS us, "or" AS outlet_id, cur AS currency, cha AS channel,
           sloc AS shopper_location, cic AS card_issuing_country, sty AS shopper_type
    FROM txn_docs
),
params AS (
    SELECT 1740787200000000 AS a, 1800000000 AS w, 1744675200000000 AS now_us
),
windows AS (
    SELECT a + k * w AS s, a + (k + 1) * w AS e
    FROM (SELECT a, w, now_us, unnest(range(0, greatest((now_us - a) // w + 1, 0))) AS k FROM params)
    WHERE a + (k + 1) * w < now_us
),
assigned AS (
    SELECT w.s, w.e, t.* FROM txns AS t JOIN windows AS w ON t.us BETWEEN w.s AND w.e
),
counts AS (
    SELECT s, e, outlet_id, channel, currency, shopper_location, shopper_type, card_issuing_country, count(*) AS n FROM assigned GROUP BY ALL
),
labelled AS (
    SELECT s, e, outlet_id, (CASE WHEN channel IS NULL AND currency IS NULL AND (shopper_location IS NOT NULL OR shopper_type IS NOT NULL OR card_issuing_country IS NOT NULL) THEN ',' ELSE '' END || concat_ws(',', 'cha:' || channel, 'cur:' || currency, 'sloc:' || shopper_location, 'sty:' || shopper_type, 'cic:' || card_issuing_country)) AS label, n FROM counts
)
SELECT outlet_id AS "outletId", (strftime(make_timestamp(s), '%Y-%m-%dT%H:%M:%S') || CASE WHEN s % 1000000 // 1000 = 0 THEN 'Z' ELSE '.' || lpad(CAST(s % 1000000 // 1000 AS VARCHAR), 3, '0') || 'Z' END) AS "startTime", (strftime(make_timestamp(e), '%Y-%m-%dT%H:%M:%S') || CASE WHEN e % 1000000 // 1000 = 0 THEN 'Z' ELSE '.' || lpad(CAST(e % 1000000 // 1000 AS VARCHAR), 3, '0') || 'Z' END) AS "endTime",
       list({'name': label, 'count': n} ORDER BY label, n) AS filters
FROM labelled
GROUP BY outlet_id, s, e
