-- Documents of every window and outlet that received a transaction after the midnight run had written it.
WITH txns AS (
    SELECT epoch_us(_ts) AS us, epoch_us(received) AS received_us, "or" AS outlet_id, cur AS currency, cha AS channel,
           sloc AS shopper_location, cic AS card_issuing_country, sty AS shopper_type
    FROM txn_feed WHERE _ts IS NOT NULL
),
windows AS (
    SELECT s, s + 1800000000 AS e, (s + 1800000000) // 86400000000 * 86400000000 + 86400000000 AS run_us
    FROM (SELECT unnest(range(min(us) // 1800000000 - 1, max(us) // 1800000000 + 1)) * 1800000000 AS s FROM txns)
),
assigned AS (
    SELECT w.s, w.e, w.run_us, t.* FROM txns AS t JOIN windows AS w ON t.us BETWEEN w.s AND w.e
),
outdated AS (
    SELECT DISTINCT s, outlet_id FROM assigned WHERE received_us >= run_us
),
counts AS (
    SELECT a.s, a.e, a.outlet_id, channel, currency, shopper_location, shopper_type, card_issuing_country, count(*) AS n
    FROM assigned AS a JOIN outdated AS o ON a.s = o.s AND a.outlet_id IS NOT DISTINCT FROM o.outlet_id GROUP BY ALL
),
labelled AS (
    SELECT s, e, outlet_id, (CASE WHEN channel IS NULL AND currency IS NULL AND (shopper_location IS NOT NULL OR shopper_type IS NOT NULL OR card_issuing_country IS NOT NULL) THEN ',' ELSE '' END || concat_ws(',', 'cha:' || channel, 'cur:' || currency, 'sloc:' || shopper_location, 'sty:' || shopper_type, 'cic:' || card_issuing_country)) AS label, n FROM counts
)
SELECT outlet_id AS "outletId", (strftime(make_timestamp(s), '%Y-%m-%dT%H:%M:%S') || CASE WHEN s % 1000000 // 1000 = 0 THEN 'Z' ELSE '.' || lpad(CAST(s % 1000000 // 1000 AS VARCHAR), 3, '0') || 'Z' END) AS "startTime", (strftime(make_timestamp(e), '%Y-%m-%dT%H:%M:%S') || CASE WHEN e % 1000000 // 1000 = 0 THEN 'Z' ELSE '.' || lpad(CAST(e % 1000000 // 1000 AS VARCHAR), 3, '0') || 'Z' END) AS "endTime",
       list({'name': label, 'count': n} ORDER BY label, n) AS filters
FROM labelled
GROUP BY outlet_id, s, e
