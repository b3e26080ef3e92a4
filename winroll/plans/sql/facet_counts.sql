-- Rows per closed window, outlet, currency, channel, facet and present facet value.
WITH txns AS (
    SELECT _id AS txn_id, _ts AS ts, epoch_us(_ts) AS us, "or" AS outlet_id, cur AS currency, cha AS channel,
           sloc AS shopper_location, cic AS card_issuing_country, sty AS shopper_type
    FROM txn_docs
),
params AS (
    SELECT (SELECT epoch_us(max("endTime")) FROM job_checkpoints) AS a, 1800000000 AS w, 1744675200000000 AS now_us
),
windows AS (
    SELECT a + k * w AS s, a + (k + 1) * w AS e
    FROM (SELECT a, w, now_us, unnest(range(0, greatest((now_us - a) // w + 1, 0))) AS k FROM params)
    WHERE a + (k + 1) * w < now_us
),
assigned AS (
    SELECT w.s, w.e, t.* FROM txns AS t JOIN windows AS w ON t.us BETWEEN w.s AND w.e
),
facet_values AS (
    SELECT s, e, outlet_id, currency, channel, 'shopper_location' AS facet, shopper_location AS name FROM assigned
    UNION ALL
    SELECT s, e, outlet_id, currency, channel, 'card_issuing_country', card_issuing_country FROM assigned
    UNION ALL
    SELECT s, e, outlet_id, currency, channel, 'shopper_type', shopper_type FROM assigned
),
facet_counts AS (
    SELECT s, e, outlet_id, currency, channel, facet, name, count(*) AS n
    FROM facet_values WHERE name IS NOT NULL GROUP BY ALL
),
histograms AS (
    SELECT s, e, outlet_id, currency, channel, facet, list({'name': name, 'count': n} ORDER BY name, n) AS items
    FROM facet_counts GROUP BY ALL
)
SELECT (to_timestamp(0) + to_microseconds(s)) AS window_start, outlet_id, currency, channel, facet, name, n AS count FROM facet_counts
