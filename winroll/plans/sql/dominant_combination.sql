-- Most frequent combination per closed window and outlet (ties: smallest label) and its share.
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
counts AS (SELECT s, outlet_id, (CASE WHEN channel IS NULL AND currency IS NULL AND (shopper_location IS NOT NULL OR shopper_type IS NOT NULL OR card_issuing_country IS NOT NULL) THEN ',' ELSE '' END || concat_ws(',', 'cha:' || channel, 'cur:' || currency, 'sloc:' || shopper_location, 'sty:' || shopper_type, 'cic:' || card_issuing_country)) AS label, count(*) AS n FROM assigned GROUP BY s, outlet_id, channel, currency, shopper_location, shopper_type, card_issuing_country),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY s, outlet_id ORDER BY n DESC, label) AS rank,
           sum(n) OVER (PARTITION BY s, outlet_id) AS total
    FROM counts
)
SELECT (to_timestamp(0) + to_microseconds(s)) AS window_start, outlet_id, label, n AS count, CAST(total AS BIGINT) AS rows, n / total AS share
FROM ranked WHERE rank = 1
