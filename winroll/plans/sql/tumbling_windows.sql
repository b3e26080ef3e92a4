-- Each row's windows on the grid through 2025-03-20T14:07:00.250Z, both ends inclusive.
WITH txns AS (
    SELECT _id AS txn_id, _ts AS ts, epoch_us(_ts) AS us, "or" AS outlet_id, cur AS currency, cha AS channel,
           sloc AS shopper_location, cic AS card_issuing_country, sty AS shopper_type
    FROM txn_docs
),
based AS (
    SELECT *, us - (((us - 1742479620250000) % 1800000000) + 1800000000) % 1800000000 AS s0 FROM txns WHERE us IS NOT NULL
)
SELECT txn_id, ts, (to_timestamp(0) + to_microseconds(s0)) AS window_start, (to_timestamp(0) + to_microseconds(s0 + 1800000000)) AS window_end FROM based
UNION ALL
SELECT txn_id, ts, (to_timestamp(0) + to_microseconds(s0 - 1800000000)), (to_timestamp(0) + to_microseconds(s0)) FROM based WHERE us = s0
