-- One row per transaction and present facet value.
WITH txns AS (
    SELECT _id AS txn_id, _ts AS ts, epoch_us(_ts) AS us, "or" AS outlet_id, cur AS currency, cha AS channel,
           sloc AS shopper_location, cic AS card_issuing_country, sty AS shopper_type
    FROM txn_docs
)
SELECT txn_id, ts, outlet_id, currency, channel, 'shopper_location' AS facet, shopper_location AS value FROM txns WHERE shopper_location IS NOT NULL
UNION ALL
SELECT txn_id, ts, outlet_id, currency, channel, 'card_issuing_country', card_issuing_country FROM txns WHERE card_issuing_country IS NOT NULL
UNION ALL
SELECT txn_id, ts, outlet_id, currency, channel, 'shopper_type', shopper_type FROM txns WHERE shopper_type IS NOT NULL
