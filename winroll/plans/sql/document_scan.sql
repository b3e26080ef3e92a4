-- Transactions of 2025-04-02 09:30 to 10:00, both ends inclusive.
WITH txns AS (
    SELECT _id AS txn_id, _ts AS ts, epoch_us(_ts) AS us, "or" AS outlet_id, cur AS currency, cha AS channel,
           sloc AS shopper_location, cic AS card_issuing_country, sty AS shopper_type
    FROM txn_docs
)
SELECT txn_id, ts, outlet_id, currency, channel, shopper_location, card_issuing_country, shopper_type FROM txns WHERE ts BETWEEN TIMESTAMPTZ '2025-04-02 09:30:00+00' AND TIMESTAMPTZ '2025-04-02 10:00:00+00'
