-- Combination label of each transaction in the flat form.
WITH txns AS (
    SELECT _id AS txn_id, _ts AS ts, epoch_us(_ts) AS us, "or" AS outlet_id, cur AS currency, cha AS channel,
           sloc AS shopper_location, cic AS card_issuing_country, sty AS shopper_type
    FROM txn_docs
)
SELECT txn_id, concat_ws(',', 'cha:' || channel, 'cur:' || currency, 'sloc:' || shopper_location, 'sty:' || shopper_type, 'cic:' || card_issuing_country) AS label FROM txns
