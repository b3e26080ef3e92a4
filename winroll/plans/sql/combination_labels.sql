-- Combination label of each transaction: a leading comma when channel and currency are null.
WITH txns AS (
    SELECT _id AS txn_id, _ts AS ts, epoch_us(_ts) AS us, "or" AS outlet_id, cur AS currency, cha AS channel,
           sloc AS shopper_location, cic AS card_issuing_country, sty AS shopper_type
    FROM txn_docs
)
SELECT txn_id, (CASE WHEN channel IS NULL AND currency IS NULL AND (shopper_location IS NOT NULL OR shopper_type IS NOT NULL OR card_issuing_country IS NOT NULL) THEN ',' ELSE '' END || concat_ws(',', 'cha:' || channel, 'cur:' || currency, 'sloc:' || shopper_location, 'sty:' || shopper_type, 'cic:' || card_issuing_country)) AS label FROM txns
