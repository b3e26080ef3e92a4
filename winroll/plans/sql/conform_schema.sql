-- A source without sloc and cic brought to the logical schema.
SELECT _id AS txn_id, _ts AS ts, "or" AS outlet_id, cur AS currency, cha AS channel,
       CAST(NULL AS VARCHAR) AS shopper_location, CAST(NULL AS VARCHAR) AS card_issuing_country, sty AS shopper_type
FROM txn_docs
