-- Transactions per outlet, month and choice of filters.
WITH txns AS (
    SELECT "or" AS outlet_id, CAST(date_trunc('month', make_timestamp(epoch_us(_ts))) AS DATE) AS month, cha, cur, sloc, sty, cic
    FROM txn_docs WHERE _ts IS NOT NULL
)
SELECT outlet_id, month,
       concat_ws(',', CASE WHEN grouping(cha) = 0 THEN 'cha' END, CASE WHEN grouping(cur) = 0 THEN 'cur' END,
                 CASE WHEN grouping(sloc) = 0 THEN 'sloc' END, CASE WHEN grouping(sty) = 0 THEN 'sty' END,
                 CASE WHEN grouping(cic) = 0 THEN 'cic' END) AS chosen,
       cha, cur, sloc, sty, cic, count(*) AS count
FROM txns
GROUP BY outlet_id, month, CUBE (cha, cur, sloc, sty, cic)
