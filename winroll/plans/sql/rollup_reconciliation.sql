-- Stored combination totals per outlet and window start against a fresh count of the window.
WITH txns AS (
    SELECT _id AS txn_id, _ts AS ts, epoch_us(_ts) AS us, "or" AS outlet_id, cur AS currency, cha AS channel,
           sloc AS shopper_location, cic AS card_issuing_country, sty AS shopper_type
    FROM txn_docs
),
stored AS (
    SELECT DISTINCT "outletId", "startTime", "endTime", "paymentTransactions", filters, _class
    FROM aggregated_docs WHERE filters IS NOT NULL
),
totals AS (
    SELECT "outletId", "startTime", epoch_us(CAST("startTime" AS TIMESTAMPTZ)) AS s,
           CAST(sum(coalesce(list_sum(list_transform(filters, lambda x: coalesce(x.count, 0))), 0)) AS BIGINT) AS stored_total
    FROM stored GROUP BY "outletId", "startTime"
),
recomputed AS (
    SELECT p."outletId", p."startTime", count(t.us) AS n
    FROM totals AS p LEFT JOIN txns AS t
      ON t.outlet_id IS NOT DISTINCT FROM p."outletId" AND t.us BETWEEN p.s AND p.s + 1800000000
    GROUP BY p."outletId", p."startTime"
)
SELECT p."outletId", p."startTime", p.stored_total, r.n AS recomputed_total, p.stored_total = r.n AS matches
FROM totals AS p JOIN recomputed AS r
  ON p."outletId" IS NOT DISTINCT FROM r."outletId" AND p."startTime" = r."startTime"
