-- Each outlet's mix of card-issuing countries on a day against that of the seven days before.
WITH txns AS (
    SELECT "or" AS outlet_id, CAST(make_timestamp(epoch_us(_ts)) AS DATE) AS day, cic
    FROM txn_docs WHERE _ts IS NOT NULL AND cic IS NOT NULL
),
days AS (SELECT outlet_id, day, count(*) AS rows FROM txns GROUP BY ALL),
today AS (SELECT outlet_id, day, cic, count(*) AS n FROM txns GROUP BY ALL),
week AS (
    SELECT d.outlet_id, d.day, t.cic, count(*) AS n
    FROM days AS d JOIN txns AS t ON t.outlet_id IS NOT DISTINCT FROM d.outlet_id AND t.day BETWEEN d.day - 7 AND d.day - 1
    GROUP BY ALL
),
weeks AS (SELECT outlet_id, day, sum(n) AS rows_before FROM week GROUP BY ALL),
mixes AS (
    SELECT coalesce(t.outlet_id, w.outlet_id) AS outlet_id, coalesce(t.day, w.day) AS day, coalesce(t.cic, w.cic) AS cic,
           coalesce(t.n, 0) AS n, coalesce(w.n, 0) AS m
    FROM today AS t FULL JOIN week AS w ON t.outlet_id IS NOT DISTINCT FROM w.outlet_id AND t.day = w.day AND t.cic = w.cic
),
growths AS (
    SELECT d.outlet_id, d.day, d.rows, w.rows_before, x.cic, CAST(x.n AS HUGEINT) * w.rows_before - CAST(x.m AS HUGEINT) * d.rows AS growth
    FROM days AS d
    JOIN weeks AS w ON w.outlet_id IS NOT DISTINCT FROM d.outlet_id AND w.day = d.day
    JOIN mixes AS x ON x.outlet_id IS NOT DISTINCT FROM d.outlet_id AND x.day = d.day
)
SELECT outlet_id, day, rows, CAST(rows_before AS BIGINT) AS rows_before,
       sum(abs(growth)) / (2.0::DOUBLE * rows * rows_before) AS shift,
       first(cic ORDER BY growth DESC, cic) FILTER (growth > 0) AS risen
FROM growths
GROUP BY outlet_id, day, rows, rows_before
