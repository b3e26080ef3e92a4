-- The first delivery of each order, with its codes as the lists spell them.
WITH codes AS (
    SELECT list_name, translate(trim(code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS spelling, min(code) AS code
    FROM code_lists GROUP BY ALL
),
firsts AS (
    SELECT * FROM txn_feed WHERE _id IS NULL
    UNION ALL
    SELECT * FROM (SELECT * FROM txn_feed WHERE _id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY _id ORDER BY received, seq) = 1)
),
listed AS (
    SELECT seq, field, coalesce(codes.code, value) AS value
    FROM (UNPIVOT (SELECT seq, cur, cha, sloc, cic, sty FROM firsts) ON cur, cha, sloc, cic, sty INTO NAME field VALUE value) AS v
    LEFT JOIN codes
      ON list_name = CASE field WHEN 'cur' THEN 'currency' WHEN 'cha' THEN 'channel' WHEN 'sty' THEN 'shopper_type' ELSE 'country' END
     AND spelling = translate(trim(value, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
)
SELECT f.seq, any_value(received) AS received, any_value(_id) AS _id, any_value(_ts) AS _ts, any_value("or") AS "or",
       max(value) FILTER (field = 'cur') AS cur, max(value) FILTER (field = 'cha') AS cha, max(value) FILTER (field = 'sloc') AS sloc,
       max(value) FILTER (field = 'cic') AS cic, max(value) FILTER (field = 'sty') AS sty
FROM firsts AS f LEFT JOIN listed AS l ON l.seq = f.seq
GROUP BY f.seq
