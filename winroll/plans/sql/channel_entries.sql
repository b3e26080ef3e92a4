-- Channel entries per closed window, outlet and currency.
WITH txns AS (
    SELECT _id AS txn_id, _ts AS ts, epoch_us(_ts) AS us, "or" AS outlet_id, cur AS currency, cha AS channel,
           sloc AS shopper_location, cic AS card_issuing_country, sty AS shopper_type
    FROM txn_docs
),
params AS (
    SELECT (SELECT epoch_us(max("endTime")) FROM job_checkpoints) AS a, 1800000000 AS w, 1744675200000000 AS now_us
),
windows AS (
    SELECT a + k * w AS s, a + (k + 1) * w AS e
    FROM (SELECT a, w, now_us, unnest(range(0, greatest((now_us - a) // w + 1, 0))) AS k FROM params)
    WHERE a + (k + 1) * w < now_us
),
assigned AS (
    SELECT w.s, w.e, t.* FROM txns AS t JOIN windows AS w ON t.us BETWEEN w.s AND w.e
),
facet_values AS (
    SELECT s, e, outlet_id, currency, channel, 'shopper_location' AS facet, shopper_location AS name FROM assigned
    UNION ALL
    SELECT s, e, outlet_id, currency, channel, 'card_issuing_country', card_issuing_country FROM assigned
    UNION ALL
    SELECT s, e, outlet_id, currency, channel, 'shopper_type', shopper_type FROM assigned
),
facet_counts AS (
    SELECT s, e, outlet_id, currency, channel, facet, name, count(*) AS n
    FROM facet_values WHERE name IS NOT NULL GROUP BY ALL
),
histograms AS (
    SELECT s, e, outlet_id, currency, channel, facet, list({'name': name, 'count': n} ORDER BY name, n) AS items
    FROM facet_counts GROUP BY ALL
),
sl AS (SELECT s, e, outlet_id, currency, channel, items AS "shopperLocations" FROM histograms WHERE facet = 'shopper_location'),
ci AS (SELECT s, e, outlet_id, currency, channel, items AS "cardIssuingCountries" FROM histograms WHERE facet = 'card_issuing_country'),
st AS (SELECT s, e, outlet_id, currency, channel, items AS "shopperTypes" FROM histograms WHERE facet = 'shopper_type'),
j1 AS (
    SELECT coalesce(sl.s, ci.s) AS s, coalesce(sl.e, ci.e) AS e, coalesce(sl.outlet_id, ci.outlet_id) AS outlet_id, coalesce(sl.currency, ci.currency) AS currency, coalesce(sl.channel, ci.channel) AS channel, sl."shopperLocations", ci."cardIssuingCountries"
    FROM sl FULL OUTER JOIN ci ON sl.s = ci.s AND sl.e = ci.e AND sl.outlet_id = ci.outlet_id AND sl.currency = ci.currency AND sl.channel = ci.channel
),
merged AS (
    SELECT coalesce(j1.s, st.s) AS s, coalesce(j1.e, st.e) AS e, coalesce(j1.outlet_id, st.outlet_id) AS outlet_id, coalesce(j1.currency, st.currency) AS currency, coalesce(j1.channel, st.channel) AS channel, j1."shopperLocations", j1."cardIssuingCountries", st."shopperTypes"
    FROM j1 FULL OUTER JOIN st ON j1.s = st.s AND j1.e = st.e AND j1.outlet_id = st.outlet_id AND j1.currency = st.currency AND j1.channel = st.channel
)
SELECT (to_timestamp(0) + to_microseconds(s)) AS window_start, outlet_id, currency,
       list({'currency': currency, 'channel': channel, 'shopperLocations': "shopperLocations",
             'cardIssuingCountries': "cardIssuingCountries", 'shopperTypes': "shopperTypes"}
            ORDER BY channel NULLS FIRST, "shopperLocations" NULLS FIRST, "cardIssuingCountries" NULLS FIRST,
                     "shopperTypes" NULLS FIRST) AS "paymentTransactions"
FROM merged
GROUP BY outlet_id, currency, s
