-- Daily histograms per outlet, currency and channel from stored facet documents, each once however often it was stored.
WITH entries AS (
    SELECT _id, "outletId", "startTime", "endTime", _class, CAST(list_sort(filters) AS VARCHAR) AS filters, unnest("paymentTransactions") AS e
    FROM aggregated_docs WHERE "paymentTransactions" IS NOT NULL
),
bodies AS (
    SELECT _id, any_value("outletId") AS outlet, any_value("startTime") AS start_time, any_value("endTime") AS end_time, any_value(_class) AS class, any_value(filters) AS filters,
           list({'currency': e.currency, 'channel': e.channel, 'a': list_sort(e."shopperLocations"), 'b': list_sort(e."cardIssuingCountries"), 'c': list_sort(e."shopperTypes")}) AS body
    FROM entries GROUP BY _id
),
once AS (
    SELECT DISTINCT outlet, start_time, end_time, class, filters, list_sort(body) AS body FROM bodies
),
rows AS (
    SELECT outlet, CAST(CAST(start_time AS TIMESTAMP) AS DATE) AS day, unnest(body) AS e FROM once
),
items AS (
    SELECT outlet, day, e.currency AS currency, e.channel AS channel, 'shopperLocations' AS facet, unnest(e.a) AS item FROM rows
    UNION ALL SELECT outlet, day, e.currency, e.channel, 'cardIssuingCountries', unnest(e.b) FROM rows
    UNION ALL SELECT outlet, day, e.currency, e.channel, 'shopperTypes', unnest(e.c) FROM rows
),
counts AS (
    SELECT outlet, day, currency, channel, facet, item.name AS name, CAST(sum(item.count) AS BIGINT) AS n
    FROM items WHERE item.name IS NOT NULL AND item.count IS NOT NULL GROUP BY ALL
)
SELECT outlet AS "outletId", day, currency, channel,
       list({'name': name, 'count': n} ORDER BY name) FILTER (facet = 'shopperLocations') AS "shopperLocations",
       list({'name': name, 'count': n} ORDER BY name) FILTER (facet = 'cardIssuingCountries') AS "cardIssuingCountries",
       list({'name': name, 'count': n} ORDER BY name) FILTER (facet = 'shopperTypes') AS "shopperTypes"
FROM counts
GROUP BY outlet, day, currency, channel
