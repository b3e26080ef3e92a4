-- One row per item of every stored rollup document.
WITH entries AS (
    SELECT _id, "outletId", "startTime", unnest("paymentTransactions") AS e FROM aggregated_docs
),
items AS (
    SELECT _id, 'facet' AS kind, "outletId", "startTime", e.currency AS currency, e.channel AS channel,
           'shopperLocations' AS facet, unnest(e."shopperLocations") AS item FROM entries WHERE e IS NOT NULL
    UNION ALL
    SELECT _id, 'facet', "outletId", "startTime", e.currency, e.channel,
           'cardIssuingCountries', unnest(e."cardIssuingCountries") FROM entries WHERE e IS NOT NULL
    UNION ALL
    SELECT _id, 'facet', "outletId", "startTime", e.currency, e.channel,
           'shopperTypes', unnest(e."shopperTypes") FROM entries WHERE e IS NOT NULL
    UNION ALL
    SELECT _id, 'combination', "outletId", "startTime", CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR),
           'filters', unnest(filters) FROM aggregated_docs
)
SELECT _id, kind, "outletId", "startTime", currency, channel, facet, item.name AS name, item.count AS count
FROM items WHERE item IS NOT NULL
