-- Per top-level field of the JSON-object lines: documents holding it, and holding a non-null value.
WITH objects AS (
    SELECT doc FROM txn_json WHERE CASE WHEN json_valid(doc) THEN json_type(doc) END = 'OBJECT'
),
fields AS (
    SELECT doc, unnest(list_distinct(json_keys(doc))) AS field FROM objects
)
SELECT field, count(*) AS present,
       count(*) FILTER (WHERE json_type(json_extract(doc, '$."' || field || '"')) <> 'NULL') AS non_null
FROM fields GROUP BY field
