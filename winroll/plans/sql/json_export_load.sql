-- Exported JSON lines that are JSON objects, as typed transactions.
WITH objects AS (
    SELECT line_no, file_name, doc FROM txn_json
    WHERE CASE WHEN json_valid(doc) THEN json_type(doc) END = 'OBJECT'
)
SELECT line_no, file_name,
       json_extract_string(doc, '$._id') AS txn_id,
       CASE json_type(doc, '$._ts')
           WHEN 'VARCHAR' THEN try_cast(json_extract_string(doc, '$._ts') AS TIMESTAMPTZ)
           WHEN 'OBJECT' THEN CASE json_type(doc, '$._ts."$date"')
               WHEN 'VARCHAR' THEN try_cast(json_extract_string(doc, '$._ts."$date"') AS TIMESTAMPTZ)
               WHEN 'OBJECT' THEN to_timestamp(0) + to_milliseconds(try_cast(json_extract_string(doc, '$._ts."$date"."$numberLong"') AS BIGINT))
           END
       END AS ts,
       json_extract_string(doc, '$.or') AS outlet_id,
       json_extract_string(doc, '$.cur') AS currency,
       json_extract_string(doc, '$.cha') AS channel,
       json_extract_string(doc, '$.sloc') AS shopper_location,
       json_extract_string(doc, '$.cic') AS card_issuing_country,
       json_extract_string(doc, '$.sty') AS shopper_type
FROM objects
