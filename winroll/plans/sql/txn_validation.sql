-- Stored transactions failing the time or code-list checks, with the first failing check.
SELECT * FROM (
    SELECT _id, _ts, "or", cur, cha, sloc, cic, sty, _class,
           CASE WHEN _ts IS NULL THEN 'missing:_ts'
                WHEN cha IS NOT NULL AND cha NOT IN (SELECT code FROM code_lists WHERE list_name = 'channel') THEN 'bad_code:cha'
                WHEN cur IS NOT NULL AND cur NOT IN (SELECT code FROM code_lists WHERE list_name = 'currency') THEN 'bad_code:cur'
                WHEN sloc IS NOT NULL AND sloc NOT IN (SELECT code FROM code_lists WHERE list_name = 'country') THEN 'bad_code:sloc'
                WHEN cic IS NOT NULL AND cic NOT IN (SELECT code FROM code_lists WHERE list_name = 'country') THEN 'bad_code:cic'
                WHEN sty IS NOT NULL AND sty NOT IN (SELECT code FROM code_lists WHERE list_name = 'shopper_type') THEN 'bad_code:sty'
           END AS reason
    FROM txn_docs
) WHERE reason IS NOT NULL
