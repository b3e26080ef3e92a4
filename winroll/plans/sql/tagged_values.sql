-- The five attribute values of each transaction with their tags; null stays null.
SELECT _id AS txn_id, 'cha:' || cha AS cha_tag, 'cur:' || cur AS cur_tag, 'sloc:' || sloc AS sloc_tag,
       'sty:' || sty AS sty_tag, 'cic:' || cic AS cic_tag
FROM txn_docs
