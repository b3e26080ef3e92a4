-- Stored transactions left after deleting those at or before 2025-03-15T23:00:00Z.
SELECT _id, _ts, "or", cur, cha, sloc, cic, sty, _class FROM txn_docs
WHERE _ts > TIMESTAMPTZ '2025-03-15 23:00:00+00' OR _ts IS NULL
