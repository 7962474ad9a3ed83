-- Whole time entries with their flags repaired.
SELECT e.* REPLACE (r.posted AS posted, r.ledger_id AS ledger_id)
FROM time_entries e JOIN ${repair_posting_flags} r USING (id)
