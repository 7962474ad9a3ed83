SELECT id, ledger_id
FROM time_entries
WHERE deleted AND NOT retracted AND ledger_id > 0 AND issue_id IN (SELECT id FROM issues)
