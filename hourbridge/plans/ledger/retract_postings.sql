SELECT * FROM work_ledger WHERE ledger_id NOT IN (SELECT ledger_id FROM ${entries_to_retract})
