SELECT id, ledger_id, work_order_id, work_date, hours FROM ${entries_to_retract} LEFT JOIN work_ledger USING (ledger_id)
