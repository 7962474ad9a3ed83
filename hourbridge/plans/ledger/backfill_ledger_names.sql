SELECT l.ledger_id, s.user_name AS who, s.user_name IS NOT NULL AS filled
FROM work_ledger l
JOIN ${backfill_ledger_sources} traced USING (ledger_id)
LEFT JOIN time_entries e ON e.id = traced.source_entry_id
LEFT JOIN ${link_identities} u ON u.id = e.user_id
LEFT JOIN employees s ON s.employee_id = u.employee_id
WHERE l.who IS NULL
