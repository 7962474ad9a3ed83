SELECT (SELECT max(ledger_id) FROM (SELECT ledger_id FROM work_ledger UNION ALL SELECT ledger_id FROM time_entries))
           + row_number() OVER (ORDER BY e.id) AS ledger_id,
       i.work_order_id, e.spent_on AS work_date, e.hours, s.user_name AS who,
       e.comments || ' Импортировано из трекера. ' AS notes, e.id AS source_entry_id
FROM time_entries e
JOIN issues i ON i.id = e.issue_id AND i.work_order_id IS NOT NULL
LEFT JOIN tracker_users u ON u.id = e.user_id
LEFT JOIN employees s ON s.employee_id = u.employee_id
WHERE NOT e.deleted AND NOT e.posted AND NOT EXISTS (FROM work_ledger l WHERE l.source_entry_id = e.id)
