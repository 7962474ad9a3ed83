SELECT l.ledger_id, e.id AS entry_id, CAST(e.hours - coalesce(l.hours, 0) AS DECIMAL(13, 4)) AS hours_difference,
       coalesce(l.work_date = e.spent_on, false) AS same_date, e.posted AND e.ledger_id = l.ledger_id AS acknowledged
FROM work_ledger l JOIN time_entries e ON e.id = l.source_entry_id
