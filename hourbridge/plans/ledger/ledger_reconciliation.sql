WITH pairs AS (
    SELECT e.*, l.ledger_id IS NOT NULL AS has_row, e.posted AND NOT e.deleted AND has_row AS standing,
           l.hours AS row_hours, l.work_date, l.work_order_id AS row_order, i.work_order_id AS issue_order
    FROM time_entries e
    LEFT JOIN work_ledger l ON l.ledger_id = e.ledger_id AND l.ledger_id > 0
    LEFT JOIN issues i ON i.id = e.issue_id)
SELECT 'missing_row' AS finding, id AS entry_id, ledger_id FROM pairs WHERE posted AND NOT retracted AND NOT has_row
UNION ALL SELECT 'not_removed', id, ledger_id FROM pairs WHERE deleted AND has_row
UNION ALL SELECT 'hours_differ', id, ledger_id FROM pairs WHERE standing AND row_hours IS DISTINCT FROM hours
UNION ALL SELECT 'date_differs', id, ledger_id FROM pairs WHERE standing AND work_date IS DISTINCT FROM spent_on
UNION ALL SELECT 'work_order_differs', id, ledger_id FROM pairs
          WHERE standing AND issue_order IS NOT NULL AND row_order IS DISTINCT FROM issue_order
UNION ALL SELECT 'extra_row', l.source_entry_id, l.ledger_id
          FROM work_ledger l LEFT JOIN time_entries e ON e.id = l.source_entry_id
          WHERE l.source_entry_id IS NOT NULL AND e.ledger_id IS DISTINCT FROM l.ledger_id
